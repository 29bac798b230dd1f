from datetime import date

from layover import datasets
from layover.models.late_reports import late_report_projection, project_monthly_reports
from tests.support.results import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.rows import make_bus_row


def test_projects_recent_months_using_historical_development_factors(spark, data):
    published_counts = {
        (1, 2): 8,
        (1, 3): 2,
        (1, 4): 5,
        (2, 3): 16,
        (2, 4): 4,
        (3, 4): 4,
        (4, 4): 1,
    }
    feed = [
        make_bus_row(
            date=f"2022-0{event_month}-15", published=f"2022-0{release_month}-20"
        )
        for (event_month, release_month), count in published_counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        collect_sorted_rows(
            late_report_projection(spark, data(bus_feed=feed)).drop("service_type")
        ),
        [
            (date(2022, 1, 1), 3, 15, 15.0),
            (date(2022, 2, 1), 2, 20, 20 * 1.5),
            (date(2022, 3, 1), 1, 4, 4 * 1.25 * 1.5),
            (date(2022, 4, 1), 0, 1, None),
        ],
    )


def test_projection_is_closer_to_final_counts_than_unadjusted_counts(spark, usual_dir):
    snapshot_df = datasets.reports(spark, usual_dir).filter(
        "published_at < '2023-01-15'"
    )
    projections = collect_sorted_rows(
        project_monthly_reports(snapshot_df),
        "service_type",
        "month",
        "reports",
        "expected_reports",
    )
    reference_rows = run_reference_query(
        "SELECT service_type, month, count(*) FROM reports GROUP BY ALL", usual_dir
    )
    final_counts = {(service, month): count for service, month, count in reference_rows}
    baseline_error, projection_error = (
        sum(abs(final_counts[row[:2]] - row[idx]) for row in projections)
        for idx in (2, 3)
    )
    assert projection_error < 0.75 * baseline_error
