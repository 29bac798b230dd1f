"""Check that sketch estimates are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from layover.plans.dashboard import sketches
from tests.support.results import run_reference_query, collect_sorted_rows
from tests.support.rows import make_bus_row


@pytest.fixture(params=["usual_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    delays_sql = """SELECT service_type, month, list(delay ORDER BY delay) FROM warehouse_rows
                WHERE date IS NOT NULL AND delay > 0 GROUP BY ALL"""
    actual = collect_sorted_rows(sketches.approx_delay_quantiles(spark, data_dir))
    for row, (service, month, delays) in zip(
        actual, run_reference_query(delays_sql, data_dir), strict=True
    ):
        size = len(delays)
        assert row[:3] == (service, month, size)
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (size / 1000 + 1)
                <= quantile * size
                <= max_rank + size / 1000 + 1
            )


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, data_dir
):
    counts_sql = """SELECT service_type, period, count(*), count(DISTINCT place),
                        count(DISTINCT nullif(vehicle, 0))
                 FROM reports, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all'])
                      AS periods(period)
                 WHERE date IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(sketches.approx_distinct_reach(spark, data_dir))
    for estimated, exact in zip(
        actual, run_reference_query(counts_sql, data_dir), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_distinct_counts_are_zero_without_places_or_vehicles(spark, data):
    counts_df = sketches.approx_distinct_reach(
        spark, data(bus_feed=[make_bus_row(place=None, vehicle=0)])
    )
    assert collect_sorted_rows(counts_df) == [
        ("bus", period, 1, 0, 0) for period in ("2022", "2022-03", "all")
    ]


def test_finds_all_frequent_places_and_excludes_rare_ones(spark, data_dir):
    counts_sql = (
        "SELECT place, count(*) FROM reports WHERE place IS NOT NULL GROUP BY ALL"
    )
    counts = dict(run_reference_query(counts_sql, data_dir))
    total = sum(counts.values())
    actual = collect_sorted_rows(sketches.approx_frequent_locations(spark, data_dir))
    assert {place for place in counts if counts[place] >= total / 500} <= {
        row[0] for row in actual
    }
    for place, estimate, total_reports in actual:
        assert counts[place] >= total / 1000
        assert abs(estimate - counts[place]) <= total / 1000
        assert total_reports == total


def test_finds_frequent_places_when_cardinality_exceeds_sketch_capacity(spark):
    place = F.expr("if(id % 500 = 0, 'Corner', if(id % 3 = 0, 'Hub', string(id)))")
    reports_df = spark.range(0, 150_000, 1, 6).withColumns(
        {"place": place, "place_text": place}
    )
    actual = dict(
        collect_sorted_rows(sketches.frequent_places(reports_df), "place", "incidents")
    )
    assert actual == pytest.approx({"Corner": 300, "Hub": 49_900}, abs=150)
