import random
from datetime import datetime

import pytest

from layover.jobs.lake import reconcile_row_counts, filter_by_years, store_feeds
from layover.jobs.workbooks import (
    current_downloads,
    ingest_workbooks,
    read_stored_timestamps,
    unreadable_workbooks,
    workbook_ingest,
    workbook_selection,
    workbook_year_refresh,
)
from layover.operators.cleaning import passes_route_check, union_raw_feeds, to_reports
from layover.plans.quality.completeness import publication_lag
from layover.sources.lake import Lake, IncompleteLakeError
from layover.sources.services import BUS, SERVICES, SUBWAY
from layover.sources.tables import read_code_sheet, read_feeds, read_workbooks
from layover.storage.table import Table
from tests.support.awkward import generate_edge_case_feed
from tests.support.books import build_feed_sheet, build_workbook
from tests.support.results import (
    assert_matches_reference_sql,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.support.rows import (
    make_bus_row,
    make_code_row,
    make_download_row,
    make_subway_row,
    make_workbook_name,
)
from tests.support.stops import stopped_at


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_store_feeds_preserves_valid_rows_and_is_idempotent(spark, awkward_dir, lake):
    feeds = read_feeds(spark, awkward_dir)
    store_feeds(feeds, lake)
    store_feeds(feeds, lake)
    valid_df = union_raw_feeds(feeds).filter(passes_route_check())
    assert collect_sorted_rows(
        union_raw_feeds(lake.read_feeds())
    ) == collect_sorted_rows(valid_df)


def test_failed_service_can_be_retried_independently(spark, awkward_dir, lake):
    feeds = read_feeds(spark, awkward_dir)
    with stopped_at(
        Table, "replace_partitions", when=lambda table, _: table == lake.feed(BUS)
    ):
        store_feeds(feeds, lake)
    other_service_files = list_parquet_files(lake.path)
    store_feeds({BUS: feeds[BUS]}, lake)
    assert other_service_files < list_parquet_files(lake.path)
    assert_matches_reference_sql(
        reconcile_row_counts(feeds, lake), "lake_ingest", awkward_dir
    )


def test_reloading_selected_years_preserves_other_partitions(spark, data, lake):
    def make_feeds(route_by_year):
        rows = [
            make_bus_row(route=route, file=make_workbook_name(year))
            for year, route in route_by_year.items()
        ]
        return read_feeds(spark, data(bus_feed=rows), [BUS])

    store_feeds(make_feeds({2021: "1", 2022: "2", 2023: "3"}), lake)
    corrected_feeds = filter_by_years(
        make_feeds({2021: "10", 2022: "20", 2023: "5D"}), [2022, 2023]
    )
    store_feeds(corrected_feeds, lake)
    assert collect_sorted_rows(lake.feed(BUS).read(), "file_year", "route_text") == [
        (2021, "1"),
        (2022, "20"),
    ]
    assert collect_sorted_rows(reconcile_row_counts(corrected_feeds, lake)) == [
        ("bus", 2022, 1, 0, 1, 5),
        ("bus", 2023, 1, 1, 0, None),
    ]


def test_subway_feed_excludes_nested_code_sheet(spark, data, lake):
    data_dir = data(subway_feed=[make_subway_row()], code_sheet=[make_code_row("AAA")])
    lake.code_sheet.overwrite(read_code_sheet(spark, data_dir))
    store_feeds(read_feeds(spark, data_dir), lake)
    assert lake.code_sheet.path.startswith(lake.feed(SUBWAY).path)
    assert (lake.read_feeds()[SUBWAY].count(), lake.code_sheet.read().count()) == (1, 1)


def test_reports_round_trip_through_workbooks(spark, data, lake):
    rows_by_service = {
        service: generate_edge_case_feed(random.Random(2), service, 150)
        for service in SERVICES
    }
    downloads = [
        make_download_row(
            link_no,
            build_workbook(build_feed_sheet(service, feed), [["Route"], [1]]),
            service.name,
        )
        for link_no, (service, feed) in enumerate(rows_by_service.items())
    ]
    feed_tables = {
        f"{service.name}_feed": feed for service, feed in rows_by_service.items()
    }
    data_dir = data(workbooks=downloads, **feed_tables)
    ingest_workbooks(read_workbooks(spark, data_dir), lake)
    actual, expected = (
        collect_sorted_rows(to_reports(feeds).drop("source_file", "published_at"))
        for feeds in (lake.read_feeds(), read_feeds(spark, data_dir))
    )
    assert actual == expected


def test_ingest_indexes_rows_before_route_check_and_skips_bad_downloads(spark, data):
    content = build_workbook([["Route"], ["5D"], [7], [None], [" 8 "]])
    data_dir = data(
        workbooks=[
            make_download_row(1, content),
            make_download_row(2),
            make_download_row(3, content, "ferry", "x"),
        ]
    )
    columns = ["service_type", "file_year", "row_index", "route"]
    assert collect_sorted_rows(workbook_ingest(spark, data_dir), *columns) == [
        ("bus", 2022, 1, "7"),
        ("bus", 2022, 3, " 8 "),
        *(("ferry", None, *row) for row in enumerate(["5D", "7", None, " 8 "])),
    ]
    errors = collect_sorted_rows(
        unreadable_workbooks(spark, data_dir), "link_no", "problem"
    )
    assert errors == [(2, "nothing was downloaded")]


def test_second_workbook_ingest_overwrites_first(spark, data, lake):
    content = build_workbook([["Route"], [7]])
    for downloads in (
        [make_download_row(1, content, year=2019), make_download_row(2)],
        [make_download_row(2, content)],
    ):
        ingest_workbooks(read_workbooks(spark, data(workbooks=downloads)), lake)
    assert collect_sorted_rows(lake.workbook_rows.read(), "link_no", "file_year") == [
        (2, 2022)
    ]
    assert collect_sorted_rows(lake.unreadable_workbooks.read()) == []


def test_selection_matches_year_in_resource_id_and_flags_mismatch(spark, data):
    downloads = [
        make_download_row(3, year=2023),
        make_download_row(2, resource="a2023"),
        make_download_row(1, year=2019),
    ]
    data_dir = data(workbooks=downloads)
    selected = collect_sorted_rows(
        workbook_selection(spark, data_dir), "year", "link_no", "year_matches"
    )
    assert selected == [(2022, 2, True), (2023, 2, False)]
    current_df = current_downloads(read_workbooks(spark, data_dir))
    assert collect_sorted_rows(current_df, "link_no") == [(1,), (2,), (3,)]


def make_delay_workbook(*delays):
    return build_workbook([["Route", "Min Delay"], *([7, delay] for delay in delays)])


def test_service_year_refresh_preserves_other_partitions_and_is_restartable(
    spark, data, lake
):
    initial_downloads = [
        make_download_row(1, make_delay_workbook(1), year=2022),
        make_download_row(2, None, year=2022, depot="south"),
        make_download_row(3, make_delay_workbook(3), "subway", 2023),
        make_download_row(4, make_delay_workbook(4), year=2023),
        make_download_row(5, None, year=2023, depot="south"),
    ]
    ingest_workbooks(read_workbooks(spark, data(workbooks=initial_downloads)), lake)
    other_partition_files = {
        path
        for path in list_parquet_files(lake.path)
        if "=bus/file_year=2023" not in str(path)
    }

    new_downloads = [
        make_download_row(6, make_delay_workbook(6), year=2023),
        make_download_row(7, make_delay_workbook(7), year=2022),
    ]
    refresh_args = (
        read_workbooks(spark, data(workbooks=new_downloads)),
        lake,
        [BUS],
        [2023],
    )
    with stopped_at(Table, "replace_partitions"):
        ingest_workbooks(*refresh_args)
    with pytest.raises(IncompleteLakeError, match="workbooks 2023"):
        lake.read_feeds()
    for _ in range(2):
        ingest_workbooks(*refresh_args)
        assert other_partition_files < list_parquet_files(lake.path)
        assert collect_sorted_rows(union_raw_feeds(lake.read_feeds()), "min_delay") == [
            (1,),
            (3,),
            (6,),
        ]
        assert collect_sorted_rows(lake.unreadable_workbooks.read(), "link_no") == [
            (2,)
        ]


def test_current_link_supersedes_others_regardless_of_content(spark, data):
    downloads = [
        make_download_row(1, make_delay_workbook(1, 1), year=2023),
        make_download_row(2, make_delay_workbook(10), year=2023),
        make_download_row(3, make_delay_workbook(100, 2**40), year=2023),
        make_download_row(4, make_delay_workbook(1000), year=2023, depot="south"),
        make_download_row(5, make_delay_workbook(5), "subway", 2023),
        make_download_row(6, None, "subway", 2023),
        make_download_row(7, None, year=2022),
        make_download_row(8, make_delay_workbook(8), year=2022),
        make_download_row(9, make_delay_workbook(), year="undated"),
    ]
    unchanged_rows = [("bus", None, 0, 0, 0, None), ("bus", 2022, 0, 0, 1, None)]
    expected_by_run = [
        [("bus", 2023, 4, 3, 0, 1012), ("subway", 2023, 1, 1, 0, 5)],
        [("bus", 2023, 3, 2, 0, 1100), ("subway", 2023, 1, 1, 0, 5)],
        [("bus", 2023, 3, 2, 0, 1100), ("subway", 2023, 0, 0, 1, None)],
    ]
    assert collect_sorted_rows(
        workbook_year_refresh(spark, data(workbooks=downloads))
    ) == [
        (run_no, *row)
        for run_no, rows in enumerate(expected_by_run, 1)
        for row in unchanged_rows + rows
    ]
    assert collect_sorted_rows(workbook_year_refresh(spark, data())) == []


def test_workbook_ingested_as_both_feed_and_download_is_deduplicated(spark, data, lake):
    csv_name = make_workbook_name(2022).replace(".xlsx", ".csv")
    downloads = [
        make_download_row(1, make_delay_workbook(1)),
        make_download_row(2, make_delay_workbook(2), depot="south"),
    ]
    data_dir = data(
        bus_feed=[make_bus_row(delay=1, file=csv_name)], workbooks=downloads
    )
    ingest_workbooks(read_workbooks(spark, data_dir), lake)
    store_feeds(read_feeds(spark, data_dir), lake)
    assert collect_sorted_rows(lake.read_feeds()[BUS], "min_delay") == [(1,), (2,)]


def test_publication_lag_requires_published_at_for_downloads(spark, data, lake):
    data_dir = data(
        workbooks=[
            make_download_row(
                1,
                build_workbook(
                    build_feed_sheet(BUS, [make_bus_row(date="2022-03-07")])
                ),
            )
        ]
    )
    ingest_workbooks(read_workbooks(spark, data_dir), lake)
    with pytest.raises(Exception, match="no release time"):
        collect_sorted_rows(publication_lag(spark, lake.path))
    ingest_workbooks(read_workbooks(spark, data_dir), lake, published_at="2022-05-01")
    assert collect_sorted_rows(
        publication_lag(spark, lake.path), "lag_months", "reports"
    ) == [(2, 1)]


def test_excel_time_cells_are_stored_as_time_strings(spark, data, lake):
    expected_by_cell = {
        0: "00:00",
        0.5: "12:00",
        0.333333333333333: "08:00",
        0.00068: "00:00",
    }
    expected_by_cell |= {0.9999999: "23:59", "1:05:59 PM": "1:05:59 PM"}
    expected_by_cell |= {1: "1", 1305: "1305", -0.25: "-0.25", "0.5": "0.5", None: None}
    sheet = [
        ["Date", "Route", "Time"],
        *([datetime(2022, 3, 13), 7, cell] for cell in expected_by_cell),
    ]
    ingest_workbooks(
        read_workbooks(
            spark, data(workbooks=[make_download_row(1, build_workbook(sheet))])
        ),
        lake,
    )
    _, time_strings, timestamps = zip(
        *collect_sorted_rows(
            read_stored_timestamps(lake), "row_index", "time_text", "moment"
        )
    )
    assert list(time_strings) == list(expected_by_cell.values())
    expected_times = [(0, 0), (12, 0), (8, 0), (0, 0), (23, 59), (13, 5)]
    assert (
        list(timestamps)
        == [datetime(2022, 3, 13, *hour_minute) for hour_minute in expected_times]
        + [None] * 5
    )
