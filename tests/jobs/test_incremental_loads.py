"""Test that reissue, monthly release and history loads are idempotent and safe to restart."""

import pytest

from layover import datasets
from layover.jobs.history import History, read_archives
from layover.jobs.reissues import NetworkTable
from layover.jobs.releases import ReleaseStore
from layover.jobs.route_months import RouteMonthSummary
from layover.operators.cleaning import filter_by_service, from_stored_reports
from layover.operators.editions import select_latest_editions
from layover.plans.places.junctions import delay_by_intersection
from layover.sources import tables
from layover.sources.services import BUS, ROAD_SERVICES
from layover.storage import files
from layover.storage.table import Table
from tests.support.results import (
    assert_matches_reference_sql,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.support.rows import make_bus_row, make_workbook_name, write_tables
from tests.support.stops import corrupt_files, stopped_at


def load_reissue(spark, data_dir):
    return select_latest_editions(tables.read_bus_reissue(spark, data_dir))


def test_refresh_is_idempotent_after_interruption(spark, awkward_dir, tmp_path):
    network = NetworkTable(spark, str(tmp_path))
    reissue_df = load_reissue(spark, awkward_dir)
    network.build(datasets.read_warehouse_rows(spark, awkward_dir))
    with stopped_at(Table, "replace_partitions"):
        network.apply(reissue_df)
    network.table.empty_partitions([["bus", 2023]])
    for _ in range(2):
        network.apply(reissue_df)
        assert_matches_reference_sql(network.summary(), "monthly_refresh", awkward_dir)


def test_refresh_rewrites_only_partitions_with_reissued_files(spark, data, tmp_path):
    old_file, withdrawn_file, corrected_file = (
        make_workbook_name(year) for year in (2021, 2022, 2023)
    )
    same_year_file = make_workbook_name(2023, area="south")
    data_dir = data(
        bus_feed=[
            make_bus_row(file=name)
            for name in (old_file, withdrawn_file, corrected_file, same_year_file)
        ],
        bus_reissue=[
            make_bus_row(file=withdrawn_file, route="5D"),
            make_bus_row(file=corrected_file, delay=6, published="2023-12-01"),
            make_bus_row(file=corrected_file, delay=7, published="2024-01-01"),
        ],
    )
    network = NetworkTable(spark, str(tmp_path))
    network.build(datasets.read_warehouse_rows(spark, data_dir))
    files_before = list_parquet_files(tmp_path)
    network.apply(load_reissue(spark, data_dir))
    assert {
        path.parent.name for path in files_before & list_parquet_files(tmp_path)
    } == {"file_year=2021"}
    assert collect_sorted_rows(
        network.summary(), "source_file", "delay_minutes", "reissued"
    ) == [
        (old_file, 5, False),
        (corrected_file, 7, True),
        (same_year_file, 5, False),
    ]


def test_route_summary_refresh_is_idempotent_after_interruption(
    spark, awkward_dir, tmp_path
):
    summary = RouteMonthSummary(spark, str(tmp_path))
    reissue_df = load_reissue(spark, awkward_dir)
    summary.build(datasets.reports(spark, awkward_dir, [BUS]))
    with stopped_at(Table, "replace_partitions", after=True):
        summary.apply(reissue_df)
    for _ in range(2):
        summary.apply(reissue_df)
        assert_matches_reference_sql(summary.read(), "route_month_refresh", awkward_dir)


def test_second_reissue_supersedes_first(spark, data, tmp_path):
    summary = RouteMonthSummary(spark, str(tmp_path))
    feed = [
        make_bus_row(route="1", delay=1),
        make_bus_row(route="2", delay=2),
        make_bus_row(route="2", file="other.xlsx"),
    ]
    summary.build(datasets.reports(spark, data(bus_feed=feed), [BUS]))
    for delay in (20, 30):
        summary.apply(
            load_reissue(
                spark, data(bus_reissue=[make_bus_row(route="2", delay=delay)])
            )
        )
    assert collect_sorted_rows(summary.read().drop("month")) == [
        (1, 0, 0, -1, -1),
        (2, 2, 35, 0, 28),
    ]


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [(Table, "overwrite", True), (files, "write_marker", False)],
)
def test_releases_load_exactly_once_after_interruption(
    spark, awkward_dir, tmp_path, owner, step, after
):
    store = ReleaseStore(spark, str(tmp_path))
    feeds = tables.read_feeds(spark, awkward_dir)
    codes = datasets.load_delay_codes(spark, awkward_dir)
    store.append(feeds, codes, "2023-01-01")
    initial_count = store.rows().count()
    initial_files = list_parquet_files(tmp_path)
    with stopped_at(owner, step, after=after):
        store.append(feeds, codes)
    assert store.rows().count() == initial_count
    assert [store.append(feeds, codes), store.append(feeds, codes)] == [2, 3]
    assert initial_files < list_parquet_files(tmp_path)
    assert_matches_reference_sql(store.summary(), "release_append", awkward_dir)


def test_late_arriving_release_is_loaded(spark, data, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    march = make_bus_row(published="2022-03-01", delay=3)
    april = make_bus_row(published="2022-04-01", delay=4)
    for data_dir in (data(bus_feed=[april]), data(bus_feed=[march, april])):
        store.append(
            tables.read_feeds(spark, data_dir),
            datasets.load_delay_codes(spark, data_dir),
        )
    assert collect_sorted_rows(store.rows(), "run_no", "delay") == [(1, 4), (2, 3)]


def test_append_skips_fully_loaded_files(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path / "store"))
    data_dir = str(tmp_path / "the data")

    def append(published_before=None):
        feeds = tables.read_feeds(spark, data_dir)
        codes = datasets.load_delay_codes(spark, data_dir)
        store.append(feeds, codes, published_before)

    def make_release_row(month):
        return make_bus_row(published=f"2022-0{month}-01", delay=month)

    loaded_files = list_parquet_files(
        f"{write_tables(data_dir, bus_feed=[make_release_row(4)])}/bus_feed.parquet"
    )
    write_tables(data_dir, bus_feed=[make_release_row(5), make_release_row(6)])
    append("2022-06-01")
    corrupt_files(loaded_files)
    write_tables(data_dir, bus_feed=[make_release_row(3)])
    append()
    corrupt_files(list_parquet_files(f"{data_dir}/bus_feed.parquet"))
    append()
    assert collect_sorted_rows(store.rows(), "run_no", "delay") == [
        (1, 4),
        (1, 5),
        (2, 3),
        (2, 6),
    ]


def test_backfill_stores_each_line_once_and_is_queryable(
    spark, awkward_dir, data, tmp_path
):
    history = History(spark, str(tmp_path))
    for data_dir in (data(bus_feed=[make_bus_row(date="1999-01-01")]), awkward_dir):
        history.backfill(
            datasets.reports(spark, data_dir), read_archives(spark, data_dir)
        )
    assert_matches_reference_sql(history.summary(), "history_backfill", awkward_dir)

    stored_df = history.reports.read()
    loaded_keys = collect_sorted_rows(
        stored_df.filter("origin <> 'feed'"), "source_file", "row_index"
    )
    quarantined_keys = collect_sorted_rows(
        history.quarantine.read(), "source_file", "line_no"
    )
    csv_lines_df = tables.read_csv_lines(spark, awkward_dir).filter("line_no > 1")
    lines_df = csv_lines_df.union(tables.read_json_lines(spark, awkward_dir))
    assert sorted(loaded_keys + quarantined_keys) == collect_sorted_rows(
        lines_df, "source_file", "line_no"
    )

    road_df = filter_by_service(
        from_stored_reports(stored_df.filter("origin = 'feed'")), *ROAD_SERVICES
    )
    assert_matches_reference_sql(
        delay_by_intersection(road_df), "intersection_hotspots", awkward_dir
    )
