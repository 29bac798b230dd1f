"""Tests that streaming output matches the batch SQL regardless of arrival order or job failures."""

import os
from datetime import datetime, timedelta

import pytest

from layover.operators.cleaning import to_reports
from layover.sources.services import SERVICES
from layover.sources.tables import stream_feeds
from layover.storage.scratch import shared_folder
from layover.storage.table import Table
from layover.streaming.alerts import HotspotAlerts
from layover.streaming.hourly import HourlyDelays
from layover.streaming.route_status import RouteStatus
from layover.streaming.station_episodes import StationEpisodes
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    assert_matches_reference_sql,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.support.rows import (
    make_bus_row,
    make_streetcar_row,
    make_subway_row,
    write_tables,
)
from tests.support.stops import corrupt_files, stopped_at

JOBS = {
    "stream_hourly_delays": HourlyDelays,
    "stream_route_status": RouteStatus,
    "stream_hotspot_alerts": HotspotAlerts,
    "stream_station_episodes": StationEpisodes,
}
FEEDS = [f"{service.name}_feed" for service in SERVICES]


@pytest.fixture
def deliver(spark, tmp_path):
    """Append files to the feeds, restart a job from its persisted state, and return its result."""

    def append_and_run(job_class, **tables):
        job = job_class(spark, str(tmp_path / "job"))
        return job.catch_up(job.source(write_tables(tmp_path / "data", **tables)))

    return append_and_run


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_batching_and_restarts(deliver, tmp_path, name):
    job_class = JOBS[name]
    tables = generate_edge_case_tables(seed=2, rows=300)
    batches = [
        {feed: tables[feed][batch_index::3] for feed in FEEDS}
        for batch_index in range(3)
    ]

    with stopped_at(job_class, "absorb", after=True):
        deliver(job_class, **batches[0])
    deliver(job_class)
    with stopped_at(Table, "replace_partitions"):
        deliver(job_class, **batches[1])
    deliver(job_class)
    with stopped_at(job_class, "absorb", after=True):
        deliver(job_class, **batches[2])
    result_df = deliver(
        job_class,
        bus_feed=[make_bus_row(time=None)],
        subway_feed=[make_subway_row(date=None)],
    )
    assert_matches_reference_sql(result_df, name, tmp_path / "data")


@pytest.mark.parametrize("name", JOBS)
def test_file_with_year_old_mtime_is_processed_after_restart(deliver, tmp_path, name):
    tables = dict(bus_feed=[make_bus_row()] * 3, subway_feed=[make_subway_row()] * 3)
    rows_before = collect_sorted_rows(deliver(JOBS[name], **tables))
    seen_files = list_parquet_files(tmp_path / "data")
    old_mtime = (datetime.now() - timedelta(days=365)).timestamp()
    for path in (
        list_parquet_files(write_tables(tmp_path / "data", **tables)) - seen_files
    ):
        os.utime(path, (old_mtime, old_mtime))
    result_df = deliver(JOBS[name])
    assert collect_sorted_rows(result_df) != rows_before
    assert_matches_reference_sql(result_df, name, tmp_path / "data")


def test_alert_batch_reads_only_affected_month_partitions(deliver, tmp_path):
    deliver(
        HotspotAlerts,
        bus_feed=[make_bus_row(date="2021-06-01")] * 3 + [make_bus_row()] * 2,
    )
    unaffected_files = list_parquet_files(tmp_path / "job/counts/month=2021-06-01")
    corrupt_files(unaffected_files)
    alerts_df = deliver(HotspotAlerts, bus_feed=[make_bus_row()])
    assert (
        unaffected_files and collect_sorted_rows(alerts_df, "incidents") == [(3,)] * 8
    )


def test_running_stream_processes_backlog_in_batches_and_cleans_up_scratch_files(
    spark, tmp_path
):
    feed_rows = generate_edge_case_tables(seed=3, rows=90)["subway_feed"]
    for batch_index in range(3):
        data_dir = write_tables(
            tmp_path / "data", subway_feed=feed_rows[batch_index::3]
        )
    job = StationEpisodes(spark, str(tmp_path / "job"))
    scratch_files_before = list_parquet_files(shared_folder(spark))
    reports_df = to_reports(
        stream_feeds(spark, data_dir, job.services, files_per_batch=1)
    )
    query = job.start(reports_df, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.recover() == 2
    assert_matches_reference_sql(job.read(), "stream_station_episodes", data_dir)
    assert list_parquet_files(shared_folder(spark)) == scratch_files_before


def test_late_report_merges_episodes_without_rewriting_other_months(deliver, tmp_path):
    event_times = [
        ("2021-06-01", "12:00"),
        ("2022-01-31", "23:20"),
        ("2022-02-01", "0:20"),
    ]
    reports = [make_subway_row(date=date, time=time) for date, time in event_times]
    assert deliver(StationEpisodes, subway_feed=reports).count() == 3
    files_before = list_parquet_files(tmp_path / "job")
    result_df = deliver(
        StationEpisodes, subway_feed=[make_subway_row(date="2022-01-31", time="23:50")]
    )
    assert collect_sorted_rows(result_df, "started_at", "ended_at", "incidents") == [
        (datetime(2021, 6, 1, 12), datetime(2021, 6, 1, 12), 1),
        (datetime(2022, 1, 31, 23, 20), datetime(2022, 2, 1, 0, 20), 3),
    ]
    assert [
        "2021-06-01" in str(path)
        for path in files_before & list_parquet_files(tmp_path / "job")
    ] == [True]


def test_late_report_updates_route_totals_but_not_latest_status(deliver):
    deliver(
        RouteStatus, bus_feed=[make_bus_row(time="9:00", cause="Detour", delay=None)]
    )
    result_df = deliver(
        RouteStatus, bus_feed=[make_bus_row(time="8:00", published="2023-01-01")]
    )
    assert collect_sorted_rows(result_df) == [
        ("bus", 7, 2, 5, datetime(2022, 3, 7, 9), "Detour", None)
    ]


def test_alerts_aggregate_reports_across_services_and_batches(deliver):
    month_end = dict(date="2022-01-31", time="23:15")
    assert (
        deliver(
            HotspotAlerts,
            bus_feed=[make_bus_row(**month_end)],
            subway_feed=[make_subway_row(**month_end)],
        ).count()
        == 0
    )
    next_batch = [
        make_streetcar_row(date="2022-02-01", time=time) for time in ("0:14", "0:15")
    ]
    assert collect_sorted_rows(deliver(HotspotAlerts, streetcar_feed=next_batch)) == [
        ("Elm Station", datetime(2022, 1, 31, 23, 15), 3, 15)
    ]
