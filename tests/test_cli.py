"""End-to-end tests for each CLI command, from arguments to stored output."""

import re
from pathlib import Path

import pandas as pd
import pytest

from layover import cli
from layover.catalog import ANALYSES
from layover.jobs.history import History
from layover.jobs.reissues import NetworkTable
from layover.jobs.releases import ReleaseStore
from layover.jobs.route_months import RouteMonthSummary
from layover.plans.dashboard.sketches import distinct_counts_by_period
from layover.sources.lake import Lake
from layover.sources.services import BUS
from layover.streaming.hourly import HourlyDelays
from tests.support.books import build_feed_sheet, build_workbook
from tests.support.results import (
    assert_matches_reference_sql,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.support.rows import make_bus_row, make_code_row, make_download_row


@pytest.fixture
def layover(spark, monkeypatch):
    """Run a CLI command on the test Spark session, passing keyword arguments as options."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args, **options):
        cli.main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def test_list_describes_every_analysis(capsys):
    cli.main(["list"])
    listed_names = [
        line.split()[0] for line in capsys.readouterr().out.splitlines() if "." in line
    ]
    assert listed_names == list(ANALYSES)


def test_documentation_lists_every_analysis():
    text = (Path(__file__).parents[1] / "ANALYSES.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(ANALYSES)


def test_report_prints_or_saves_without_overwriting(
    spark, layover, awkward_dir, tmp_path, capsys
):
    layover("report", "hotspot_stations", data=awkward_dir)
    assert "Elm Station" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    layover("report", "subway_knock_on", data=awkward_dir, output=output_path)
    with pytest.raises(Exception, match="already exists"):
        layover("report", "code_lookup", data=awkward_dir, output=output_path)
    assert_matches_reference_sql(
        spark.read.parquet(output_path), "subway_knock_on", awkward_dir
    )


def test_feeds_load_through_lake_into_warehouse(spark, layover, awkward_dir, tmp_path):
    lake_path = tmp_path / "lake"
    warehouse_path = tmp_path / "warehouse"
    layover("ingest-lake", data=awkward_dir, lake=lake_path)
    layover("ingest-lake", data=awkward_dir, lake=lake_path, service="bus", year=2023)
    layover("load-warehouse", lake=lake_path, warehouse=warehouse_path)
    all_delays_df = spark.read.parquet(str(warehouse_path / "all_delays_table"))
    assert_matches_reference_sql(all_delays_df, "all_delays", awkward_dir)

    layover("publish", data=lake_path, warehouse=warehouse_path)
    for name in ("hotspot_stations", "location_heat_map", "dashboard_totals"):
        assert_matches_reference_sql(
            spark.read.parquet(str(warehouse_path / name)), name, awkward_dir
        )


def test_ingests_workbooks_from_files_and_downloads(spark, layover, data, tmp_path):
    def build_bus_workbook(route):
        return build_workbook(
            build_feed_sheet(BUS, [make_bus_row(route=route), make_bus_row(route="5D")])
        )

    lake_path = str(tmp_path / "lake")
    workbook_path = tmp_path / "bus-data-2021.xlsx"
    workbook_path.write_bytes(build_bus_workbook("1"))
    layover(
        "ingest-files",
        lake=lake_path,
        service="bus",
        files=workbook_path,
        format="xlsx",
    )
    data_dir = data(
        workbooks=[
            make_download_row(1, build_bus_workbook("2")),
            make_download_row(2, build_bus_workbook("3"), year=2019),
        ]
    )
    layover("ingest-workbooks", data=data_dir, lake=lake_path, year=2022)
    assert collect_sorted_rows(
        Lake(spark, lake_path).read_feeds()[BUS], "route_text"
    ) == [("1",), ("2",)]


def test_unreadable_code_workbook_leaves_lake_unchanged(layover, data, tmp_path):
    lake_path = tmp_path / "lake"
    csv_path = tmp_path / "bus-data-2022.csv"
    codes_path = tmp_path / "codes.xlsx"
    layover(
        "ingest-lake",
        data=data(bus_feed=[make_bus_row()], code_sheet=[make_code_row("AAA")]),
        lake=lake_path,
    )
    files_before = list_parquet_files(lake_path)
    csv_path.write_text("Route\n8\n")
    # Simulate an HTML error page saved in place of the downloaded workbook.
    codes_path.write_text("<html>Not found</html>")
    with pytest.raises(Exception, match="codes.xlsx"):
        options = dict(lake=lake_path, service="bus", files=csv_path, format="csv")
        layover("ingest-files", f"--code-sheet={codes_path}", **options)
    assert list_parquet_files(lake_path) == files_before


@pytest.mark.parametrize(
    ("command", "job", "result", "name"),
    [
        (["refresh-network", "--build"], NetworkTable, "summary", "monthly_refresh"),
        (
            ["refresh-routes", "--build"],
            RouteMonthSummary,
            "read",
            "route_month_refresh",
        ),
        (["backfill-history"], History, "summary", "history_backfill"),
        (["stream", "hourly-delays"], HourlyDelays, "read", "stream_hourly_delays"),
    ],
)
def test_job_populates_output_table(
    spark, layover, awkward_dir, tmp_path, command, job, result, name
):
    layover(*command, data=awkward_dir, table=tmp_path)
    assert_matches_reference_sql(
        getattr(job(spark, str(tmp_path)), result)(), name, awkward_dir
    )


def test_store_commands_overwrite_existing_totals_and_sketches(
    spark, layover, data, tmp_path
):
    totals_path = str(tmp_path / "totals")
    reach_path = str(tmp_path / "reach")
    for day in ("2021-01-01", "2022-03-07"):
        data_dir = data(bus_feed=[make_bus_row(date=day)])
        layover("store-totals", data=data_dir, table=totals_path)
        layover("store-reach", data=data_dir, table=reach_path)
    assert_matches_reference_sql(
        spark.read.parquet(totals_path), "dashboard_totals", data_dir
    )
    period_counts = collect_sorted_rows(
        distinct_counts_by_period(spark.read.parquet(reach_path)), "period", "places"
    )
    assert period_counts == [("2022", 1), ("2022-03", 1), ("all", 1)]


def test_appends_only_releases_before_cutoff_date(spark, layover, data, tmp_path):
    data_dir = data(
        bus_feed=[
            make_bus_row(published="2022-04-01"),
            make_bus_row(published="2022-05-01", delay=9),
        ]
    )
    layover("append-releases", data=data_dir, table=tmp_path, before="2022-05-01")
    assert collect_sorted_rows(
        ReleaseStore(spark, str(tmp_path)).rows(), "run_no", "delay"
    ) == [(1, 5)]


def test_as_of_writes_point_in_time_bus_feed_snapshot(spark, layover, data, tmp_path):
    data_dir = data(
        bus_feed=[make_bus_row(delay=1)],
        bus_reissue=[make_bus_row(delay=2, published="2022-06-01")],
    )
    layover("track-versions", data=data_dir, table=tmp_path / "history")
    layover("as-of", "2022-05-31", table=tmp_path / "history", output=tmp_path / "then")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "then")), "min_delay"
    ) == [(1,)]


def test_take_over_migrates_lake_of_yearly_files(spark, layover, tmp_path):
    for relative_path in (
        "bus/bus-data-2022",
        "streetcar/streetcar-data-2022",
        "subway/codes",
    ):
        (tmp_path / "old" / relative_path).parent.mkdir(parents=True)
        pd.DataFrame({"Route": ["7", "5D"]}).to_parquet(
            tmp_path / "old" / relative_path
        )
    layover("take-over", f"--yearly-lake={tmp_path}/old", lake=tmp_path / "new")
    feeds = Lake(spark, str(tmp_path / "new")).read_feeds()
    assert [feed_df.count() for feed_df in feeds.values()] == [1, 1, 0]


def test_geocodes_locations_from_stored_gazetteer(spark, layover, data, tmp_path):
    gazetteer_path = tmp_path / "stops.parquet"
    output_path = str(tmp_path / "areas")
    stop = {"name": ["Elm Stn"], "latitude": [1.0], "longitude": [2.0]}
    pd.DataFrame(stop).to_parquet(gazetteer_path)
    layover(
        "geocode",
        "--by-area",
        data=data(bus_feed=[make_bus_row()]),
        gazetteer=gazetteer_path,
        output=output_path,
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1.005, 2.005, 1, 1, 5)
    ]
