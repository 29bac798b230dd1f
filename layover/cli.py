"""Command-line interface with one subcommand per schedulable job."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from layover import datasets
from layover.catalog import ANALYSES, ANALYSES_BY_TOPIC
from layover.functions.labels import REGION_SUFFIX
from layover.jobs.history import History, read_archives
from layover.jobs.lake import reconcile_row_counts, filter_by_years, store_feeds
from layover.jobs.reissues import NetworkTable
from layover.jobs.releases import ReleaseStore
from layover.jobs.report_history import BusReportHistory
from layover.jobs.route_months import RouteMonthSummary
from layover.jobs.warehouse import Warehouse, load_warehouse
from layover.jobs.workbooks import current_downloads, ingest_workbooks
from layover.jobs.yearly_lake import read_yearly_lake
from layover.operators.editions import select_latest_editions
from layover.plans.dashboard.scorecards import store_filter_totals
from layover.plans.dashboard.sketches import store_distinct_sketches
from layover.plans.places.geocoding import delay_by_area, geocode_locations
from layover.session import build_session
from layover.sources import tables
from layover.sources.lake import Lake
from layover.sources.services import BUS, SERVICES, SUBWAY
from layover.sources.yearly_files import read_code_sheet_file, read_yearly_files
from layover.storage.scratch import scratch_space, store
from layover.streaming.alerts import HotspotAlerts
from layover.streaming.hourly import HourlyDelays
from layover.streaming.route_status import RouteStatus
from layover.streaming.station_episodes import StationEpisodes

SERVICES_BY_NAME = {service.name: service for service in SERVICES}
STREAMS = {
    "hourly-delays": HourlyDelays,
    "route-status": RouteStatus,
    "hotspot-alerts": HotspotAlerts,
    "station-episodes": StationEpisodes,
}
PATH_ARG_HELP = {
    "data": "folder of the input tables; analyses of the feeds also take a lake",
    "lake": "folder of the lake",
    "warehouse": "folder of the warehouse, or a name pattern with {table}",
    "table": "folder of the table that the job maintains",
    "yearly-lake": "folder that holds a folder of yearly Parquet files for each service",
    "gazetteer": "Parquet table of name, latitude and longitude",
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(list_analyses())
        return
    spark = build_session(args.master, dict(args.conf))
    with scratch_space():
        args.run(spark, args)


def list_analyses() -> str:
    """List the analyses that ``report`` accepts by topic, each with its docstring's first line."""
    return "\n\n".join(
        "\n".join(
            [
                topic,
                *(
                    f"  {func.__name__:28} {func.__doc__.splitlines()[0]}"
                    for func in analyses
                ),
            ]
        )
        for topic, analyses in ANALYSES_BY_TOPIC.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="layover", description="Transit delay jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the analyses that report can run.")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=PATH_ARG_HELP[path_arg]
            )
        return subparser

    report_parser = add_command("report", _report, "data")
    report_parser.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help="see the list command"
    )
    _add_output_args(report_parser)

    _add_service_year_args(add_command("ingest-lake", _ingest_lake, "data", "lake"))
    add_command("take-over", _take_over, "yearly-lake", "lake")

    files_parser = add_command("ingest-files", _ingest_files, "lake")
    files_parser.add_argument("--service", required=True, choices=SERVICES_BY_NAME)
    files_parser.add_argument(
        "--files", required=True, help="wildcard pattern; give whole years"
    )
    files_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "xlsx"]
    )
    files_parser.add_argument(
        "--code-sheet", help="the code sheet, as .xlsx or as Parquet"
    )

    workbooks_parser = add_command(
        "ingest-workbooks", _ingest_workbooks, "data", "lake"
    )
    _add_service_year_args(workbooks_parser)
    workbooks_parser.add_argument(
        "--all-links", action="store_true", help="superseded downloads count too"
    )
    workbooks_parser.add_argument(
        "--published", metavar="DAY", help="when the downloads were released"
    )

    load_parser = add_command("load-warehouse", _load_warehouse, "lake", "warehouse")
    load_parser.add_argument(
        "--mode", default="overwrite", choices=["overwrite", "append"]
    )
    load_parser.add_argument(
        "--plain-codes", action="store_true", help="do not describe delay codes"
    )
    load_parser.add_argument(
        "--region-suffix", default=REGION_SUFFIX, help="follows each road location"
    )
    _add_data_source_args(load_parser)

    publish_parser = add_command("publish", _publish, "data", "warehouse")
    publish_parser.add_argument(
        "--name",
        action="append",
        choices=ANALYSES,
        metavar="NAME",
        help="an analysis to publish",
    )
    _add_data_source_args(publish_parser)

    append_parser = add_command("append-releases", _append_releases, "data", "table")
    append_parser.add_argument(
        "--before", metavar="DAY", help="only releases published before this day"
    )

    for name, handler in [
        ("refresh-network", _refresh_network),
        ("refresh-routes", _refresh_routes),
    ]:
        refresh_parser = add_command(name, handler, "data", "table")
        refresh_parser.add_argument(
            "--build", action="store_true", help="first build it from the feeds"
        )

    add_command("track-versions", _track_versions, "data", "table")
    as_of_parser = add_command("as-of", _as_of, "table")
    as_of_parser.add_argument("time", metavar="TIME", help="a day, or a day and a time")
    _add_output_args(as_of_parser)

    add_command("backfill-history", _backfill_history, "data", "table")
    add_command("store-totals", _store_totals, "data", "table")
    add_command("store-reach", _store_reach, "data", "table")

    geocode_parser = add_command("geocode", _geocode, "data", "gazetteer")
    geocode_parser.add_argument(
        "--by-area", action="store_true", help="add up by map area"
    )
    _add_output_args(geocode_parser)

    stream_parser = add_command("stream", _stream, "data", "table")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one analysis and show or save its result."""
    _write_or_show(ANALYSES[args.name](spark, args.data), args)


def _ingest_lake(spark: SparkSession, args: Namespace) -> None:
    """Ingest the feeds and the code sheet into the lake."""
    services = [SERVICES_BY_NAME[name] for name in args.service or SERVICES_BY_NAME]
    lake = Lake(spark, args.lake)
    feeds = tables.read_feeds(spark, args.data, services)
    if args.year:
        feeds = filter_by_years(feeds, args.year)
    if SUBWAY in services:
        lake.code_sheet.overwrite(tables.read_code_sheet(spark, args.data))
    store_feeds(feeds, lake)
    _show(reconcile_row_counts(feeds, lake))


def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest one service's yearly workbooks, or their exports, into the lake."""
    lake = Lake(spark, args.lake)
    service = SERVICES_BY_NAME[args.service]
    # Parse and materialize all input once up front, so an unreadable file leaves the lake unchanged.
    feeds = {
        service: store(
            read_yearly_files(spark, args.files, service, args.format), "sheets"
        )
    }
    if args.code_sheet:
        lake.code_sheet.overwrite(
            store(read_code_sheet_file(spark, args.code_sheet), "codes")
        )
    store_feeds(feeds, lake)
    _show(reconcile_row_counts(feeds, lake))


def _take_over(spark: SparkSession, args: Namespace) -> None:
    """Migrate an existing lake of yearly Parquet files, with its code sheet, into the lake."""
    lake, (feeds, code_sheet) = Lake(spark, args.lake), read_yearly_lake(
        spark, args.yearly_lake
    )
    lake.code_sheet.overwrite(store(code_sheet, "codes"))
    store_feeds(feeds, lake)
    _show(reconcile_row_counts(feeds, lake))


def _ingest_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Ingest the current workbook downloads into the lake and show the unreadable ones."""
    lake = Lake(spark, args.lake)
    downloads = tables.read_workbooks(spark, args.data)
    services = args.service and [SERVICES_BY_NAME[name] for name in args.service]
    selected_downloads = downloads if args.all_links else current_downloads(downloads)
    ingest_workbooks(selected_downloads, lake, services, args.year, args.published)
    _show(lake.unreadable_workbooks.read())


def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the five warehouse tables from the lake."""
    lake = Lake(spark, args.lake)
    warehouse = _build_warehouse(spark, args)
    _show(
        load_warehouse(
            lake, warehouse, args.mode, not args.plain_codes, args.region_suffix
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one warehouse table per analysis, defaulting to the dashboard analyses."""
    analyses = (
        [ANALYSES[name] for name in args.name]
        if args.name
        else ANALYSES_BY_TOPIC["Dashboard"]
    )
    results = {analysis.__name__: analysis(spark, args.data) for analysis in analyses}
    print(*_build_warehouse(spark, args).write(results, "overwrite"), sep="\n")


def _append_releases(spark: SparkSession, args: Namespace) -> None:
    """Append the monthly releases that are not loaded yet, and show them."""
    releases = ReleaseStore(spark, args.table)
    feeds = tables.read_feeds(spark, args.data)
    codes = datasets.load_delay_codes(spark, args.data)
    run_no = releases.append(feeds, codes, args.before)
    _show(releases.summary().filter(f"run_no = {run_no}"))


def _refresh_network(spark: SparkSession, args: Namespace) -> None:
    """Apply reissued bus workbooks to the stored network table."""
    network = NetworkTable(spark, args.table)
    if args.build:
        network.build(datasets.read_warehouse_rows(spark, args.data))
    network.apply(select_latest_editions(tables.read_bus_reissue(spark, args.data)))
    _show(network.summary().filter("reissued"))


def _refresh_routes(spark: SparkSession, args: Namespace) -> None:
    """Apply reissued bus workbooks to the stored summary by route and month."""
    summary = RouteMonthSummary(spark, args.table)
    if args.build:
        summary.build(datasets.reports(spark, args.data, [BUS]))
    summary.apply(select_latest_editions(tables.read_bus_reissue(spark, args.data)))
    _show(summary.read().filter("incidents_change <> 0 OR minutes_change <> 0"))


def _track_versions(spark: SparkSession, args: Namespace) -> None:
    """Add new releases and editions of the bus workbooks to their version history."""
    history = BusReportHistory(spark, args.table)
    history.add_releases(tables.read_feeds(spark, args.data, [BUS])[BUS])
    history.add_editions(tables.read_bus_reissue(spark, args.data))
    _show(history.versions().groupBy("valid_from").count())


def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Query a point-in-time snapshot of the bus feed from its version history."""
    _write_or_show(BusReportHistory(spark, args.table).as_of(args.time), args)


def _backfill_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history table from the text archives and feeds, quarantining rejected lines."""
    history = History(spark, args.table)
    history.backfill(
        datasets.reports(spark, args.data), read_archives(spark, args.data)
    )
    _show(history.summary())


def _store_totals(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the totals that the dashboard's filters read."""
    _show(
        store_filter_totals(datasets.read_warehouse_rows(spark, args.data), args.table)
    )


def _store_reach(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the monthly sketches of distinct places and vehicles."""
    sketches = store_distinct_sketches(datasets.reports(spark, args.data), args.table)
    _show(sketches.select("service_type", "month", "incidents"))


def _geocode(spark: SparkSession, args: Namespace) -> None:
    """Geocode road locations using a gazetteer."""
    road_df = datasets.read_road_rows(spark, args.data)
    gazetteer_df = spark.read.parquet(args.gazetteer)
    geocoded_df = geocode_locations(road_df, gazetteer_df)
    _write_or_show(delay_by_area(geocoded_df) if args.by_area else geocoded_df, args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table from new feed files."""
    job = STREAMS[args.name](spark, args.table)
    job.start(job.source(args.data), args.every).awaitTermination()


def _add_service_year_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--service", action="append", choices=SERVICES_BY_NAME, help="only this one"
    )
    parser.add_argument("--year", action="append", type=int, help="only this file year")


def _add_data_source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", default="parquet", help="any Spark data source")
    parser.add_argument(
        "--in-catalog", action="store_true", help="the warehouse is a database"
    )
    _add_key_value_arg(parser, "--option", "an option of the data source")


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="save the whole result in this new folder")
    parser.add_argument(
        "--format", default="parquet", help="format of the saved result"
    )


def _add_key_value_arg(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=parse_key_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.format, dict(args.option), args.in_catalog
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.orderBy(df.columns).show(MAX_DISPLAY_ROWS, truncate=60)
