"""Ingest raw feeds into the lake, rejecting road service rows without a route number."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.file_names import file_year
from layover.functions.measures import sum_or_zero
from layover.functions.numbers import is_numeric, narrow
from layover.operators.cleaning import passes_route_check, union_raw_feeds
from layover.sources.lake import SERVICE_YEAR, Lake
from layover.sources.services import Service
from layover.sources.tables import Feeds, read_feeds
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import new_scratch_path


def filter_by_years(feeds: Feeds, years: Collection[int]) -> Feeds:
    """Filter the feeds to the given file years, so that only those years are re-ingested."""
    year_filter = file_year(F.col("source_file")).isin(list(years))
    return {service: feed.filter(year_filter) for service, feed in feeds.items()}


def store_feeds(feeds: Feeds, lake: Lake) -> None:
    """Overwrite the partition for each service and year present in ``feeds``.

    Rows are written to the year partitions without a shuffle. Other years are untouched, so
    reruns are idempotent and a failed year can be retried on its own. Until that retry succeeds,
    the lake rejects reads of the affected service.
    """
    run_concurrently(
        lake.spark, *(partial(_store_feed, *item, lake) for item in feeds.items())
    )


def reconcile_row_counts(feeds: Feeds, lake: Lake) -> DataFrame:
    """Return rows read, rejected and stored, and stored delay minutes, per feed and year."""
    combined_df = (
        union_raw_feeds(feeds)
        .groupBy("service_type", "source_file")
        .agg(
            F.count("*").alias("read"),
            F.count_if(~passes_route_check()).alias("rejected"),
        )
        .withColumn("file_year", file_year(F.col("source_file")))
    )
    for service in feeds:
        tag_columns = {"service_type": F.lit(service.name), "stored": F.lit(True)}
        stored_df = (
            lake.feed(service)
            .read()
            .select("file_year", "min_delay")
            .withColumns(tag_columns)
        )
        combined_df = combined_df.unionByName(stored_df, allowMissingColumns=True)
    return (
        combined_df.groupBy(*SERVICE_YEAR)
        .agg(
            sum_or_zero("read").alias("rows_read"),
            sum_or_zero("rejected").alias("rows_rejected"),
            F.count("stored").alias("rows_stored"),
            F.sum(narrow(F.col("min_delay"))).alias("delay_minutes"),
        )
        .filter("rows_read > 0")
    )


def lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds into a new lake and reconcile row counts per service and year."""
    feeds = read_feeds(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    store_feeds(feeds, lake)
    return reconcile_row_counts(feeds, lake)


def _store_feed(service: Service, feed: DataFrame, lake: Lake) -> None:
    table = lake.feed(service)
    year_col = file_year(F.col("source_file")).alias("file_year")
    is_valid = (
        is_numeric(F.col(service.route_column)) if service.route_column else F.lit(True)
    )
    file_routes_df = feed.select(
        "source_file", *filter(None, [service.route_column])
    ).distinct()
    has_valid_rows = dict(
        file_routes_df.groupBy(year_col).agg(F.bool_or(is_valid)).collect()
    )
    with lake.ingesting({service: {("feed", year) for year in has_valid_rows}}):
        # A year with only rejected rows writes nothing, so clear its stale rows explicitly.
        table.empty_partitions(
            [year] for year in has_valid_rows if not has_valid_rows[year]
        )
        table.replace_partitions(feed.filter(is_valid).select("*", year_col))
