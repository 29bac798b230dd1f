"""Row count audits and reconciliation between the raw feeds and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import delay_minutes, sum_or_zero
from layover.functions.numbers import narrow
from layover.operators.cleaning import passes_route_check, union_raw_feeds, to_reports
from layover.operators.combine import union_all
from layover.sources.services import BUS, ROAD_SERVICES, SUBWAY
from layover.sources.tables import Feeds


def count_raw_rows(feeds: Feeds) -> DataFrame:
    """Count the rows in each feed without reading any columns. Empty feeds report 0."""
    return union_all(
        feed.agg(
            F.lit(service.name).alias("service_type"), F.count("*").alias("row_count")
        )
        for service, feed in feeds.items()
    )


def count_by_service(df: DataFrame) -> DataFrame:
    """Count rows per service. Services with no rows are omitted."""
    return df.groupBy("service_type").agg(F.count("*").alias("row_count"))


def count_vehicle_id_coverage(reports: DataFrame) -> DataFrame:
    """Return one row with the total report count and the nonzero, zero and null vehicle counts."""
    vehicle = F.col("vehicle")
    return reports.agg(
        F.count("*").alias("total_rows"),
        F.count_if(vehicle != 0).alias("nonzero_rows"),
        F.count_if(vehicle == 0).alias("zero_rows"),
        F.count_if(vehicle.isNull()).alias("null_rows"),
    )


def summarize_rejections(feeds: Feeds) -> DataFrame:
    """Return the row count, delay minutes and date range for each non-numeric route value."""
    date = F.col("report_date").cast("date")
    return (
        union_raw_feeds(feeds)
        .filter(~passes_route_check())
        .groupBy("service_type", "route_text")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.sum(narrow(F.col("min_delay"))).alias("delay_minutes"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )


def match_codes(subway_reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Classify each delay code as ``unknown``, ``unused``, ``ambiguous`` or ``ok``.

    The warehouse join drops rows with unknown codes and duplicates rows with ambiguous codes.
    This audit counts feed rows and lookup entries in a single aggregation instead of joining them.
    """
    feed_codes = subway_reports.selectExpr("cause AS code", "false AS listed", "delay")
    lookup_codes = codes.selectExpr("Delay_Code AS code", "true AS listed")
    lookup_count = F.count_if("listed")
    feed_count = F.count_if(~F.col("listed"))
    status = (
        F.when(lookup_count == 0, "unknown")
        .when(feed_count == 0, "unused")
        .when(lookup_count > 1, "ambiguous")
        .otherwise("ok")
    )
    return (
        feed_codes.unionByName(lookup_codes, allowMissingColumns=True)
        .groupBy("code")
        .agg(
            lookup_count.alias("list_entries"),
            feed_count.alias("feed_rows"),
            (lookup_count * feed_count).alias("warehouse_rows"),
            delay_minutes(),
            status.alias("status"),
        )
    )


def reconcile_rows(feeds: Feeds, codes: DataFrame) -> DataFrame:
    """Reconcile raw and warehouse row counts for each service.

    Warehouse rows equal raw rows, minus route rejections and rows with unmatched codes, plus
    duplicates introduced by the code lookup join.
    """
    zero = F.lit(0).cast("bigint")
    matches = F.col("list_entries")
    feed_count = F.col("feed_rows")
    has_valid_route = passes_route_check()
    road_counts = [
        union_raw_feeds({service: feeds[service]}).agg(
            F.lit(service.name).alias("service_type"),
            F.count("*").alias("raw_rows"),
            (F.count("*") - F.count_if(has_valid_route)).alias("route_rejected"),
            zero.alias("code_lost"),
            zero.alias("code_added"),
            F.count_if(has_valid_route).alias("warehouse_rows"),
        )
        for service in ROAD_SERVICES
    ]
    subway_counts = match_codes(to_reports({SUBWAY: feeds[SUBWAY]}), codes).agg(
        F.lit(SUBWAY.name).alias("service_type"),
        sum_or_zero(feed_count).alias("raw_rows"),
        zero.alias("route_rejected"),
        sum_or_zero(F.when(matches == 0, feed_count)).alias("code_lost"),
        sum_or_zero(F.when(matches > 1, (matches - 1) * feed_count)).alias(
            "code_added"
        ),
        sum_or_zero("warehouse_rows").alias("warehouse_rows"),
    )
    return union_all([*road_counts, subway_counts])


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each feed."""
    return count_raw_rows(datasets.read_raw_feeds(spark, data_dir))


def service_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the road table's rows by service (bus and streetcar)."""
    return count_by_service(datasets.read_road_rows(spark, data_dir))


def nonzero_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bus reports with nonzero, zero and null vehicle IDs."""
    return count_vehicle_id_coverage(datasets.reports(spark, data_dir, [BUS]))


def rejected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the route values that fail the numeric check, with their total delay."""
    return summarize_rejections(datasets.read_raw_feeds(spark, data_dir, ROAD_SERVICES))


def code_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit subway delay codes, flagging those that drop rows, duplicate rows or are unused."""
    return match_codes(
        datasets.read_subway_rows(spark, data_dir),
        datasets.load_delay_codes(spark, data_dir),
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each service's row counts from raw feed to warehouse."""
    codes = datasets.load_delay_codes(spark, data_dir)
    return reconcile_rows(datasets.read_raw_feeds(spark, data_dir), codes)
