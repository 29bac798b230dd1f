"""Totals by route, line and direction, and for every combination of dashboard filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.labels import UNKNOWN, delay_band, heading, line_name
from layover.functions.measures import (
    delay_minutes,
    delay_summary,
    count_incidents,
    known_vehicle,
    sum_columns,
)
from layover.operators.cleaning import ROUTE_KEY
from layover.storage.scratch import new_scratch_path
from layover.storage.table import Table

FILTERS = ["service_type", "year", "delay_band"]
FILTER_TOTALS_SCHEMA = (
    "service_type string, year string, delay_band string, "
    "incidents bigint, delay_minutes bigint, active_days bigint"
)


def delay_by_route(road_reports: DataFrame) -> DataFrame:
    """Aggregate delays, gaps and distinct vehicles by route; overflowing numbers share a group."""
    return road_reports.groupBy(*ROUTE_KEY).agg(
        *delay_summary(),
        F.max("delay").alias("max_delay"),
        F.sum("gap").alias("gap_minutes"),
        F.count_distinct(known_vehicle()).alias("vehicles"),
    )


def delay_by_line(subway_reports: DataFrame) -> DataFrame:
    """Aggregate delays and gaps by line display name, and count reports with a positive delay."""
    return subway_reports.groupBy(line_name(F.col("line")).alias("Line")).agg(
        *delay_summary(),
        F.sum("gap").alias("gap_minutes"),
        F.count_if(F.col("delay") > 0).alias("delaying_incidents"),
    )


def delay_by_direction(reports: DataFrame) -> DataFrame:
    """Aggregate delay by service and direction: N, S, E, W, B (both ways) or unknown."""
    direction = heading(F.col("direction")).alias("heading")
    return reports.groupBy("service_type", direction).agg(*delay_summary())


def store_filter_totals(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite the table of totals for every filter combination, where ``all`` means no filter.

    Reports are pre-aggregated by day so that the cube expands daily totals instead of every row.
    """
    daily_totals = (
        reports.groupBy(
            "service_type", "date", delay_band(F.col("delay")).alias("delay_band")
        )
        .agg(count_incidents(), delay_minutes())
        .withColumn("year", F.coalesce(F.year("date").cast("string"), F.lit(UNKNOWN)))
    )
    totals = daily_totals.cube(*FILTERS).agg(
        *sum_columns("incidents", "delay_minutes"),
        F.count_distinct("date").alias("active_days"),
    )
    table = Table(reports.sparkSession, path, FILTER_TOTALS_SCHEMA)
    table.overwrite(totals.fillna("all", FILTERS))
    return table.read()


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard for every bus and streetcar route."""
    return delay_by_route(datasets.read_road_rows(spark, data_dir))


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard for every subway line, using the same rows as the warehouse."""
    return delay_by_line(datasets.read_coded_subway_rows(spark, data_dir))


def direction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay totals by service and normalized direction of travel."""
    return delay_by_direction(datasets.read_warehouse_rows(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return totals for all eight grouping sets of service, year and delay band."""
    reports = datasets.read_warehouse_rows(spark, data_dir)
    return store_filter_totals(reports, new_scratch_path(spark, "totals"))
