"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import truncate_to_month
from layover.functions.measures import count_incidents, known_vehicle
from layover.operators.cleaning import has_place
from layover.storage.scratch import new_scratch_path
from layover.storage.table import Table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Each HyperLogLog (HLL) sketch has 2**14 buckets: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14
DISTINCT_SKETCH_SCHEMA = (
    "service_type string, month date, incidents bigint, places binary, vehicles binary"
)

# A frequent-items sketch that tracks k items overcounts by less than 3 / k of all rows. Tracking
# this many per potentially frequent place keeps the error under an eighth of the threshold.
TRACKED_PER_FREQUENT_PLACE = 24
# Per-task sketches are first merged in this many groups so that no single task merges them all.
MERGE_GROUPS = 512


def monthly_quantiles(reports: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of positive delays by service and month."""
    estimates = F.percentile_approx(
        "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        reports.filter("date IS NOT NULL AND delay > 0")
        .groupBy("service_type", truncate_to_month(F.col("date")).alias("month"))
        .agg(
            count_incidents(),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def store_distinct_sketches(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite the table of place and vehicle HLL sketches, with one row per service and month."""
    # HLL sketches ignore empty strings, which are valid places here, so hash the value first.
    place_hash = F.when(has_place(), F.xxhash64("place"))
    table = Table(reports.sparkSession, path, DISTINCT_SKETCH_SCHEMA)
    table.overwrite(
        reports.filter("date IS NOT NULL")
        .groupBy("service_type", truncate_to_month(F.col("date")).alias("month"))
        .agg(
            count_incidents(),
            F.hll_sketch_agg(place_hash, SKETCH_BITS).alias("places"),
            F.hll_sketch_agg(known_vehicle(), SKETCH_BITS).alias("vehicles"),
        )
    )
    return table.read()


def distinct_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts by month, by year and overall (``all``)."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)

    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("service_type", "period")
        .agg(
            F.sum("incidents").alias("incidents"),
            estimate_distinct("places"),
            estimate_distinct("vehicles"),
        )
    )


def frequent_places(reports: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Find places in at least ``1 / one_in_n`` of reports, in a single pass with bounded memory.

    Counts are upper bounds: there are no false negatives, but places just below the threshold
    may be included.
    """
    max_items_tracked = TRACKED_PER_FREQUENT_PLACE * one_in_n
    total = F.col("total_reports")
    return (
        reports.filter(has_place())
        .select("place", (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(place, {max_items_tracked}) AS sketch"),
            count_incidents(),
        )
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("incidents").alias("total_reports"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in_n})")), total
        )
        .toDF("place", "incidents", "total_reports")
        .filter(F.col("incidents") * one_in_n >= total)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive delays by service and month."""
    return monthly_quantiles(datasets.read_warehouse_rows(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of places and vehicles with delays by month, by year and overall."""
    reports = datasets.reports(spark, data_dir)
    return distinct_counts_by_period(
        store_distinct_sketches(reports, new_scratch_path(spark, "reach"))
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent places across all services without counting the long tail."""
    return frequent_places(datasets.reports(spark, data_dir))
