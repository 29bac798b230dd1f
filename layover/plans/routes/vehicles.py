"""Vehicle reliability and repeat incident metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import (
    MINUTES_PER_HOUR,
    MINUTES_PER_WEEK,
    time_bucket_index,
)
from layover.functions.measures import count_incidents, sum_or_zero
from layover.operators.cleaning import with_minute

# Time bucket size. Bounds each window partition's sort, however many reports a vehicle has.
SEASON_MINUTES = 13 * MINUTES_PER_WEEK


def vehicle_reliability(
    reports: DataFrame, lookback_minutes: int = MINUTES_PER_WEEK
) -> DataFrame:
    """Compute each vehicle's incident count, mean time between incidents and repeat count.

    ``comebacks`` counts reports where the same vehicle had the same cause at most
    ``lookback_minutes`` earlier. Only the previous minute with that cause matters, so no self-join
    is needed. Rows near the end of a time bucket are replicated into the next bucket, where they
    are used for the lookback but not counted.
    """
    # Put the most selective key first so most sort comparisons resolve on the first column.
    keys = ["vehicle", "service_type", "cause"]
    minute = F.col("minute")
    count = F.col("incidents")
    event_bucket = time_bucket_index(minute, SEASON_MINUTES)
    buckets = F.sequence(
        event_bucket, time_bucket_index(minute + lookback_minutes, SEASON_MINUTES)
    )
    elapsed = minute - F.lag(minute).over(
        Window.partitionBy(*keys, "season").orderBy(minute)
    )
    span_hours = (F.max(minute) - F.min(minute)) / MINUTES_PER_HOUR
    return (
        with_minute(reports.filter("vehicle <> 0"))
        .groupBy(*keys, minute)
        .agg(count_incidents())
        .withColumn("season", F.explode(buckets))
        .withColumn(
            "came_back", (elapsed <= lookback_minutes) & F.col("cause").isNotNull()
        )
        .filter(F.col("season") == event_bucket)
        .groupBy("service_type", "vehicle")
        .agg(
            F.sum(count).alias("incidents"),
            F.try_divide(span_hours, F.sum(count) - 1).alias("mean_hours_between"),
            sum_or_zero(F.when(F.col("came_back"), count)).alias("comebacks"),
        )
    )


def vehicle_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's incident frequency and how often a cause recurs within a week."""
    return vehicle_reliability(datasets.reports(spark, data_dir))
