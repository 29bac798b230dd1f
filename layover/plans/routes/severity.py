"""Route delay severity metrics that are robust to outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import sum_or_zero
from layover.operators.cleaning import ROUTE_KEY
from layover.operators.quantiles import histogram, medians, percentiles
from layover.storage.scratch import store


def yearly_percentiles(
    road_reports: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the count and exact percentiles of positive delays per route and year."""
    keys = [*ROUTE_KEY, "year"]
    delayed = road_reports.filter(
        "date IS NOT NULL AND route IS NOT NULL AND delay > 0"
    )
    delay_counts = histogram(delayed.withColumn("year", F.year("date")), keys, "delay")
    return percentiles(delay_counts, keys, "delay", percents).withColumnRenamed(
        "size", "incidents"
    )


def headway_impact(road_reports: DataFrame) -> DataFrame:
    """Compute each route's median headway and compare reported gaps against it.

    Headway is the time between vehicles without the incident: a report's gap minus its delay.
    ``doubled_gaps`` counts gaps of at least twice the median headway, and ``mean_stretch`` is the
    mean gap divided by the median headway.
    """
    gap = F.col("gap")
    frequency = F.col("frequency")
    median_headway = F.col("median")
    delayed = road_reports.filter("route IS NOT NULL AND delay > 0 AND gap > delay")
    keys = [*ROUTE_KEY, "headway"]
    with_headway = delayed.withColumn("headway", gap - F.col("delay"))
    gap_counts = store(histogram(with_headway, keys, "gap"), "gaps")
    headway_counts = gap_counts.groupBy(*keys).agg(F.sum(frequency).alias("frequency"))
    mean_gap = F.sum(gap.cast("double") * frequency) / F.sum(frequency)
    return (
        gap_counts.join(
            store(medians(headway_counts, ROUTE_KEY, "headway"), "headways"), ROUTE_KEY
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum(frequency).alias("incidents"),
            F.max(median_headway).alias("usual_headway"),
            sum_or_zero(F.when(gap >= median_headway * 2, frequency)).alias(
                "doubled_gaps"
            ),
            (mean_gap / F.max(median_headway)).alias("mean_stretch"),
        )
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 of positive delays per route and year."""
    return yearly_percentiles(datasets.read_road_rows(spark, data_dir))


def route_headway_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's median headway and how much incidents increase it."""
    return headway_impact(datasets.read_road_rows(spark, data_dir))
