"""Route trends over time. Windows sort monthly or daily aggregates, never individual reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import month_number, truncate_to_month
from layover.functions.measures import sum_delay_minutes_or_zero, count_incidents
from layover.operators.cleaning import ROUTE_KEY


def compare_year_over_year(road_reports: DataFrame) -> DataFrame:
    """Compare each route's monthly totals with the same month a year earlier, where available."""
    month_window = Window.partitionBy(*ROUTE_KEY).orderBy(month_number(F.col("month")))
    prior_year_window = month_window.rangeBetween(-12, -12)
    return (
        _route_totals_by_period(
            road_reports, truncate_to_month(F.col("date")).alias("month")
        )
        .withColumns(
            {
                "prior_incidents": F.first("incidents").over(prior_year_window),
                "prior_minutes": F.first("delay_minutes").over(prior_year_window),
            }
        )
        .withColumn("minutes_ratio", F.try_divide("delay_minutes", "prior_minutes"))
    )


def find_spikes(
    road_reports: DataFrame, days: int = 28, factor: int = 3, min_incidents: int = 5
) -> DataFrame:
    """Find route-days with at least ``min_incidents`` and more than ``factor`` times the baseline.

    The baseline is the mean daily incident count over the preceding ``days`` days, counting days
    without reports as 0. A route is not flagged until it has at least that much history.
    """
    day_window = Window.partitionBy(*ROUTE_KEY).orderBy(F.unix_date("day"))
    trailing_sum = F.coalesce(
        F.sum("incidents").over(day_window.rangeBetween(-days, -1)), F.lit(0)
    )
    count = F.col("incidents")
    prior_count = F.col("before")
    return (
        _route_totals_by_period(road_reports, F.col("date").alias("day"))
        .withColumns({"before": trailing_sum, "since": F.min("day").over(day_window)})
        .filter(F.datediff("day", "since") >= days)
        .filter((count >= min_incidents) & (count * days > prior_count * factor))
        .select(
            *ROUTE_KEY,
            "day",
            count,
            (prior_count / days).alias("baseline"),
            "delay_minutes"
        )
    )


def route_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly totals year over year."""
    return compare_year_over_year(datasets.read_road_rows(spark, data_dir))


def route_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a route's incident count spiked above its trailing four-week average."""
    return find_spikes(datasets.read_road_rows(spark, data_dir))


def _route_totals_by_period(road_reports: DataFrame, period: Column) -> DataFrame:
    valid_reports = road_reports.filter("date IS NOT NULL AND route IS NOT NULL")
    return valid_reports.groupBy(*ROUTE_KEY, period).agg(
        count_incidents(), sum_delay_minutes_or_zero()
    )
