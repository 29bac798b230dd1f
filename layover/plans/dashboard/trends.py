"""Delay trends by month, weekday and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import hour_of, month_number, truncate_to_month
from layover.functions.measures import delay_summary


def delay_by_month(reports: DataFrame) -> DataFrame:
    """Aggregate delay by service and month. The change is null after a month without reports."""
    month_window = Window.partitionBy("service_type").orderBy(
        month_number(F.col("month"))
    )
    minutes = F.col("delay_minutes")
    return (
        reports.filter("date IS NOT NULL")
        .groupBy("service_type", truncate_to_month(F.col("date")).alias("month"))
        .agg(*delay_summary())
        .withColumn(
            "minutes_change",
            minutes - F.first(minutes).over(month_window.rangeBetween(-1, -1)),
        )
    )


def delay_by_weekday_and_hour(reports: DataFrame) -> DataFrame:
    """Aggregate delay by service, recorded weekday and hour. Invalid times get a null hour."""
    day = F.col("day_name").alias("Day")
    hour = hour_of(F.col("time_text")).alias("hour")
    return reports.groupBy("service_type", day, hour).agg(*delay_summary())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's monthly incidents, delay minutes and month-over-month change."""
    return delay_by_month(datasets.read_warehouse_rows(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's delay by weekday and hour, handling both time formats."""
    return delay_by_weekday_and_hour(datasets.read_warehouse_rows(spark, data_dir))
