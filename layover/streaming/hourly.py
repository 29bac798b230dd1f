"""Streaming incident and delay totals per service and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.clock import (
    MINUTES_PER_HOUR,
    epoch_minute_to_timestamp,
    time_bucket_index,
)
from layover.functions.measures import delay_minutes, count_incidents
from layover.operators.cleaning import with_minute
from layover.storage.scratch import new_scratch_path
from layover.streaming.base import StreamedTotals


class HourlyDelays(StreamedTotals):
    """Hourly totals by event time; a late report updates the hour in which its incident occurred.

    The state holds one row per service and hour, so it grows with time, not with report volume.
    """

    schema = (
        "service_type string, hour_start timestamp_ntz, incidents bigint, delay_minutes bigint, "
        "max_delay int, year int"
    )
    key = ("service_type", "hour_start")
    partition_by = ("year",)

    def changes(self, reports_df: DataFrame) -> DataFrame:
        return (
            with_minute(reports_df)
            .groupBy(
                "service_type",
                time_bucket_index(F.col("minute"), MINUTES_PER_HOUR).alias("hour"),
            )
            .agg(count_incidents(), delay_minutes(), F.max("delay").alias("max_delay"))
            .withColumn(
                "hour_start",
                epoch_minute_to_timestamp(F.col("hour") * MINUTES_PER_HOUR),
            )
            .withColumn("year", F.year("hour_start"))
            .drop("hour")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("year")


def stream_hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feeds into a new table of hourly incidents and delay minutes, and return it."""
    job = HourlyDelays(spark, new_scratch_path(spark, "hourly-delays"))
    return job.catch_up(job.source(data_dir))
