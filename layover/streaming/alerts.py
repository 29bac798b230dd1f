"""Streaming alerts for places with many incidents within a sliding window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover.functions.clock import (
    MINUTES_PER_WEEK,
    epoch_minute_to_timestamp,
    month_at,
    time_bucket_index,
)
from layover.functions.measures import (
    sum_delay_minutes_or_zero,
    count_incidents,
    sum_columns,
)
from layover.operators.cleaning import has_place, with_minute
from layover.storage.scratch import new_scratch_path, store
from layover.storage.table import Table, partition_filter
from layover.streaming.base import StreamedTable

# Window duration, slide interval, and the minimum reports in a window to trigger an alert.
PERIOD_MINUTES = 60
STEP_MINUTES = 15
MIN_ALERT_INCIDENTS = 3

_LOOKBACK_MINUTES = PERIOD_MINUTES - STEP_MINUTES
_COUNTS_SCHEMA = (
    "place string, minute bigint, incidents bigint, delay_minutes bigint, month date"
)


class HotspotAlerts(StreamedTable):
    """One row per place and one-hour sliding window that meets the alert threshold.

    Counts per place and 15-minute bucket are stored in ``PATH/counts``, partitioned by month. Each
    micro-batch is merged idempotently into the affected months, whose alerts are then recomputed.
    The only other month read is the following one, since a window can extend into it.
    """

    schema = (
        "place string, period_start timestamp_ntz, incidents bigint, delay_minutes bigint, "
        "month date"
    )
    partition_by = ("month",)

    def changes(self, reports_df: DataFrame) -> DataFrame:
        bucket_start = time_bucket_index(F.col("minute"), STEP_MINUTES) * STEP_MINUTES
        timed_df = with_minute(reports_df.filter(has_place()))
        return timed_df.select("place", bucket_start.alias("minute"), "delay")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        minute, month = F.col("minute"), F.col("month")
        counts_table = Table(
            self.spark, f"{self.path}/counts", _COUNTS_SCHEMA, ("month",)
        )
        new_counts_df = batch_df.groupBy("place", minute).agg(
            count_incidents(), sum_delay_minutes_or_zero()
        )
        new_counts_df = new_counts_df.withColumn("month", month_at(minute))
        if batch_id == 0:
            counts_table.overwrite(new_counts_df.hint("rebalance", "month"))
            alerts_df = find_alert_windows(counts_table.read())
        else:
            new_counts_df = store(new_counts_df, "arrived-counts")
            if batch_id > counts_table.recover():
                is_affected = partition_filter(new_counts_df.select(month))
                merged_df = (
                    counts_table.read().filter(is_affected).unionByName(new_counts_df)
                )
                agg_exprs = sum_columns("incidents", "delay_minutes")
                merged_df = merged_df.groupBy("place", minute, month).agg(*agg_exprs)
                counts_table.rewrite(
                    is_affected, merged_df.hint("rebalance", "month"), batch_id
                )
            start_months = F.array(month_at(minute - _LOOKBACK_MINUTES), month)
            changed_months_df = new_counts_df.select(
                F.explode(start_months).alias("month")
            )
            input_months_df = changed_months_df.union(
                changed_months_df.select(F.add_months(month, 1))
            )
            alerts_df = find_alert_windows(
                counts_table.read().filter(partition_filter(input_months_df))
            ).filter(partition_filter(changed_months_df))
        self.table.replace_partitions(alerts_df.hint("rebalance", "month"))

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


def find_alert_windows(counts_df: DataFrame) -> DataFrame:
    """Sum per-place bucket counts over sliding windows and keep those meeting the alert threshold.

    Each bucket is assigned to the one or two weeks in which its windows start, giving at most 675
    buckets per place and week. Only buckets with enough nearby reports are then exploded into
    their windows, so each bucket is shuffled about once instead of once per window.
    """
    minute, start = F.col("minute"), F.col("start")
    weeks = F.sequence(
        *(
            time_bucket_index(bound, MINUTES_PER_WEEK)
            for bound in (minute - _LOOKBACK_MINUTES, minute)
        )
    )
    window_starts = F.sequence(minute - _LOOKBACK_MINUTES, minute, F.lit(STEP_MINUTES))
    window_spec = Window.partitionBy("place", "week").orderBy(minute)
    return (
        counts_df.withColumn("week", F.explode(weeks))
        .withColumn(
            "nearby",
            F.sum("incidents").over(
                window_spec.rangeBetween(-_LOOKBACK_MINUTES, _LOOKBACK_MINUTES)
            ),
        )
        .filter(F.col("nearby") >= MIN_ALERT_INCIDENTS)
        .withColumn("start", F.explode(window_starts))
        .filter(time_bucket_index(start, MINUTES_PER_WEEK) == F.col("week"))
        .groupBy("place", "week", start)
        .agg(*sum_columns("incidents", "delay_minutes"))
        .filter(F.col("incidents") >= MIN_ALERT_INCIDENTS)
        .withColumns(
            {"period_start": epoch_minute_to_timestamp(start), "month": month_at(start)}
        )
    )


def stream_hotspot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feeds into a new table of hotspot alerts, and return it."""
    job = HotspotAlerts(spark, new_scratch_path(spark, "hotspot-alerts"))
    return job.catch_up(job.source(data_dir))
