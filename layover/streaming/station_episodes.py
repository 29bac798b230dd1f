"""Sessionize the incidents at each subway station into episodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.clock import epoch_minute_to_timestamp, month_at
from layover.functions.measures import (
    sum_delay_minutes_or_zero,
    count_incidents,
    sum_columns,
)
from layover.operators.cleaning import has_place, with_minute
from layover.operators.spells import sessionize_spans, aggregate_slot_spans
from layover.sources.services import SUBWAY
from layover.storage.scratch import new_scratch_path, store
from layover.streaming.base import (
    MonthRange,
    StreamedTable,
    any_of,
    collect_month_ranges,
)

# Reports at most this many minutes apart belong to the same episode.
EPISODE_GAP = 30


class StationEpisodes(StreamedTable):
    """One row per episode. A late report can extend any episode or merge two into one.

    The table is partitioned by episode start and end month. This lets a micro-batch find every
    episode it could affect, however long ago it began, and prune the other partitions.
    """

    services = (SUBWAY,)
    schema = (
        "place string, first bigint, last bigint, incidents bigint, delay_minutes bigint, "
        "first_month date, last_month date"
    )
    partition_by = ("first_month", "last_month")

    def changes(self, reports_df: DataFrame) -> DataFrame:
        return with_minute(reports_df.filter(has_place())).select(
            "place", "minute", "delay"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = aggregate_slot_spans(
            batch_df,
            ["place"],
            EPISODE_GAP,
            count_incidents(),
            sum_delay_minutes_or_zero(),
        )
        if batch_id == 0:
            self.table.overwrite(merge_spans(spans_df))
        elif batch_id > self.table.recover():
            spans_df = store(spans_df.drop("slot"), "new-spans")
            month_ranges = collect_month_ranges(
                spans_df, F.col("first") - EPISODE_GAP, F.col("last") + EPISODE_GAP
            )
            is_affected = any_of(
                [_overlaps(month_range) for month_range in month_ranges]
            )
            existing_df = self.table.read().filter(is_affected).select(spans_df.columns)
            self.table.rewrite(
                is_affected, merge_spans(existing_df.unionByName(spans_df)), batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read().select(
            F.col("place").alias("Station"),
            epoch_minute_to_timestamp(F.col("first")).alias("started_at"),
            epoch_minute_to_timestamp(F.col("last")).alias("ended_at"),
            "incidents",
            "delay_minutes",
        )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each station's stored episodes and new spans at most ``EPISODE_GAP`` minutes apart."""
    return (
        sessionize_spans(spans_df, ["place"], EPISODE_GAP)
        .groupBy("place", F.col("spell").alias("first"))
        .agg(F.max("last").alias("last"), *sum_columns("incidents", "delay_minutes"))
        .withColumns(
            {f"{bound}_month": month_at(F.col(bound)) for bound in ("first", "last")}
        )
        .hint("rebalance", "first_month")
    )


def stream_station_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subway feed into a new table of each station's episodes, and return it."""
    job = StationEpisodes(spark, new_scratch_path(spark, "station-episodes"))
    return job.catch_up(job.source(data_dir))


def _overlaps(month_range: MonthRange) -> Column:
    starts_by_range_end = F.col("first_month") <= month_at(F.lit(month_range.end))
    return starts_by_range_end & (
        F.col("last_month") >= month_at(F.lit(month_range.start))
    )
