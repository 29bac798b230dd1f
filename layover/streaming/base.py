"""Base classes and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layover.functions.clock import MINUTES_PER_DAY, month_at
from layover.operators.cleaning import to_reports
from layover.sources.services import SERVICES, Service
from layover.sources.tables import stream_feeds
from layover.storage.scratch import scratch_space, store
from layover.storage.table import Table, partition_filter


class StreamedTable(ABC):
    """A table at ``PATH/table`` that is updated incrementally from a stream of reports.

    The checkpoint is stored in ``PATH/progress`` and must be kept with the table. On restart,
    Spark replays the unfinished micro-batch with the same ID, so ``absorb`` must be idempotent.
    """

    services: tuple[Service, ...] = SERVICES
    schema: str
    partition_by: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = Table(spark, f"{path}/table", self.schema, self.partition_by)

    @abstractmethod
    def changes(self, reports_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def source(self, data_dir: str) -> DataFrame:
        """Stream reports for the job's services from the feeds in ``data_dir``."""
        return to_reports(stream_feeds(self.spark, data_dir, self.services))

    def start(self, reports_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(reports_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._absorb_and_tidy)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, reports_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        query = self.start(reports_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _absorb_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space():
            self.absorb(batch_df, batch_id)


class StreamedTotals(StreamedTable):
    """A stateful aggregation whose updated rows are upserted into the table by ``key``."""

    key: tuple[str, ...]
    output_mode = "update"

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.table.overwrite(batch_df)
            return
        # Even a replayed batch must be materialized, or the state store would miss its version.
        batch_df = store(batch_df, "changed-totals")
        if batch_id > self.table.recover():
            is_affected = partition_filter(batch_df.select(*self.partition_by))
            unchanged_df = (
                self.table.read()
                .filter(is_affected)
                .join(batch_df, list(self.key), "left_anti")
            )
            self.table.rewrite(
                is_affected, unchanged_df.unionByName(batch_df), batch_id
            )


class MonthRange(NamedTuple):
    """A range of consecutive calendar months, with inclusive bounds in epoch minutes."""

    start: int
    end: int


def collect_month_ranges(df: DataFrame, *minute_cols: Column) -> list[MonthRange]:
    """Return the months containing any value of ``minute_cols``, merged into contiguous ranges.

    Collects one row per month to the driver.
    """
    months_df = df.select(
        F.explode(F.array(*map(month_at, minute_cols))).alias("month")
    ).distinct()
    bounds_df = months_df.select(
        F.unix_date("month"), F.unix_date(F.add_months("month", 1))
    )
    month_ranges = []
    for first_day, next_first_day in sorted(bounds_df.collect()):
        start = first_day * MINUTES_PER_DAY
        if month_ranges and month_ranges[-1].end + 1 == start:
            start = month_ranges.pop().start
        month_ranges.append(MonthRange(start, next_first_day * MINUTES_PER_DAY - 1))
    return month_ranges


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid stack overflow on long lists."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])
