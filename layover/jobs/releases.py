"""Scheduled appends that load every monthly release exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import delay_minutes
from layover.operators.cleaning import REPORT_SCHEMA, to_reports
from layover.operators.codes import to_warehouse_rows
from layover.operators.combine import union_all
from layover.sources.tables import Feeds, read_feeds
from layover.storage import files
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import new_scratch_path, store
from layover.storage.table import Table

RELEASE_KEY = ["service_type", "published_at"]
LEDGER_SCHEMA = "service_type string, published_at timestamp_ntz"
FILES_SCHEMA = "file bigint"

# Fingerprint of a feed file's current state. Spark evaluates filters on it before opening the file.
_FILE_HASH_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class ReleaseStore:
    """Warehouse rows in ``rows/`` and a release ledger in ``ledger/``, both partitioned by run.

    Each run writes only its own partitions and commits by writing a marker to ``runs/``. Readers
    ignore an uncommitted run, and the next run reuses its number and overwrites its output.
    ``files/`` tracks fully loaded feed files so that later runs skip them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(
        self, feeds: Feeds, codes_df: DataFrame, published_before: str | None = None
    ) -> int:
        """Load releases not yet in the ledger, with an optional cutoff; return the run number.

        ``feeds`` must be read directly from files, as their file metadata is required.
        """
        run_no = self.last_run() + 1
        pending_feeds = self._unread(feeds)
        releases_df = union_all(
            feed.selectExpr(
                f"'{service.name}' AS service_type",
                "published_at",
                f"{_FILE_HASH_EXPR} AS file",
            )
            for service, feed in pending_feeds.items()
        )
        is_due = F.lit(True)
        if published_before:
            is_due = F.col("published_at") < F.lit(published_before).cast(
                "timestamp_ntz"
            )
        releases_df = store(
            releases_df.distinct().withColumn("is_due", is_due), "releases"
        )
        due_df = releases_df.filter("is_due").select(RELEASE_KEY).distinct()
        completed_files_df = (
            releases_df.groupBy("file")
            .agg(F.every("is_due").alias("whole"))
            .filter("whole")
        )

        run_ledger = self._of_run("ledger", LEDGER_SCHEMA, run_no)
        run_concurrently(
            self.spark,
            lambda: run_ledger.overwrite(
                due_df.join(self.ledger(), RELEASE_KEY, "left_anti")
            ),
            lambda: self._of_run("files", FILES_SCHEMA, run_no).overwrite(
                completed_files_df
            ),
        )
        new_df = to_warehouse_rows(to_reports(pending_feeds), codes_df).join(
            run_ledger.read(), RELEASE_KEY, "left_semi"
        )
        self._of_run("rows", REPORT_SCHEMA, run_no).overwrite(new_df)
        files.write_marker(self.spark, f"{self.path}/runs/{run_no}")
        return run_no

    def last_run(self) -> int:
        """Return the last committed run number, or 0 if there is none."""
        return files.last_marker(self.spark, f"{self.path}/runs")

    def ledger(self) -> DataFrame:
        """Return each loaded release with its run number."""
        return self._finished("ledger", LEDGER_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the loaded warehouse rows with their run numbers."""
        return self._finished("rows", REPORT_SCHEMA)

    def summary(self) -> DataFrame:
        """Return the run, row count, delay minutes and first date per release with stored rows."""
        return (
            self.rows()
            .groupBy(*RELEASE_KEY, "run_no")
            .agg(
                F.count("*").alias("row_count"),
                delay_minutes(),
                F.min("date").alias("first_date"),
            )
        )

    def _unread(self, feeds: Feeds) -> Feeds:
        """Exclude fully loaded files. The collected list is no larger than Spark's file listing."""
        completed_files = self._finished("files", FILES_SCHEMA).collect()
        hash_literals = ", ".join(f"{row.file}L" for row in completed_files)
        is_new = (
            f"{_FILE_HASH_EXPR} NOT IN ({hash_literals})" if hash_literals else "true"
        )
        return {service: feed.filter(is_new) for service, feed in feeds.items()}

    def _of_run(self, name: str, schema: str, run_no: int) -> Table:
        return Table(self.spark, f"{self.path}/{name}/run_no={run_no}", schema)

    def _finished(self, name: str, schema: str) -> DataFrame:
        is_committed = F.col("run_no") <= self.last_run()
        table = Table(
            self.spark, f"{self.path}/{name}", f"{schema}, run_no int", ("run_no",)
        )
        return table.read().filter(is_committed)


def release_append(
    spark: SparkSession, data_dir: str, backfill_until: str = "2023-01-01"
) -> DataFrame:
    """Run a backfill, a catch-up and a no-op load on a new store, and summarise each release."""
    release_store = ReleaseStore(spark, new_scratch_path(spark, "releases"))
    feeds = read_feeds(spark, data_dir)
    codes_df = datasets.load_delay_codes(spark, data_dir)
    for published_before in (backfill_until, None, None):
        release_store.append(feeds, codes_df, published_before)
    return release_store.summary()
