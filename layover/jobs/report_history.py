"""Version history (SCD Type 2) of the bus reports, for point-in-time queries.

Monthly *releases* append to a file until its first *edition*; each edition replaces the whole file.
Reports have no id: rows in a file are duplicates of one report if all ten sheet fields are equal.
A *version* is a maximal period during which a file held the same number of copies of a report.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.file_names import file_year
from layover.functions.labels import title_case
from layover.functions.numbers import is_numeric, narrow
from layover.sources.services import BUS
from layover.sources.tables import read_bus_reissue
from layover.storage.scratch import new_scratch_path, store
from layover.storage.table import Table, partition_filter

REPORT_KEY = ["source_file", *(field.column for field in BUS.fields)]
VERSION_COLUMNS = [*REPORT_KEY, "valid_from", "valid_to", "copies", "row_index"]
PUBLICATION_KEY = ["source_file", "valid_from"]

_SCHEMA = ", ".join(
    [
        *(f"{field.column} {field.type}" for field in BUS.fields),
        "source_file string, valid_from timestamp_ntz, valid_to timestamp_ntz, copies bigint",
        "row_index bigint, file_year int, kind string",
    ]
)


class BusReportHistory:
    """Report versions and a log of the applied releases and editions, partitioned by file year.

    An update rewrites only the years with new publications, writing versions and log together.
    It is idempotent, even after a failed run. A file's publications must arrive in order across
    updates. Window functions sort only the few publications of a report, never its duplicate rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, ("file_year", "kind"))

    def add_releases(self, feed: DataFrame) -> None:
        """Apply the feed's new releases. Those after a file's first edition add no versions."""
        self._update(feed, "release", self._after_releases)

    def add_editions(self, reissued_df: DataFrame) -> None:
        """Apply new editions, closing the versions that each edition no longer contains."""
        self._update(reissued_df, "edition", self._after_editions)

    def versions(self) -> DataFrame:
        """Return raw reports valid in ``[valid_from, valid_to)``; a null end means current."""
        return self._entries("version").select(VERSION_COLUMNS)

    def as_of(self, timestamp: str) -> DataFrame:
        """Return the bus feed as of a time, without rejected rows. Duplicates share a row index."""
        as_of_ts = F.lit(timestamp).cast("timestamp_ntz")
        is_expired = (F.col("valid_to") <= as_of_ts).eqNullSafe(True)
        return (
            self.versions()
            .filter((F.col("valid_from") <= as_of_ts) & ~is_expired)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(
                "row_index",
                *REPORT_KEY[1:],
                REPORT_KEY[0],
                F.col("valid_from").alias("published_at"),
            )
        )

    def _entries(self, kind: str) -> DataFrame:
        return self.table.read().filter(F.col("kind") == kind)

    def _update(
        self, df: DataFrame, kind: str, merge_versions: Callable[..., DataFrame]
    ) -> None:
        table_version = self.table.recover() + 1
        df = df.withColumnRenamed("published_at", "valid_from")
        applied_df = self._entries(kind).select(PUBLICATION_KEY)
        latest_df = applied_df.groupBy("source_file").agg(
            F.max("valid_from").alias("last")
        )
        new_df = (
            df.select(PUBLICATION_KEY)
            .distinct()
            .join(applied_df, PUBLICATION_KEY, "left_anti")
        )
        new_df = store(new_df.join(latest_df, "source_file", "left"), "publications")
        if new_df.isEmpty():
            return
        if late_row := new_df.filter("valid_from < last").first():
            raise ValueError(
                f"{late_row.source_file} has a later {kind} than {late_row.valid_from}"
            )

        year_col = file_year(F.col("source_file")).alias("file_year")
        is_affected = partition_filter(new_df.select(year_col))
        new_df = new_df.drop("last")
        counts_df = (
            df.filter(is_numeric(F.col(BUS.route_column)))
            .join(new_df, PUBLICATION_KEY, "left_semi")
            .groupBy(*REPORT_KEY, "valid_from")
            .agg(F.count("*").alias("copies"), F.min("row_index").alias("row_index"))
        )
        stored_df = self.table.read().filter(is_affected)
        versions_df = merge_versions(
            stored_df.filter("kind = 'version'").select(VERSION_COLUMNS),
            counts_df,
            new_df,
        )
        entries_df = stored_df.filter("kind <> 'version'")
        for part_df, entry_kind in ((versions_df, "version"), (new_df, kind)):
            tagged_df = part_df.select("*", year_col, F.lit(entry_kind).alias("kind"))
            entries_df = entries_df.unionByName(tagged_df, allowMissingColumns=True)
        if table_version == 1:
            self.table.create()
        self.table.rewrite(is_affected, entries_df, table_version)

    def _after_releases(
        self, versions_df: DataFrame, counts_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        editions_by_file = self._entries("edition").groupBy("source_file")
        reissued_df = store(
            editions_by_file.agg(F.min("valid_from").alias("reissued_at")), "reissued"
        )
        if (
            late_row := new_df.join(reissued_df, "source_file")
            .filter("valid_from < reissued_at")
            .first()
        ):
            raise ValueError(
                f"{late_row.source_file} has an edition after {late_row.valid_from}"
            )
        current_df = versions_df.filter("valid_to IS NULL").drop("valid_to")
        increments_df = current_df.unionByName(
            counts_df.join(reissued_df, "source_file", "left_anti")
        )
        report_window = Window.partitionBy(REPORT_KEY).orderBy("valid_from")
        cumulative_df = increments_df.withColumns(
            {
                "copies": F.sum("copies").over(report_window),
                "row_index": F.min("row_index").over(report_window),
                "valid_to": F.lead("valid_from").over(report_window),
            }
        )
        return versions_df.filter("valid_to IS NOT NULL").unionByName(cumulative_df)

    @staticmethod
    def _after_editions(
        versions_df: DataFrame, counts_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        file_window = Window.partitionBy("source_file").orderBy("valid_from")
        next_start = F.lead("valid_from").over(file_window)
        first_start = F.min("valid_from").over(file_window)
        editions_df = store(
            new_df.withColumns({"valid_to": next_start, "cut": first_start}), "editions"
        )
        cutoffs_df = editions_df.filter("valid_from = cut").select("source_file", "cut")
        periods_df = (
            versions_df.join(cutoffs_df, "source_file")
            .filter("valid_from < cut")
            .withColumn("valid_to", F.least("valid_to", "cut"))
            .unionByName(counts_df.join(editions_df, PUBLICATION_KEY))
        )
        return versions_df.join(cutoffs_df, "source_file", "left_anti").unionByName(
            _merge_adjacent_periods(periods_df)
        )


def bus_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new bus report history and return every version with its validity period."""
    history = BusReportHistory(spark, new_scratch_path(spark, "report-history"))
    history.add_releases(datasets.read_raw_feeds(spark, data_dir, [BUS])[BUS])
    history.add_editions(read_bus_reissue(spark, data_dir))
    return history.versions().select(
        "source_file",
        "valid_from",
        "row_index",
        "valid_to",
        "copies",
        F.col("report_date").cast("date"),
        narrow(F.col("route_text").try_cast("double")).alias("route"),
        title_case(F.col("location_text")).alias("place"),
        "incident",
        narrow(F.col("min_delay")).alias("min_delay"),
    )


def _merge_adjacent_periods(periods_df: DataFrame) -> DataFrame:
    """Merge a report's adjacent periods with the same copy count into one version."""
    report_window = Window.partitionBy(REPORT_KEY).orderBy("valid_from")
    previous_period = F.lag(F.struct("valid_to", "copies")).over(report_window)
    is_change = ~previous_period.eqNullSafe(
        F.struct(F.col("valid_from").alias("valid_to"), "copies")
    )
    return (
        periods_df.withColumn("is_change", is_change)
        .withColumn("number", F.count_if("is_change").over(report_window))
        .groupBy(*REPORT_KEY, "number", "copies")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min_by("row_index", "valid_from").alias("row_index"),
        )
        .select(VERSION_COLUMNS)
    )
