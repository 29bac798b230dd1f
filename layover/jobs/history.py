"""Build a single history table for all services from the text archives and current feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import delay_minutes, count_incidents
from layover.operators.cleaning import REPORT_SCHEMA
from layover.operators.combine import union_all
from layover.sources.archives import (
    ARCHIVES,
    QUARANTINE_SCHEMA,
    loaded_reports,
    parse_csv_lines,
    parse_json_lines,
    rejected_lines,
)
from layover.sources.tables import read_csv_lines, read_json_lines
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import new_scratch_path, store
from layover.storage.table import Table


class History:
    """Reports from all origins, partitioned by service and year, plus quarantined archive lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = f"origin string, {REPORT_SCHEMA}, year int"
        self.reports = Table(spark, f"{path}/reports", schema, ("service_type", "year"))
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def backfill(self, feed_reports_df: DataFrame, archives_df: DataFrame) -> None:
        """Overwrite both tables. Each archive line is parsed once and written to one of them."""
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
        lines_df = store(
            archives_df.withColumn("line_text", rejected_text), "archive-lines"
        )
        reports_by_archive = {
            name: loaded_reports(lines_df.filter(F.col("archive") == name))
            for name in ARCHIVES
        }
        history_df = union_all(
            reports_df.withColumns({"origin": F.lit(origin), "year": F.year("date")})
            for origin, reports_df in {
                "feed": feed_reports_df,
                **reports_by_archive,
            }.items()
        )
        run_concurrently(
            self.spark,
            lambda: self.reports.overwrite(history_df),
            lambda: self.screen(lines_df),
        )

    def screen(self, archives_df: DataFrame) -> None:
        """Overwrite only the quarantine table, to preview what a backfill would reject."""
        self.quarantine.overwrite(rejected_lines(archives_df))

    def summary(self) -> DataFrame:
        """Aggregate incidents, delay minutes and distinct places by origin, service and year."""
        return (
            self.reports.read()
            .groupBy("origin", "service_type", "year")
            .agg(
                count_incidents(),
                delay_minutes(),
                F.count_distinct("place").alias("places"),
            )
        )


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the CSV and JSON archive lines in a data directory."""
    road_df = parse_csv_lines(read_csv_lines(spark, data_dir))
    return road_df.unionByName(parse_json_lines(read_json_lines(spark, data_dir)))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new history from archives and feeds; summarize it by origin, service and year."""
    history = History(spark, new_scratch_path(spark, "history"))
    history.backfill(datasets.reports(spark, data_dir), read_archives(spark, data_dir))
    return history.summary()


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return archive lines that are blank, malformed or missing a valid route."""
    history = History(spark, new_scratch_path(spark, "history"))
    history.screen(read_archives(spark, data_dir))
    return history.quarantine.read()


def road_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reports from the bus and streetcar CSV archives, handling header drift."""
    return _archive_reports(parse_csv_lines(read_csv_lines(spark, data_dir))).drop(
        "line"
    )


def subway_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reports from the subway JSON archives."""
    return _archive_reports(parse_json_lines(read_json_lines(spark, data_dir))).drop(
        "route"
    )


def _archive_reports(parsed_df: DataFrame) -> DataFrame:
    reports_df = loaded_reports(parsed_df).drop("place_text", "published_at")
    return reports_df.withColumnRenamed("row_index", "line_no")
