"""Catalog of delivered source files, schemas and CSV headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.file_names import file_year
from layover.operators.cleaning import union_raw_feeds
from layover.operators.combine import common_columns, union_all
from layover.sources.archives import csv_headers
from layover.sources.services import BUS, ROAD_ALIASES, SERVICES
from layover.sources.tables import Feeds, feed_path, read_csv_lines


def describe_files(feeds: Feeds) -> DataFrame:
    """Summarize each source file's year, row and release counts, dates and out-of-year rows."""
    date = F.col("report_date").cast("date")
    release_year_stats = (
        union_raw_feeds(feeds)
        .groupBy(
            "service_type", "source_file", "published_at", F.year(date).alias("year")
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(date).alias("first"),
            F.max(date).alias("last"),
        )
        .withColumn("file_year", file_year(F.col("source_file")))
    )
    rows_outside_year = F.when(
        F.col("year") != F.col("file_year"), F.col("rows")
    ).otherwise(0)
    return release_year_stats.groupBy("service_type", "source_file", "file_year").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("published_at").alias("releases"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.sum(rows_outside_year).alias("rows_outside_year"),
    )


def compare_schemas(feeds: Feeds) -> DataFrame:
    """List each feed's columns with their position, type and whether all feeds have them."""
    shared_columns = common_columns(*feeds.values())
    return union_all(
        feed.sparkSession.tvf.posexplode(F.lit(feed.columns)).select(
            F.lit(service.name).alias("feed"),
            (F.col("pos") + 1).alias("position"),
            F.col("col").alias("column_name"),
            F.get(F.lit([dtype for _, dtype in feed.dtypes]), "pos").alias("data_type"),
        )
        for service, feed in feeds.items()
    ).withColumn("in_all_feeds", F.col("column_name").isin(shared_columns))


def compare_headers(csv_lines: DataFrame) -> DataFrame:
    """List each file's missing, aliased and extra columns relative to the expected header."""
    expected = [field.heading for field in BUS.fields]
    aliases = list(ROAD_ALIASES)

    def join_with_commas(names: Column) -> Column:
        return F.array_join(names, ",")

    return csv_headers(csv_lines).select(
        "source_file",
        join_with_commas(F.array_except(F.lit(expected), "headings")).alias("missing"),
        join_with_commas(F.filter("names", lambda name: name.isin(aliases))).alias(
            "aliases"
        ),
        join_with_commas(
            F.filter("names", lambda name: ~name.isin(expected + aliases))
        ).alias("extra"),
        (F.col("headings") == F.lit(expected)).alias("same_layout"),
        "data_lines",
    )


def feed_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw source files with their year, size, releases, dates and out-of-year rows."""
    return describe_files(datasets.read_raw_feeds(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns actually stored in each feed and whether all feeds have them.

    This is the only reader that infers the schema from the files, since it exists to detect schema
    drift. It merges the schemas of all files in a feed and fails on conflicting column types.
    """
    reader = spark.read.option("mergeSchema", True)
    return compare_schemas(
        {service: reader.parquet(feed_path(data_dir, service)) for service in SERVICES}
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each CSV archive's header differs from the expected road header."""
    return compare_headers(read_csv_lines(spark, data_dir))
