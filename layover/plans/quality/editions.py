"""Diff a reissue against the current feed so its changes can be reviewed before it is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import sum_or_zero, sum_columns
from layover.functions.numbers import narrow
from layover.operators.editions import Reissue, select_latest_editions
from layover.sources.services import BUS
from layover.sources.tables import read_bus_reissue

# Reports have no ID, so these columns form the natural key of an incident within a file.
INCIDENT_KEY = ["report_date", "time_text", "route_text", "location_text"]


def compare_editions(bus_feed: DataFrame, reissue: Reissue) -> DataFrame:
    """Count the raw rows added, withdrawn and corrected by each reissued file's latest edition.

    Row positions shift between editions, so rows are matched one-to-one on their sheet fields.
    Among unmatched rows, an old and a new row with the same incident key count as one correction.
    Both editions are counted in a single aggregation, which avoids join fan-out on duplicates.
    """
    old_rows = bus_feed.join(reissue.files, "source_file", "left_semi").withColumn(
        "old", F.lit(True)
    )
    row_delta = F.col("rows_after") - F.col("rows_before")
    unmatched_new = F.col("gained")
    unmatched_old = F.col("lost")
    corrected = F.least(unmatched_new, unmatched_old)
    return (
        old_rows.unionByName(reissue.rows.withColumn("old", F.lit(False)))
        .groupBy("source_file", *(field.column for field in BUS.fields))
        .agg(
            F.count_if("old").alias("rows_before"),
            F.count_if(~F.col("old")).alias("rows_after"),
        )
        # A file's unchanged rows share a null key, so they are aggregated before the shuffle.
        .groupBy("source_file", F.when(row_delta != 0, F.struct(*INCIDENT_KEY)))
        .agg(
            *sum_columns("rows_before", "rows_after"),
            F.sum(F.greatest(row_delta, F.lit(0))).alias("gained"),
            F.sum(F.greatest(-row_delta, F.lit(0))).alias("lost"),
            sum_or_zero(row_delta * narrow(F.col("min_delay"))).alias("minutes_change"),
        )
        .groupBy("source_file")
        .agg(
            *sum_columns("rows_before", "rows_after"),
            F.sum(unmatched_new - corrected).alias("added"),
            F.sum(unmatched_old - corrected).alias("withdrawn"),
            F.sum(corrected).alias("corrected"),
            *sum_columns("minutes_change"),
        )
    )


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, withdrawn and corrected rows and the net delay change per reissued workbook."""
    bus_feed = datasets.read_raw_feeds(spark, data_dir, [BUS])[BUS]
    return compare_editions(
        bus_feed, select_latest_editions(read_bus_reissue(spark, data_dir))
    )
