"""Bus delay summary by route and month, updated incrementally without rereading the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import truncate_to_month
from layover.functions.measures import (
    sum_delay_minutes_or_zero,
    count_incidents,
    sum_columns,
)
from layover.operators.editions import Reissue, select_latest_editions
from layover.sources.services import BUS
from layover.sources.tables import read_bus_reissue
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import checkpoint, new_scratch_path
from layover.storage.table import Table, partition_filter

SUMMARY_KEY = ["route", "month", "year"]
# Maps each metric to the column holding its net change from reissues.
CHANGE_COLUMNS = {"incidents": "incidents_change", "delay_minutes": "minutes_change"}
METRIC_COLUMNS = [*CHANGE_COLUMNS, *CHANGE_COLUMNS.values()]


class RouteMonthSummary:
    """Totals per route and month, stored with each source file's contribution.

    The contributions determine what to subtract when a file is reissued. Both are partitions
    of one table, so a single rewrite updates them together and keeps them consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "route int, month date, source_file string, incidents bigint, delay_minutes bigint, "
            "incidents_change bigint, minutes_change bigint, part string, year int"
        )
        self.table = Table(spark, path, schema, ("part", "year"))

    def build(self, reports_df: DataFrame) -> None:
        """Rebuild the summary from bus reports, resetting the change columns to zero."""
        contributions_df = checkpoint(_aggregate_by_source_file(reports_df))
        baseline_df = contributions_df.withColumns(
            {change_col: F.lit(0) for change_col in CHANGE_COLUMNS.values()}
        )
        self.table.overwrite(
            _union_contributions_and_totals(contributions_df, baseline_df)
        )

    def apply(self, reissue: Reissue) -> None:
        """Add the reissued files' new contributions and subtract their old ones. Idempotent."""
        version = self.table.recover() + 1
        stored_df = self.table.read()
        by_file_df = stored_df.filter("part = 'files'").select(
            *SUMMARY_KEY, "source_file", *CHANGE_COLUMNS
        )
        retractions_df = by_file_df.join(
            reissue.files, "source_file", "left_semi"
        ).withColumn("sign", F.lit(-1))
        additions_df = _aggregate_by_source_file(reissue.reports).withColumn(
            "sign", F.lit(1)
        )
        changes_df = checkpoint(retractions_df.unionByName(additions_df))
        is_affected = partition_filter(changes_df.select("year"))

        contributions_df = (
            by_file_df.filter(is_affected)
            .join(reissue.files, "source_file", "left_anti")
            .unionByName(changes_df.filter("sign = 1").drop("sign"))
        )
        deltas_df = changes_df.select(
            *SUMMARY_KEY,
            *(
                (F.col("sign") * F.col(metric_col)).alias(name)
                for metric_col, change_col in CHANGE_COLUMNS.items()
                for name in (metric_col, change_col)
            ),
        )
        totals_df = (
            stored_df.filter("part = 'totals'")
            .filter(is_affected)
            .select(*SUMMARY_KEY, *METRIC_COLUMNS)
        )
        updated_df = _union_contributions_and_totals(
            contributions_df, totals_df.unionByName(deltas_df)
        )
        self.table.rewrite(is_affected, updated_df, version)

    def read(self) -> DataFrame:
        """Return the current totals and their change since the summary was built."""
        return (
            self.table.read()
            .filter("part = 'totals'")
            .select("route", "month", *METRIC_COLUMNS)
        )


def route_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bus feed by route and month, apply the reissue; return totals and changes."""
    summary = RouteMonthSummary(spark, new_scratch_path(spark, "route-months"))
    _, reissue = run_concurrently(
        spark,
        lambda: summary.build(datasets.reports(spark, data_dir, [BUS])),
        lambda: select_latest_editions(read_bus_reissue(spark, data_dir)),
    )
    summary.apply(reissue)
    return summary.read()


def _aggregate_by_source_file(reports_df: DataFrame) -> DataFrame:
    return (
        reports_df.groupBy(
            "route", truncate_to_month(F.col("date")).alias("month"), "source_file"
        )
        .agg(count_incidents(), sum_delay_minutes_or_zero())
        .withColumn("year", F.year("month"))
    )


def _union_contributions_and_totals(
    contributions_df: DataFrame, subtotals_df: DataFrame
) -> DataFrame:
    totals_df = subtotals_df.groupBy(*SUMMARY_KEY).agg(*sum_columns(*METRIC_COLUMNS))
    return contributions_df.withColumn("part", F.lit("files")).unionByName(
        totals_df.withColumn("part", F.lit("totals")), allowMissingColumns=True
    )
