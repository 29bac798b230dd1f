"""Completeness checks: duplicates, reporting gaps and late-arriving reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import month_number, truncate_to_month
from layover.functions.measures import sum_or_zero
from layover.functions.numbers import narrow
from layover.operators.cleaning import union_raw_feeds
from layover.sources.services import ROLES, SERVICES
from layover.sources.tables import Feeds
from layover.storage.scratch import checkpoint


def count_duplicates(feeds: Feeds) -> DataFrame:
    """Count duplicated reports and the excess delay minutes they add, per service and month.

    Raw rows are duplicates if all ten sheet fields are equal. Partial aggregation collapses them
    before the shuffle.
    """
    occurrences = F.col("copies")
    distinct_reports = (
        union_raw_feeds(feeds)
        .groupBy("service_type", *ROLES)
        .agg(
            F.count("*").alias("copies"),
            (F.min("published_at") < F.max("published_at")).alias("republished"),
        )
    )
    month = truncate_to_month(F.col("report_date").cast("date"))
    return distinct_reports.groupBy("service_type", month.alias("month")).agg(
        F.sum(occurrences).alias("row_count"),
        F.count("*").alias("distinct_reports"),
        F.count_if(occurrences > 1).alias("repeated_reports"),
        F.count_if("republished").alias("republished_reports"),
        sum_or_zero((occurrences - 1) * narrow(F.col("min_delay"))).alias(
            "excess_minutes"
        ),
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find each service's date ranges with no reports, within the calendar years the data spans.

    Sentinel dates are added for each service on the day before and the day after those years, so
    leading and trailing gaps need no special handling.
    """
    report_dates = checkpoint(
        reports.select("service_type", "date").filter("date IS NOT NULL").distinct()
    )
    day_before = F.date_sub(F.trunc(F.min("date"), "year"), 1)
    day_after = F.add_months(F.trunc(F.max("date"), "year"), 12)
    sentinels = report_dates.select(
        F.explode(F.array(day_before, day_after)).alias("date")
    ).withColumn(
        "service_type", F.explode(F.lit([service.name for service in SERVICES]))
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("service_type").orderBy("date")
    )
    return (
        report_dates.unionByName(sentinels)
        .select(
            "service_type",
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", previous_date) - 1).alias("days"),
        )
        .filter("days > 0")
    )


def count_by_lag(reports: DataFrame) -> DataFrame:
    """Count ``reports`` by service, month and publication lag in calendar months.

    A dated report with no release time fails the job, since dropping it would bias every share.
    """
    date = F.col("date")
    missing_release_error = F.raise_error(
        "a report has no release time; ingest its workbook with --published"
    )
    lag = month_number(
        F.coalesce("published_at", missing_release_error)
    ) - month_number(date)
    return (
        reports.filter(date.isNotNull())
        .groupBy(
            "service_type",
            truncate_to_month(date).alias("month"),
            lag.alias("lag_months"),
        )
        .agg(F.count("*").alias("reports"))
    )


def completeness_by_lag(reports: DataFrame) -> DataFrame:
    """Compute the cumulative share of each month's reports published at each lag."""
    month_window = Window.partitionBy("service_type", "month")
    report_count = F.sum("reports")
    cumulative_share = report_count.over(
        month_window.orderBy("lag_months")
    ) / report_count.over(month_window)
    return count_by_lag(reports).withColumn("complete_share", cumulative_share)


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates inflate each month's row count and delay minutes."""
    return count_duplicates(datasets.read_raw_feeds(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's reporting gaps, so missing data is not mistaken for good service."""
    return find_reporting_gaps(datasets.reports(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many monthly releases it takes for a month's reports to be complete."""
    return completeness_by_lag(datasets.reports(spark, data_dir))
