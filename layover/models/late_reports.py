"""Project final monthly report counts, accounting for late-arriving reports.

A month's reports are published over many releases, so recent months are undercounted. The
*chain ladder* method corrects this: it estimates a development factor for each month of lag from
the months old enough to have reached that lag, then applies the remaining factors to more recent
months. See Mack, ASTIN Bulletin 23(2), 1993.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import month_number
from layover.functions.measures import sum_columns
from layover.plans.quality.completeness import count_by_lag


def project_monthly_reports(reports: DataFrame) -> DataFrame:
    """Return ``age_months``, ``reports`` to date and the projected total per service and month.

    Age is relative to the service's latest release. ``expected_reports`` is null if no older month
    had any reports at the same age. Every step after the initial count operates on month and lag
    aggregates rather than individual reports.
    """
    lag, growth = F.col("lag_months"), F.col("growth")
    preceding = Window.partitionBy("service_type").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shorter_lags = preceding.orderBy(lag)
    longer_lags = preceding.orderBy(lag.desc())
    # Reports received at shorter lags, counting only months old enough to have reached this lag.
    prior_reports = F.sum(F.col("arrived") - F.col("reports")).over(shorter_lags)
    cumulative_factor = F.when(
        F.count_if(growth.isNull()).over(longer_lags) == 0,
        F.coalesce(F.product(1 + growth).over(longer_lags), F.lit(1.0)),
    )
    return (
        _aggregate_by_lag(count_by_lag(reports))
        .withColumn("growth", F.try_divide("arrived", prior_reports))
        .withColumn("expected_reports", F.col("reports") * cumulative_factor)
        .filter("month IS NOT NULL")
        .select(
            "service_type",
            "month",
            lag.alias("age_months"),
            "reports",
            "expected_reports",
        )
    )


def late_report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's report count to date and its projected total including late arrivals."""
    return project_monthly_reports(datasets.reports(spark, data_dir))


def _aggregate_by_lag(counts: DataFrame) -> DataFrame:
    """Sum the reports that ``arrived`` per service and lag, and attach the ``month`` of that age."""
    month_index = month_number(F.col("month"))
    last_release = F.max(month_index + F.col("lag_months")).over(
        Window.partitionBy("service_type")
    )
    lag_row = F.expr(
        "struct(lag_months, reports AS arrived, 0L AS reports, date(NULL) AS month)"
    )
    age_row = F.expr("struct(age AS lag_months, 0L AS arrived, reports, month)")
    return (
        counts.withColumn("age", last_release - month_index)
        .select("service_type", F.inline(F.array(lag_row, age_row)))
        .groupBy("service_type", "lag_months")
        .agg(*sum_columns("arrived", "reports"), F.max("month").alias("month"))
    )
