"""Field-level data quality: null and blank counts, rule violations and delay imputation."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import is_valid_time, weekday_name
from layover.functions.labels import is_documented_direction
from layover.operators.cleaning import ROAD_ROW_KEY
from layover.operators.combine import union_all
from layover.operators.quantiles import histogram, medians
from layover.plans.warehouse.tables import TABLE_SERVICES, warehouse_tables
from layover.sources.services import SERVICES, Service
from layover.storage.scratch import store

# Grouping keys for imputing a missing delay, in fallback order from most to least specific.
IMPUTATION_GROUPS = {
    "route_incident": ["service_type", "cause", "route"],
    "incident": ["service_type", "cause"],
    "service": ["service_type"],
}


def audit_columns(df: DataFrame) -> DataFrame:
    """Count nulls and blank strings in a single pass, returning one row per column."""

    def build_stats_expr(column: str, dtype: str) -> str:
        blank_count = f"count_if(ltrim(`{column}`) = '')" if dtype == "string" else "0L"
        return (
            f"named_struct('column_name', '{column}', 'row_count', count(*), "
            f"'null_count', count(*) - count(`{column}`), 'blank_count', {blank_count})"
        )

    stats_sql = ", ".join(
        build_stats_expr(column, dtype) for column, dtype in df.dtypes
    )
    return df.selectExpr(f"inline(array({stats_sql}))")


def audit_warehouse(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Audit the columns of the five warehouse tables, reading each report once.

    A combined table is a union of service tables, so its counts are the sums of theirs.
    """
    # Skip the cost of title-casing, since it never makes a string null or blank.
    tables = warehouse_tables(reports.withColumn("place", F.col("place_text")), codes)

    def audit_service(service: Service) -> DataFrame:
        service_table = tables[f"{service.name}_delays_table"].withColumn(
            "service_type", F.lit(service.name)
        )
        table_names = [
            F.when(
                F.col("column_name").isin(table.columns), name.removesuffix("_table")
            )
            for name, table in tables.items()
            if service in TABLE_SERVICES[name]
        ]
        return audit_columns(service_table).withColumn(
            "table_name", F.explode(F.array(*table_names))
        )

    has_region_suffix = F.expr(
        "table_name = 'road_delays' AND column_name = 'Location'"
    )
    return (
        union_all(map(audit_service, SERVICES))
        .filter("table_name IS NOT NULL")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            F.sum(F.when(has_region_suffix, 0).otherwise(F.col("blank_count"))).alias(
                "blank_count"
            ),
        )
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
    )


def rule_violation_conditions() -> dict[str, Column]:
    """Map each documented field rule to a condition that is true when a report violates it."""
    date = F.col("date")
    delay = F.col("delay")
    gap = F.col("gap")
    return {
        "bad_date": date.isNull(),
        "bad_time": ~is_valid_time(F.col("time_text")),
        "bad_day": date.isNotNull() & ~F.col("day_name").eqNullSafe(weekday_name(date)),
        "bad_delay": delay.isNull() | (delay < 0),
        "bad_gap": gap.isNull() | (gap < 0) | (gap < delay),
        "bad_direction": ~is_documented_direction(F.col("direction")),
    }


def count_violations_by_file(reports: DataFrame) -> DataFrame:
    """Count the reports that violate each field rule, and at least one rule, per source file."""
    rules = rule_violation_conditions()
    return (
        reports.withColumns(rules)
        .groupBy("service_type", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(rule).alias(rule) for rule in rules),
            F.count_if(reduce(or_, map(F.col, rules))).alias("failing_rows"),
        )
    )


def impute_missing_delays(road: DataFrame) -> DataFrame:
    """Impute each null road delay with the median of the most specific group that has one."""
    group_medians = store(
        _imputation_medians(road.filter("delay >= 0")), "typical-delays"
    )
    missing = road.filter("delay IS NULL")
    for basis, keys in IMPUTATION_GROUPS.items():
        basis_medians = group_medians.filter(F.col("basis") == basis).selectExpr(
            *keys, f"median AS {basis}"
        )
        missing = missing.join(basis_medians, keys, "left")
    basis_labels = [
        F.when(F.col(basis).isNotNull(), basis) for basis in IMPUTATION_GROUPS
    ]
    return missing.select(
        *ROAD_ROW_KEY,
        F.coalesce(*IMPUTATION_GROUPS).alias("filled_delay"),
        F.coalesce(*basis_labels, F.lit("none")).alias("basis"),
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blank strings in every column of the five warehouse tables."""
    return audit_warehouse(
        datasets.reports(spark, data_dir), datasets.load_delay_codes(spark, data_dir)
    )


def field_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each source file conforms to the publisher's field descriptions."""
    return count_violations_by_file(datasets.reports(spark, data_dir))


def missing_delay_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an imputed delay and its imputation group for each road report with no delay."""
    return impute_missing_delays(datasets.read_road_rows(spark, data_dir))


def _imputation_medians(valid_reports: DataFrame) -> DataFrame:
    """Compute medians for every ``basis`` by rolling up one histogram at the finest grain."""
    finest_keys = IMPUTATION_GROUPS["route_incident"]
    basis = F.col("basis")
    rollup_keys = [
        F.when(
            basis.isin(
                [
                    name
                    for name, group_keys in IMPUTATION_GROUPS.items()
                    if key in group_keys
                ]
            ),
            F.col(key),
        )
        for key in finest_keys
    ]
    counts = (
        histogram(valid_reports, finest_keys, "delay")
        .withColumn("basis", F.explode(F.lit(list(IMPUTATION_GROUPS))))
        .withColumns(dict(zip(finest_keys, rollup_keys)))
        .groupBy(basis, *finest_keys, "delay")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return medians(counts, ["basis", *finest_keys], "delay")
