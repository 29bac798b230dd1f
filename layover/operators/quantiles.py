"""Exact quantiles of integer minutes, computed from a histogram.

Spark's exact ``percentile`` holds a group's values in one aggregation buffer. Here rows are first
counted per value by a partial aggregate, so a group of any size is reduced to one row per
distinct value before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each value in each group."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))


def percentiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each histogram group's ``size`` and nearest-rank percentiles as ``pNN`` columns."""
    return (
        _with_cumulative_counts(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            *(
                _min_where(
                    value_col, F.col("covered") * 100 >= F.col("size") * percent
                ).alias(f"p{percent}")
                for percent in percents
            ),
        )
    )


def medians(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each histogram group's ``median``, averaging the two middle values for even sizes."""
    lower = _min_where(value_col, F.col("covered") * 2 >= F.col("size")).cast("double")
    upper = _min_where(value_col, F.col("covered") * 2 > F.col("size"))
    return (
        _with_cumulative_counts(counts, keys, value_col)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency_sum = F.sum("frequency")
    return counts.withColumns(
        {
            "covered": frequency_sum.over(cumulative_window),
            "size": frequency_sum.over(group_window),
        }
    )


def _min_where(value_col: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_col)))
