"""Aggregate reports by place."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.labels import title_case
from layover.functions.measures import sum_columns


def totals_by_place(
    reports: DataFrame, *measures: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``measures`` by ``place`` and any additional grouping columns in ``per``.

    Title-casing dominates the query cost. Pre-aggregating by raw spelling applies it once per
    spelling instead of once per report, so the measures must be additive.
    """
    subtotals = reports.groupBy("place_text", *per).agg(*measures)
    place = title_case(F.col("place_text")).alias("place")
    return subtotals.groupBy(place, *per).agg(
        *sum_columns(*subtotals.columns[-len(measures) :])
    )
