"""Additive effects of categorical factors, fitted by backfitting.

Refitting a factor sets each level's effect to its mean partial residual given the other factors.
Apart from each level's target sum, that mean depends only on level co-occurrence counts, so the
input is scanned once to aggregate them and every iteration runs on the aggregates.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.combine import union_all
from layover.storage.scratch import store


class AdditiveFit(NamedTuple):
    """Fitted additive model. A row's prediction is ``mean`` plus the effects of its levels."""

    mean: float
    effects: dict[str, DataFrame]


def fit_effects(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    num_iterations: int,
    shrinkage: float = 0.0,
) -> AdditiveFit:
    """Fit ``target`` on the non-null ``factors`` columns, refitting each once per iteration.

    Effects start at 0. Each factor's effects are materialized as a table of ``factor``, ``level``
    (string), ``incidents`` and ``effect``, and each update rewrites only that factor's table. This
    gives Spark size statistics for the join and lets it split partitions for skewed levels.
    ``shrinkage`` regularizes rare levels by adding that many zero-effect rows to each level.
    """
    cooccurrences = store(
        _level_cooccurrences(df, factors, target).sortWithinPartitions("factor"),
        "meetings",
    )
    is_same_factor = F.col("factor") == F.col("other_factor")
    mean = (
        cooccurrences.filter(is_same_factor)
        .agg(F.sum("total") / F.sum("incidents"))
        .first()[0]
        or 0.0
    )

    incidents = F.col("incidents")
    effect = F.col("effect")
    residual = F.when(is_same_factor, F.col("total") - incidents * mean).otherwise(
        -incidents * effect
    )
    row_count = F.sum(F.when(is_same_factor, incidents))
    effect_aggs = [
        row_count.alias("incidents"),
        (F.sum(residual) / (row_count + shrinkage)).alias("effect"),
    ]

    effects = {}
    for factor in list(factors) * num_iterations:
        level_pairs = cooccurrences.filter(F.col("factor") == factor)
        if other_tables := [
            table for other, table in effects.items() if other != factor
        ]:
            other_effects = union_all(other_tables).selectExpr(
                "factor AS other_factor", "level AS other_level", "effect"
            )
            level_pairs = level_pairs.join(
                other_effects, ["other_factor", "other_level"], "left"
            )
        else:
            level_pairs = level_pairs.withColumn("effect", F.lit(0.0))
        effects[factor] = store(
            level_pairs.groupBy("factor", "level").agg(*effect_aggs), "effects"
        )
    return AdditiveFit(mean, effects)


def _level_cooccurrences(
    df: DataFrame, factors: Sequence[str], target: str
) -> DataFrame:
    """Count rows and sum ``target`` for each ordered pair of levels, including self-pairs."""
    cells = df.groupBy(*factors).agg(
        F.count("*").alias("incidents"), F.sum(target).alias("total")
    )
    level_pairs = [
        F.struct(
            F.lit(factor).alias("factor"),
            F.col(factor).cast("string").alias("level"),
            F.lit(other).alias("other_factor"),
            F.col(other).cast("string").alias("other_level"),
        )
        for factor in factors
        for other in factors
    ]
    return (
        cells.select(F.inline(F.array(*level_pairs)), "incidents", "total")
        .groupBy("factor", "level", "other_factor", "other_level")
        .agg(F.sum("incidents").alias("incidents"), F.sum("total").alias("total"))
    )
