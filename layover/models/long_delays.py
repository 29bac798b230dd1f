"""Predict the risk of a long subway delay using naive Bayes on smoothed rates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.storage.scratch import store

LONG_DELAY_MINUTES = 10
# Feature columns and the pseudo-counts that smooth each value's rate toward the overall rate.
# The cause code is the most informative; location features are smoothed more heavily.
PRIOR_WEIGHTS = {"place": 200, "line": 200, "cause": 10}


class RiskModel(NamedTuple):
    """The overall long-delay rate, with ``reports`` and ``long`` counts per feature and value."""

    overall_rate: float
    counts: DataFrame


def is_long() -> Column:
    """Return whether a report's delay is long, or null if the delay is unknown."""
    return F.col("delay") >= LONG_DELAY_MINUTES


def fit_risk_model(subway: DataFrame) -> RiskModel:
    """Count long delays for every value of every feature, in one pass over the reports."""
    features = F.create_map(
        *(part for name in PRIOR_WEIGHTS for part in (F.lit(name), F.col(name)))
    )
    counts = store(
        subway.filter("delay IS NOT NULL")
        .select(F.explode(features).alias("feature", "value"), "delay")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("reports"), F.count_if(is_long()).alias("long")),
        "risk-counts",
    )
    n_reports, n_long = (
        counts.filter("feature = 'line'").agg(F.sum("reports"), F.sum("long")).first()
    )
    return RiskModel(((n_long or 0) + 1) / ((n_reports or 0) + 2), counts)


def with_risk(subway: DataFrame, model: RiskModel) -> DataFrame:
    """Add a ``risk`` score from 0 to 1. Null or unseen feature values do not affect the score."""

    def log_odds(rate: Column) -> Column:
        return F.log(rate / (1 - rate))

    prior = log_odds(F.lit(model.overall_rate))
    scored, score = subway, prior
    for feature, smoothing in PRIOR_WEIGHTS.items():
        rate = (F.col("long") + smoothing * model.overall_rate) / (
            F.col("reports") + smoothing
        )
        log_odds_ratios = model.counts.filter(F.col("feature") == feature).select(
            F.col("value").alias(feature),
            (log_odds(rate) - prior).alias(f"{feature}_shift"),
        )
        scored = scored.join(log_odds_ratios, feature, "left")
        score += F.coalesce(f"{feature}_shift", F.lit(0.0))
    return scored.select(*subway.columns, (1 / (1 + F.exp(-score))).alias("risk"))


def long_delay_risk(
    spark: SparkSession, data_dir: str, since: str = "2023-01-01"
) -> DataFrame:
    """Train on subway reports before ``since`` and score long-delay risk from that date on."""
    subway = datasets.read_subway_rows(spark, data_dir)
    is_test = F.col("date") >= F.lit(since).cast("date")
    return with_risk(
        subway.filter(is_test), fit_risk_model(subway.filter(~is_test))
    ).select(
        F.col("date").alias("Date"),
        F.col("time_text").alias("Time"),
        F.col("place").alias("Station"),
        F.col("cause").alias("Code"),
        F.col("line").alias("Line"),
        is_long().alias("is_long"),
        "risk",
    )
