"""Model road delay duration as a baseline multiplied by route, cause and hour effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import hour_of, is_valid_time
from layover.operators.backfitting import AdditiveFit, fit_effects
from layover.operators.cleaning import ROAD_ROW_KEY
from layover.operators.combine import union_all

FACTORS = ("route", "incident", "hour")
# Regularization for prediction: a level with this many observations has its effect halved.
SHRINKAGE = 10.0
# The target transform is roughly linear up to this many minutes and logarithmic beyond.
SCALE_MINUTES = 5


def with_factors(road: DataFrame) -> DataFrame:
    """Add the factor columns to road reports: route (e.g. ``bus 47``), incident text and hour."""
    return road.withColumns(
        {
            "route": F.concat("service_type", F.lit(" "), "route"),
            "incident": F.col("cause"),
            "hour": hour_of(F.col("time_text")),
        }
    )


def route_cause_effects(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Estimate the delay multiplier of each route, cause and hour, controlling for the other two.

    This makes routes comparable even if one has mostly detours and another mostly door faults.
    """
    valid_reports = datasets.read_road_rows(spark, data_dir).filter(
        F.expr("delay > 0 AND route IS NOT NULL AND cause IS NOT NULL")
        & is_valid_time(F.col("time_text"))
    )
    train_df = with_factors(valid_reports).withColumn("log_delay", F.log("delay"))
    effects = union_all(
        fit_effects(train_df, FACTORS, "log_delay", sweeps).effects.values()
    )
    return effects.select(
        "factor", "level", "incidents", F.exp("effect").alias("multiplier")
    )


def fit_delay_model(road: DataFrame, sweeps: int = 2) -> AdditiveFit:
    """Fit the factor effects on reports with a non-negative delay.

    The log1p transform keeps the fit near the median and robust to zeros and large outliers.
    """
    log_delay = F.log1p(F.col("delay") / SCALE_MINUTES)
    train_df = _with_string_levels(road.filter("delay >= 0")).withColumn(
        "log_delay", log_delay
    )
    return fit_effects(train_df, FACTORS, "log_delay", sweeps, SHRINKAGE)


def predict_delays(road: DataFrame, model: AdditiveFit) -> DataFrame:
    """Return each report's key, ``actual_delay`` and ``predicted_delay``.

    Levels not seen in training have no effect.
    """
    df = _with_string_levels(road)
    log_delay = F.lit(model.mean)
    for factor, effects in model.effects.items():
        effects = effects.selectExpr(f"level AS {factor}", f"effect AS {factor}_effect")
        df = df.join(effects, factor, "left")
        log_delay += F.coalesce(f"{factor}_effect", F.lit(0.0))
    return df.select(
        *ROAD_ROW_KEY,
        F.col("delay").alias("actual_delay"),
        F.greatest(F.expm1(log_delay) * SCALE_MINUTES, F.lit(0.0)).alias(
            "predicted_delay"
        ),
    )


def delay_minutes_model(
    spark: SparkSession, data_dir: str, since: str = "2023-01-01"
) -> DataFrame:
    """Train on road reports before ``since``; return predicted and actual delays from then on."""
    road = datasets.read_road_rows(spark, data_dir)
    is_test = F.col("date") >= F.lit(since).cast("date")
    return predict_delays(road.filter(is_test), fit_delay_model(road.filter(~is_test)))


def _with_string_levels(road: DataFrame) -> DataFrame:
    """Add the factor columns as strings, treating null as a separate level."""
    return with_factors(road).withColumns(
        {
            factor: F.coalesce(F.col(factor).cast("string"), F.lit(""))
            for factor in FACTORS
        }
    )
