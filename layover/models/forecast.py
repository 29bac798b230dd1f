"""Forecast daily incidents as a route's recent level times its service's trend and seasonality.

A single route has too few incidents to estimate weekday, month or year effects, so these are fitted
per service. The level is an exponentially weighted mean, adjusted for trend and seasonality.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import count_incidents, sum_columns
from layover.operators.cleaning import ROUTE_KEY
from layover.storage.scratch import store

# Half-life of the exponential weights used to estimate a route's level.
HALF_LIFE_DAYS = 120
# Assume at least this much history for a new route, so its first report does not inflate its level.
MIN_HISTORY_DAYS = 28
# Year-over-year growth compares matching weekdays. The trend extends back at most TREND_YEARS.
YEAR_DAYS = 52 * 7
TREND_YEARS = 10


def count_daily_incidents(road: DataFrame) -> DataFrame:
    """Count ``incidents`` per route and ``day``, omitting days with none."""
    valid_reports = road.filter("date IS NOT NULL AND route IS NOT NULL")
    return valid_reports.groupBy(*ROUTE_KEY, F.col("date").alias("day")).agg(
        count_incidents()
    )


def forecast_incidents(daily_counts: DataFrame, start: str, days: int) -> DataFrame:
    """Return each route's ``forecast`` for ``days`` days from ``start``, using prior ``incidents``.

    ``daily_counts`` has one row per route and ``day``. Missing days count as 0.
    """
    day = F.col("day")
    first_day = F.lit(start).cast("date")
    last_day = F.date_add(first_day, days - 1)
    history = daily_counts.filter(day < first_day)
    weight = F.when(
        day < first_day, F.pow(0.5, F.datediff(first_day, day) / HALF_LIFE_DAYS)
    )

    onward_window = Window.partitionBy("service_type").orderBy(day.desc())
    exposure = F.sum(weight * F.col("pattern")).over(onward_window)
    pattern = _with_trend_and_seasonality(
        _build_service_calendar(history, first_day, last_day), first_day
    )
    calendar = store(pattern.withColumn("exposure", exposure), "calendar")
    weighted_incidents = F.sum(weight * F.col("incidents"))
    levels = (
        history.groupBy(*ROUTE_KEY)
        .agg(
            weighted_incidents.alias("seen"),
            _history_start_date(first_day).alias("day"),
        )
        .join(calendar, ["service_type", "day"])
        .select(
            *ROUTE_KEY,
            F.coalesce(F.try_divide("seen", "exposure"), F.lit(0.0)).alias("level")
        )
    )
    return (
        levels.withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .join(calendar.filter(day >= first_day), ["service_type", "day"])
        .select(
            *ROUTE_KEY, "day", (F.col("level") * F.col("pattern")).alias("forecast")
        )
    )


def daily_incident_forecast(
    spark: SparkSession, data_dir: str, start: str = "2023-10-01", days: int = 28
) -> DataFrame:
    """Return forecast and actual incident counts per route and day over the forecast horizon."""
    daily_counts = store(
        count_daily_incidents(datasets.read_road_rows(spark, data_dir)), "daily-counts"
    )
    actuals = daily_counts.filter(F.col("day") >= F.lit(start).cast("date"))
    return (
        forecast_incidents(daily_counts, start, days)
        .join(actuals, [*ROUTE_KEY, "day"], "left")
        .select(
            *ROUTE_KEY,
            "day",
            F.coalesce("incidents", F.lit(0)).alias("actual"),
            "forecast"
        )
    )


def _history_start_date(first_day: Column) -> Column:
    return F.least(F.min("day"), F.date_sub(first_day, MIN_HISTORY_DAYS))


def _build_service_calendar(
    history: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Build a date spine per service with daily ``incidents``, null on days without reports."""
    totals = history.groupBy("service_type", "day").agg(*sum_columns("incidents"))
    date_spine = history.groupBy("service_type").agg(
        F.explode(F.sequence(_history_start_date(first_day), last_day)).alias("day")
    )
    return date_spine.join(totals, ["service_type", "day"], "left")


def _with_trend_and_seasonality(calendar: DataFrame, first_day: Column) -> DataFrame:
    """Compute each day's ``pattern``: the service trend times its weekday and month indices.

    All three are fitted only on days with reports, so data gaps are not mistaken for seasonality.
    """
    count = F.col("incidents")
    change = F.col("change")
    trend = F.col("trend")
    by_service = Window.partitionBy("service_type")
    growth = F.sum(change).over(by_service) / (
        F.count(change).over(by_service) + MIN_HISTORY_DAYS
    )
    years = F.greatest(F.datediff("day", first_day) / YEAR_DAYS, F.lit(-TREND_YEARS))

    def detrended_rate(window: WindowSpec) -> Column:
        return F.sum(count).over(window) / F.sum(F.when(count > 0, trend)).over(window)

    def seasonal_index(period: Column) -> Column:
        period_rate = detrended_rate(Window.partitionBy("service_type", period))
        return F.coalesce(period_rate / detrended_rate(by_service), F.lit(1.0))

    prior_year_count = F.lag(count, YEAR_DAYS).over(by_service.orderBy("day"))
    pattern = trend * seasonal_index(F.weekday("day")) * seasonal_index(F.month("day"))
    return (
        calendar.withColumn("change", F.log(count / prior_year_count))
        .withColumn("trend", F.coalesce(F.exp(growth * years), F.lit(1.0)))
        .select("service_type", "day", pattern.alias("pattern"))
    )
