"""Top delay causes by route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import sum_delay_minutes_or_zero, count_incidents
from layover.operators.cleaning import ROUTE_KEY
from layover.storage.scratch import checkpoint, store


def top_causes_by_delay(road_reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each route's ``top_n`` causes by total delay minutes.

    ``lift`` is the cause's share of incidents on the route divided by its service-wide share.
    """
    route_causes = checkpoint(
        road_reports.filter("route IS NOT NULL AND cause IS NOT NULL")
        .groupBy(*ROUTE_KEY, "cause")
        .agg(count_incidents(), sum_delay_minutes_or_zero())
    )
    # Use a dedicated ranking window so each task can apply the top-N filter before the shuffle.
    rank_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        F.desc("delay_minutes"), "cause"
    )
    route_totals = _sum_incidents(route_causes, ROUTE_KEY, "on_route")
    cause_totals = store(
        _sum_incidents(route_causes, ["service_type", "cause"], "of_cause"),
        "cause-totals",
    )
    service_totals = _sum_incidents(route_causes, ["service_type"], "of_service")
    return (
        route_causes.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(route_totals, ROUTE_KEY)
        .join(cause_totals, ["service_type", "cause"])
        .join(F.broadcast(service_totals), "service_type")  # Only one row per service.
        .selectExpr(
            *ROUTE_KEY,
            "rank",
            "cause AS Incident",
            "incidents",
            "delay_minutes",
            "(incidents / on_route) / (of_cause / of_service) AS lift",
        )
    )


def top_causes_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's top three causes by delay minutes, with their lift."""
    return top_causes_by_delay(datasets.read_road_rows(spark, data_dir))


def _sum_incidents(
    route_causes: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    return route_causes.groupBy(*keys).agg(F.sum("incidents").alias(output_col))
