"""Streaming job that maintains the current status of each route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.clock import epoch_minute_to_timestamp
from layover.functions.measures import sum_delay_minutes_or_zero, count_incidents
from layover.operators.cleaning import with_minute
from layover.sources.services import ROAD_SERVICES
from layover.storage.scratch import new_scratch_path
from layover.streaming.base import StreamedTotals


class RouteStatus(StreamedTotals):
    """Running totals and the latest incident for each route; the state holds one row per route.

    The latest incident is the maximum under a total ordering, so arrival order does not matter.
    """

    services = ROAD_SERVICES
    schema = (
        "service_type string, route int, incidents bigint, delay_minutes bigint, "
        "last_moment timestamp_ntz, last_incident string, last_delay int"
    )
    key = ("route", "service_type")
    partition_by = ("service_type",)

    def changes(self, reports_df: DataFrame) -> DataFrame:
        order_cols = ["minute", "published_at", "source_file", "row_index"]
        latest = F.max(F.struct(*order_cols, "cause", "delay"))
        return (
            with_minute(reports_df.filter("route IS NOT NULL"))
            .groupBy(*self.key)
            .agg(
                count_incidents(),
                sum_delay_minutes_or_zero(),
                epoch_minute_to_timestamp(latest["minute"]).alias("last_moment"),
                latest["cause"].alias("last_incident"),
                latest["delay"].alias("last_delay"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_route_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the road feeds into a new table of each route's status, and return it."""
    job = RouteStatus(spark, new_scratch_path(spark, "route-status"))
    return job.catch_up(job.source(data_dir))
