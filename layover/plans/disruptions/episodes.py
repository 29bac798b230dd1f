"""Detect road disruptions within and across routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import epoch_minute_to_timestamp
from layover.functions.measures import sum_delay_minutes_or_zero, count_incidents
from layover.operators.cleaning import ROAD_ROW_KEY, ROUTE_KEY, with_minute
from layover.operators.components import connected_components
from layover.operators.spells import (
    find_multi_event_sessions,
    time_slot,
    sessionize_events,
)
from layover.sources.services import STREETCAR
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import store


def route_episodes(road_reports: DataFrame, gap: int = 30) -> DataFrame:
    """Sessionize each route's reports with a maximum ``gap`` in minutes; return one row per session."""
    return (
        sessionize_events(_timed_route_reports(road_reports), ROUTE_KEY, gap)
        .groupBy(*ROUTE_KEY, "spell")
        .agg(
            epoch_minute_to_timestamp(F.min("minute")).alias("started_at"),
            epoch_minute_to_timestamp(F.max("minute")).alias("ended_at"),
            count_incidents(),
            sum_delay_minutes_or_zero(),
            F.count_distinct("place").alias("places"),
        )
        .drop("spell")
    )


def cross_route_clusters(road_reports: DataFrame, gap: int = 10) -> DataFrame:
    """Return clusters of reports that span multiple routes, each identified by its first report.

    Reports within ``gap`` minutes are linked if they share a route or a place, and clusters are
    the connected components. To avoid generating report pairs, each route session is one node,
    and each place session connects the nodes that it shares reports with. Most reports have no
    other report at the same place and time, so they never enter the graph.
    """
    events = store(
        _timed_route_reports(road_reports).select(
            _route_id(), time_slot(gap), "place", "minute", "delay", *ROAD_ROW_KEY
        ),
        "timed-reports",
    )
    route_sessions, place_sessions = run_concurrently(
        road_reports.sparkSession,
        lambda: store(
            find_multi_event_sessions(events, ["route_id"], gap), "route-spells"
        ),
        lambda: store(
            find_multi_event_sessions(events.dropna(subset="place"), ["place"], gap),
            "place-spells",
        ),
    )
    components = connected_components(
        _build_place_edges(events, route_sessions, place_sessions, gap)
    )
    cluster_slots = (
        components.select("node.*", "component")
        .join(route_sessions, ["route_id", "spell"], "left")
        .select("route_id", F.coalesce("slot", "spell").alias("slot"), "component")
    )
    first_report = F.min(F.struct("minute", *ROAD_ROW_KEY))
    return (
        events.join(store(cluster_slots, "cluster-slots"), ["route_id", "slot"])
        .groupBy("component")
        .agg(
            *(first_report[column].alias(column) for column in ROAD_ROW_KEY),
            epoch_minute_to_timestamp(F.min("minute")).alias("started_at"),
            epoch_minute_to_timestamp(F.max("minute")).alias("ended_at"),
            count_incidents(),
            F.count_distinct("route_id").alias("routes"),
            sum_delay_minutes_or_zero(),
        )
        .drop("component")
    )


def route_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's disruptions by sessionizing its reports with a 30-minute gap."""
    return route_episodes(datasets.read_road_rows(spark, data_dir))


def network_disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disruptions that span multiple routes connected by shared places."""
    return cross_route_clusters(datasets.read_road_rows(spark, data_dir))


def _build_place_edges(
    events: DataFrame, route_sessions: DataFrame, place_sessions: DataFrame, gap: int
) -> DataFrame:
    """Build edges from each node in a place session to that session's minimum node.

    If a place session's reports are all on one route, they also share one route session and
    produce no edges, so every resulting component spans multiple routes.
    """
    node = F.struct("route_id", F.coalesce("spell", "slot").alias("spell"))
    # Deduplicate by minute rather than by the join keys so that Spark can still split a skewed slot.
    place_nodes = store(
        events.join(
            place_sessions.withColumnRenamed("spell", "meeting"), ["place", "slot"]
        )
        .select("place", "meeting", "route_id", "minute")
        .distinct()
        .select("*", time_slot(gap))
        .join(route_sessions, ["route_id", "slot"], "left")
        .select("place", "meeting", node.alias("node")),
        "visits",
    )
    representatives = store(
        place_nodes.groupBy("place", "meeting").agg(F.min("node").alias("other")),
        "hosts",
    )
    return place_nodes.join(representatives, ["place", "meeting"]).filter(
        "node <> other"
    )


def _route_id() -> Column:
    """Encode service and route as one integer key, which is cheaper to shuffle and compare."""
    is_streetcar = F.col("service_type") == STREETCAR.name
    return (F.col("route").cast("bigint") * 2 + is_streetcar.cast("int")).alias(
        "route_id"
    )


def _timed_route_reports(road_reports: DataFrame) -> DataFrame:
    return with_minute(road_reports.filter("route IS NOT NULL"))
