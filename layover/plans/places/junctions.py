"""Delay hotspots at street intersections and service interchanges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import (
    sum_delay_minutes_or_zero,
    count_incidents,
    sum_or_zero,
    sum_columns,
)
from layover.functions.places import streets_of
from layover.functions.text import optimizer_barrier, is_blank
from layover.operators.cleaning import has_place
from layover.operators.place_totals import totals_by_place
from layover.sources.services import SERVICES


def delay_by_intersection(road: DataFrame) -> DataFrame:
    """Aggregate totals and spelling counts for locations that name exactly two streets."""
    street_a = F.get("streets", 0)
    street_b = F.get("streets", 1)
    return (
        totals_by_place(
            road.filter(has_place()), count_incidents(), sum_delay_minutes_or_zero()
        )
        .withColumn("streets", optimizer_barrier(streets_of(F.col("place"))))
        .filter((F.size("streets") == 2) & (street_a != ""))
        .groupBy(street_a.alias("street_a"), street_b.alias("street_b"))
        .agg(
            *sum_columns("incidents", "delay_minutes"), F.count("*").alias("spellings")
        )
    )


def delay_by_interchange(reports: DataFrame) -> DataFrame:
    """Sum delay minutes per service at places reported by multiple services.

    ``shared_days`` counts the days on which more than one service reported the place.
    """
    service_conditions = {
        service.name: F.col("service_type") == service.name for service in SERVICES
    }
    # Encode the set of services as a bitmask so that partial aggregates can merge it.
    service_bits = [
        F.when(condition, 1 << position)
        for position, condition in enumerate(service_conditions.values())
    ]
    service_delays = {
        f"{name}_minutes": F.when(condition, F.col("delay"))
        for name, condition in service_conditions.items()
    }
    is_shared = F.bit_count("services") > 1
    daily_totals = (
        reports.filter(~is_blank(F.col("place_text")))
        .groupBy(F.trim("place").alias("place"), "date")
        .agg(
            F.bit_or(F.coalesce(*service_bits)).alias("services"),
            count_incidents(),
            *(sum_or_zero(delay).alias(name) for name, delay in service_delays.items()),
        )
    )
    return (
        daily_totals.groupBy("place")
        .agg(
            F.bit_or("services").alias("services"),
            *sum_columns("incidents", *service_delays),
            F.count(F.when(is_shared, F.col("date"))).alias("shared_days"),
        )
        .filter(is_shared)
        .drop("services")
    )


def intersection_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road delay per intersection, regardless of street order or separator."""
    return delay_by_intersection(datasets.read_road_rows(spark, data_dir))


def interchange_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places with delays on multiple services, and the number of days they coincide."""
    return delay_by_interchange(datasets.reports(spark, data_dir))
