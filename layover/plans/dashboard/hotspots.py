"""Rank locations and stations by total delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.labels import REGION_SUFFIX, with_region
from layover.functions.measures import delay_minutes, count_incidents
from layover.operators.cleaning import has_place
from layover.operators.place_totals import totals_by_place
from layover.operators.running import with_running_totals
from layover.sources.services import ROAD_SERVICES
from layover.storage.scratch import checkpoint

# Totals are ranked in log-scale blocks, so the bigint range needs at most 4,032 blocks.
BLOCKS_PER_DOUBLING = 64


def top_places_by_delay(
    reports: DataFrame, top_n: int = 10, suffix: str = ""
) -> DataFrame:
    """Rank the ``top_n`` places by delay minutes, breaking ties by name including ``suffix``.

    Each task keeps only its local top rows, so the ranking window sees at most ``top_n`` rows.
    """
    order = [F.desc_nulls_last("delay_minutes"), "place"]
    return (
        totals_by_place(reports.filter(has_place()), count_incidents(), delay_minutes())
        .withColumn("place", with_region(F.col("place"), suffix))
        .orderBy(order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(order)).alias("rank"), "*")
    )


def rank_locations(road_reports: DataFrame, suffix: str = REGION_SUFFIX) -> DataFrame:
    """Return each location's total positive delay, rank and cumulative share of all delay.

    Rank and share depend only on a location's delay minutes, so they are computed once per distinct
    total and joined back. This avoids a global sort of the locations.
    """
    incident_counts = [
        F.count_if(F.col("service_type") == service.name).alias(
            f"{service.name}_incidents"
        )
        for service in ROAD_SERVICES
    ]
    minutes = F.sum(F.greatest("delay", F.lit(0))).alias("delay_minutes")
    locations = checkpoint(
        totals_by_place(road_reports.filter(has_place()), *incident_counts, minutes)
    )
    return locations.join(_compute_ranks_and_shares(locations), "delay_minutes").select(
        with_region(F.col("place"), suffix).alias("Location"),
        "bus_incidents",
        "streetcar_incidents",
        "delay_minutes",
        "rank",
        "cumulative_share",
    )


def hotspot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten road locations by combined bus and streetcar delay minutes."""
    top_locations = top_places_by_delay(
        datasets.read_road_rows(spark, data_dir), suffix=REGION_SUFFIX
    )
    return top_locations.withColumnRenamed("place", "Location")


def hotspot_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten subway stations by delay minutes, using the same rows as the warehouse."""
    return top_places_by_delay(
        datasets.read_coded_subway_rows(spark, data_dir)
    ).withColumnRenamed("place", "Station")


def location_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat map data: each road location's totals, rank and cumulative share of delay."""
    return rank_locations(datasets.read_road_rows(spark, data_dir))


def _compute_ranks_and_shares(locations: DataFrame) -> DataFrame:
    tie_groups = locations.groupBy("delay_minutes").agg(
        F.count("*").alias("tied"), F.sum("delay_minutes").alias("tied_minutes")
    )
    running_totals = with_running_totals(
        tie_groups,
        keys=[],
        order=F.desc("delay_minutes"),
        block=-F.floor(F.log2(F.col("delay_minutes") + 1) * BLOCKS_PER_DOUBLING),
        totals={"locations_so_far": "tied", "minutes_so_far": "tied_minutes"},
    )
    total_minutes = locations.agg(F.sum("delay_minutes")).scalar()
    return running_totals.select(
        "delay_minutes",
        (F.col("locations_so_far") - F.col("tied") + 1).alias("rank"),
        F.try_divide("minutes_so_far", total_minutes).alias("cumulative_share"),
    )
