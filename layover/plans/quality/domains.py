"""Compare the value domains of the bus and streetcar feeds before they are combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.operators.combine import union_all
from layover.operators.place_totals import totals_by_place
from layover.sources.services import ROAD_SERVICES


def value_counts(road: DataFrame) -> dict[str, DataFrame]:
    """Count ``bus_rows`` and ``streetcar_rows`` for each ``value`` of Incident and Location.

    Distinct, intersection, set difference and multiset difference all derive from these counts, so
    one aggregation per column replaces a shuffle per operation. Null is counted as a value.
    """
    counts = [
        F.count_if(F.col("service_type") == service.name).alias(f"{service.name}_rows")
        for service in ROAD_SERVICES
    ]
    return {
        "Incident": road.groupBy(F.col("cause").alias("value")).agg(*counts),
        "Location": totals_by_place(road, *counts).withColumnRenamed("place", "value"),
    }


def value_usage_by_service(road: DataFrame) -> DataFrame:
    """Return each distinct value with its counts and ``used_by`` label: bus, streetcar or both."""
    used_by = (
        F.when(F.col("streetcar_rows") == 0, "bus")
        .when(F.col("bus_rows") == 0, "streetcar")
        .otherwise("both")
    )
    return union_all(
        counts.select(F.lit(column).alias("column_name"), "*", used_by.alias("used_by"))
        for column, counts in value_counts(road).items()
    )


def count_overlap(road: DataFrame) -> DataFrame:
    """Count each service's surplus values and the values common to both, per column.

    A surplus is a multiset difference: a shared value counts for the side that has it more often.
    """
    bus_rows = F.col("bus_rows")
    streetcar_rows = F.col("streetcar_rows")
    return union_all(
        counts.agg(
            F.lit(column).alias("column_name"),
            F.count_if(bus_rows > streetcar_rows).alias("bus_surplus"),
            F.count_if(streetcar_rows > bus_rows).alias("streetcar_surplus"),
            F.count_if(bus_rows != streetcar_rows).alias("uncommon_values"),
            F.count_if(F.least(bus_rows, streetcar_rows) > 0).alias("common_values"),
        )
        for column, counts in value_counts(road).items()
    )


def road_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct Incident and Location, and whether bus, streetcar or both use it."""
    return value_usage_by_service(datasets.read_road_rows(spark, data_dir))


def road_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Incident and Location values that the two services share and those that differ."""
    return count_overlap(datasets.read_road_rows(spark, data_dir))
