"""Delay metrics by root cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import delay_summary
from layover.storage.scratch import checkpoint


def delay_by_incident(road_reports: DataFrame) -> DataFrame:
    """Aggregate delay by service and incident type, with each type's share of the service total."""
    cause_totals = checkpoint(
        road_reports.groupBy("service_type", F.col("cause").alias("Incident")).agg(
            *delay_summary()
        )
    )
    service_totals = cause_totals.groupBy("service_type").agg(
        F.sum("delay_minutes").alias("total")
    )
    return (
        cause_totals.join(F.broadcast(service_totals), "service_type")
        .withColumn("delay_share", F.try_divide("delay_minutes", "total"))
        .drop("total")
    )


def delay_by_code(coded_reports: DataFrame) -> DataFrame:
    """Aggregate delay by code and description for subway reports joined to the code lookup."""
    return coded_reports.groupBy("Delay_Code", "Code_Description").agg(*delay_summary())


def root_cause_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count, delay minutes and delay share for each road incident type."""
    return delay_by_incident(datasets.read_road_rows(spark, data_dir))


def root_cause_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and delay minutes for each subway delay code and description."""
    return delay_by_code(datasets.read_coded_subway_rows(spark, data_dir))
