"""Read the cleaned datasets used by the analyses from a data directory.

All use the report schema described in ``layover.operators.cleaning``. A lake can be passed instead
of the data directory; it lacks only the rows rejected during ingestion.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from layover.operators.cleaning import to_reports
from layover.operators.codes import parse_code_list, describe_codes, to_warehouse_rows
from layover.sources.lake import Lake
from layover.sources.services import ROAD_SERVICES, SERVICES, SUBWAY, Service
from layover.sources.tables import Feeds, read_code_sheet, read_feeds


def read_raw_feeds(
    spark: SparkSession, data_dir: str, services: Iterable[Service] = SERVICES
) -> Feeds:
    """Read each service's raw, uncleaned rows."""
    lake = Lake(spark, data_dir)
    return (
        lake.read_feeds(services)
        if lake.exists()
        else read_feeds(spark, data_dir, services)
    )


def reports(
    spark: SparkSession, data_dir: str, services: Iterable[Service] = SERVICES
) -> DataFrame:
    """Read the cleaned reports: road rows with a numeric route, and all subway rows."""
    return to_reports(read_raw_feeds(spark, data_dir, services))


def read_road_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bus and streetcar reports."""
    return reports(spark, data_dir, ROAD_SERVICES)


def read_subway_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all subway reports, regardless of delay code."""
    return reports(spark, data_dir, [SUBWAY])


def load_delay_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the code lookup table with columns ``Delay_Code`` and ``Code_Description``."""
    lake = Lake(spark, data_dir)
    return parse_code_list(
        lake.read_code_sheet() if lake.exists() else read_code_sheet(spark, data_dir)
    )


def read_coded_subway_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read subway rows joined to the code lookup table, with one row per match."""
    return describe_codes(
        read_subway_rows(spark, data_dir), load_delay_codes(spark, data_dir)
    )


def read_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road rows and coded subway rows used by the warehouse and its dashboard."""
    return to_warehouse_rows(
        reports(spark, data_dir), load_delay_codes(spark, data_dir)
    )
