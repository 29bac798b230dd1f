"""Readers for the input tables, each a ``NAME.parquet`` file or directory in the data directory.

Schemas are explicit, so opening a table triggers no Spark job and empty tables read normally.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from layover.sources.services import BUS, SERVICES, Service

Feeds = dict[Service, DataFrame]

CODE_SHEET_COLUMNS = [f"unnamed_{position}" for position in range(8)]
CODE_SHEET_SCHEMA = ", ".join(f"{column} string" for column in CODE_SHEET_COLUMNS)
WORKBOOKS_SCHEMA = (
    "link_no bigint, depot string, service_type string, url string, content binary"
)
ARCHIVE_LINES_SCHEMA = "source_file string, line_no bigint, line_text string"

# By default, a file stream ignores files more than a week older than its newest file. Moved,
# copied or restored files keep their modification times, so effectively disable the age limit.
MAX_FILE_AGE = "1000000d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def feed_path(data_dir: str, service: Service) -> str:
    """Return the path of a service's feed."""
    return table_path(data_dir, f"{service.name}_feed")


def read_feeds(
    spark: SparkSession, data_dir: str, services: Iterable[Service] = SERVICES
) -> Feeds:
    """Read each service's feed, which holds the raw rows of its yearly workbooks."""
    return {
        service: spark.read.schema(service.schema).parquet(feed_path(data_dir, service))
        for service in services
    }


def stream_feeds(
    spark: SparkSession,
    data_dir: str,
    services: Iterable[Service] = SERVICES,
    files_per_batch: int = 10_000,
) -> Feeds:
    """Stream new feed files regardless of age, splitting any backlog into micro-batches."""
    return {
        service: spark.readStream.schema(service.schema)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .parquet(_as_glob_pattern(feed_path(data_dir, service)))
        for service in services
    }


def read_bus_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reissued bus workbooks, which are full snapshots in the bus feed schema."""
    return spark.read.schema(BUS.schema).parquet(table_path(data_dir, "bus_reissue"))


def read_code_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet of subway delay codes and their descriptions."""
    return spark.read.schema(CODE_SHEET_SCHEMA).parquet(
        table_path(data_dir, "code_sheet")
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read workbook URLs and their downloaded binary content."""
    return spark.read.schema(WORKBOOKS_SCHEMA).parquet(
        table_path(data_dir, "workbooks")
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the legacy bus and streetcar CSV files."""
    return spark.read.schema(ARCHIVE_LINES_SCHEMA).parquet(
        table_path(data_dir, "road_csv_lines")
    )


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the legacy subway JSON files."""
    path = table_path(data_dir, "subway_json_lines")
    return spark.read.schema(ARCHIVE_LINES_SCHEMA).parquet(path)


def _as_glob_pattern(path: str) -> str:
    """Convert a path to an equivalent glob, since file streams reject single-file paths."""
    return re.sub(r"[^/]+$", r"{\g<0>}", path)
