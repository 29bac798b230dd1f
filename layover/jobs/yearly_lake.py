"""Import a lake written by another tool, with one Parquet file per service and year.

Each service has a directory prefixed with its name, such as ``bus`` or ``bus_delay_data``.
The code sheet is in the subway directory and has "code" in its file name. Service and year are
inferred from the directory and file names alone.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.file_names import file_year
from layover.operators.cleaning import filter_by_service, to_reports
from layover.operators.codes import parse_code_list, describe_codes
from layover.sources.services import ROAD_SERVICES, SERVICES, SUBWAY, Service
from layover.sources.tables import Feeds
from layover.sources.yearly_files import read_code_sheet_file, read_yearly_files
from layover.storage import files
from layover.storage.parallel import run_concurrently

CODE_FILE_KEYWORD = "code"


def read_yearly_lake(spark: SparkSession, root: str) -> tuple[Feeds, DataFrame]:
    """Read the feeds for all services and years, and the code sheet.

    A missing directory or code file raises an error; an empty directory yields an empty feed.
    """
    paths_by_service = {service: _entries(spark, root, service) for service in SERVICES}
    code_files = [
        path
        for path in paths_by_service[SUBWAY]
        if CODE_FILE_KEYWORD in _lowercase_basename(path)
    ]
    if len(code_files) != 1:
        raise FileNotFoundError(
            f"the subway folder of {root} must hold one code file, but holds {len(code_files)}"
        )
    paths_by_service[SUBWAY].remove(code_files[0])

    def read_feed(service: Service) -> DataFrame:
        if not paths_by_service[service]:
            return spark.createDataFrame([], service.schema)
        return read_yearly_files(spark, paths_by_service[service], service)

    feeds = run_concurrently(
        spark, *(partial(read_feed, service) for service in SERVICES)
    )
    return dict(zip(SERVICES, feeds)), read_code_sheet_file(spark, code_files[0])


def load_yearly_lake(spark: SparkSession, root: str) -> DataFrame:
    """Return the cleaned rows that qualify for the warehouse, each with its file year."""
    feeds, code_sheet_df = read_yearly_lake(spark, root)
    reports_df = to_reports(feeds)
    subway_df = describe_codes(
        filter_by_service(reports_df, SUBWAY), parse_code_list(code_sheet_df)
    )
    combined_df = filter_by_service(reports_df, *ROAD_SERVICES).unionByName(
        subway_df, allowMissingColumns=True
    )
    return combined_df.select(
        "service_type",
        file_year(F.col("source_file")).alias("file_year"),
        F.col("date").alias("report_date"),
        "time_text",
        "day_name",
        "route",
        "line",
        "place",
        "cause",
        F.col("Code_Description").alias("code_description"),
        F.col("delay").alias("min_delay"),
        F.col("gap").alias("min_gap"),
        "direction",
        "vehicle",
    )


def _entries(spark: SparkSession, root: str, service: Service) -> list[str]:
    service_dirs = [
        path
        for path in _list_child_paths(spark, root)
        if _lowercase_basename(path).startswith(service.name)
    ]
    if len(service_dirs) != 1:
        raise FileNotFoundError(
            f"{root} must hold one {service.name} folder, not {len(service_dirs)}"
        )
    return _list_child_paths(spark, service_dirs[0])


def _list_child_paths(spark: SparkSession, directory: str) -> list[str]:
    names = files.list_child_names(spark, directory)
    return [f"{directory}/{name}" for name in names if not name.startswith(("_", "."))]


def _lowercase_basename(path: str) -> str:
    return path.rpartition("/")[2].lower()
