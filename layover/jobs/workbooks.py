"""Select workbooks from their download links and ingest them into the lake."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.clock import (
    epoch_minute,
    is_valid_time,
    epoch_minute_to_timestamp,
)
from layover.functions.file_names import file_year, file_name_from_url, resource_id
from layover.functions.measures import sum_or_zero, sum_columns
from layover.functions.numbers import narrow
from layover.operators.cleaning import passes_route_check
from layover.operators.combine import union_all
from layover.sources.lake import SERVICE_YEAR, Lake, PartitionKey
from layover.sources.services import BUS, SERVICES, Service
from layover.sources.tables import read_workbooks
from layover.sources.workbooks import decode_workbooks
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import checkpoint, new_scratch_path, store

# The years that the scheduled ingest fetches.
INGEST_YEARS = (2022, 2023)

_INGEST_SOURCE = "workbooks"
# Every download has a service type, but an empty partition value is read back as null.
_NULL_DEFAULTS = {"service_type": ""}


def select_links(links_df: DataFrame, years: Sequence[int] = INGEST_YEARS) -> DataFrame:
    """Select the first link whose URL contains the year, per depot, service and year.

    A resource id can contain the year by chance; ``year_matches`` is false for such matches. Use
    this to audit substring-based link selection. For loading, use ``current_downloads``.
    """
    first_links_df = (
        links_df.withColumn("year", F.explode(F.lit(list(years))))
        .filter(F.col("url").contains(F.col("year").cast("string")))
        .groupBy("depot", "service_type", "year")
        .agg(F.min("link_no").alias("link_no"), F.min_by("url", "link_no").alias("url"))
    )
    file_name_year = file_year(file_name_from_url(F.col("url")))
    return first_links_df.withColumns(
        {
            "resource_id": resource_id(F.col("url")),
            "file_year": file_name_year,
            "year_matches": file_name_year.eqNullSafe(F.col("year")),
        }
    ).drop("url")


def current_links(links_df: DataFrame) -> DataFrame:
    """Return the latest ``link_no`` and a ``supersedes`` flag per depot, service and file year."""
    latest_df = links_df.groupBy("depot", "service_type", _file_year_from_url()).agg(
        F.max("link_no").alias("link_no"), (F.count("*") > 1).alias("supersedes")
    )
    return store(latest_df, "current-links")


def current_downloads(downloads_df: DataFrame) -> DataFrame:
    """Filter the downloads to ``current_links``, regardless of their content."""
    return downloads_df.join(current_links(downloads_df), "link_no", "left_semi")


def ingest_workbooks(
    downloads_df: DataFrame,
    lake: Lake,
    services: Collection[Service] | None = None,
    years: Collection[int] | None = None,
    published_at: str | None = None,
    time_cells: bool = True,
) -> None:
    """Overwrite the workbook rows and unreadable downloads for the given services and file years.

    Defaults to all services and years. Only the selected downloads are decoded, once each, and an
    unreadable one does not block the rest. Links have no release time; ``published_at`` sets one.
    """
    in_scope = F.lit(True)
    if services is not None:
        in_scope &= F.col("service_type").isin([service.name for service in services])
    if years is not None:
        in_scope &= F.col("file_year").isin(list(years))
    selected_df = downloads_df.select("*", _file_year_from_url()).filter(in_scope)
    decoded_df, partitions = run_concurrently(
        lake.spark,
        lambda: store(decode_workbooks(selected_df, time_cells), "sheet-rows"),
        lambda: _get_partitions_to_replace(
            selected_df, lake, SERVICES if services is None else services, years
        ),
    )
    is_readable = F.col("problem").isNull()
    # Every task sees every service and year, so rebalance to avoid writing many small files.
    valid_df = decoded_df.filter(is_readable & passes_route_check("route")).hint(
        "rebalance", *SERVICE_YEAR
    )
    valid_df = valid_df.withColumn(
        "published_at", F.lit(published_at).cast("timestamp_ntz")
    )
    outputs = [
        (lake.workbook_rows, valid_df),
        (lake.unreadable_workbooks, decoded_df.filter(~is_readable)),
    ]
    if services is None and years is None:
        write_tasks = [partial(table.overwrite, df) for table, df in outputs]
    else:
        write_tasks = [partial(table.replace, in_scope, df) for table, df in outputs]
    with lake.ingesting(partitions):
        run_concurrently(lake.spark, *write_tasks)


def summarise_workbooks(links_df: DataFrame, lake: Lake) -> DataFrame:
    """Summarise the ingested and unreadable workbooks for each service and year in the links."""
    rows_by_workbook = lake.workbook_rows.read().groupBy(*SERVICE_YEAR, "link_no")
    delay_minutes = F.sum(narrow(F.col("min_delay"))).alias("delay_minutes")
    combined_df = rows_by_workbook.agg(F.count("*").alias("row_count"), delay_minutes)
    for part_df in (
        lake.unreadable_workbooks.read().select(*SERVICE_YEAR, "problem"),
        links_df.select(
            "service_type", _file_year_from_url(), F.lit(True).alias("linked")
        ),
    ):
        combined_df = combined_df.unionByName(part_df, allowMissingColumns=True)
    return (
        combined_df.fillna(_NULL_DEFAULTS)
        .groupBy(*SERVICE_YEAR)
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            F.count("link_no").alias("books"),
            F.count("problem").alias("unreadable"),
            *sum_columns("delay_minutes"),
            F.max("linked").alias("linked"),
        )
        .filter("linked")
        .drop("linked")
    )


def read_stored_timestamps(lake: Lake) -> DataFrame:
    """Return each workbook row's time and its ``moment``, null without a date and valid time."""
    time_col = F.col("time_text")
    timestamp_col = F.when(
        is_valid_time(time_col),
        epoch_minute_to_timestamp(epoch_minute(F.col("report_date"), time_col)),
    )
    df = lake.workbook_rows.read().fillna(_NULL_DEFAULTS)
    return df.select(
        "link_no", "row_index", "service_type", time_col, timestamp_col.alias("moment")
    )


def workbook_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected download per depot, service and year, flagging file year mismatches."""
    return select_links(read_workbooks(spark, data_dir))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded workbooks into a new lake and return the rows stored there."""
    df = _ingest_into_new_lake(spark, data_dir).workbook_rows.read()
    return df.drop("source_file", "published_at").fillna(_NULL_DEFAULTS)


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks into a new lake and return the unreadable ones with their errors."""
    return (
        _ingest_into_new_lake(spark, data_dir)
        .unreadable_workbooks.read()
        .fillna(_NULL_DEFAULTS)
    )


def workbook_year_refresh(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Load a new lake, refresh one year for buses, then all services; summarise after each run.

    The initial load excludes current links that supersede an earlier link.
    """
    downloads_df = read_workbooks(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    links_df = current_links(downloads_df)
    initial_df = downloads_df.join(
        links_df.filter("supersedes"), "link_no", "left_anti"
    )
    current_df = downloads_df.join(links_df, "link_no", "left_semi")

    def ingest_and_summarise(run_no: int, batch_df: DataFrame, **scope) -> DataFrame:
        ingest_workbooks(batch_df, lake, **scope)
        summary_df = summarise_workbooks(downloads_df, lake)
        return checkpoint(summary_df.select(F.lit(run_no).alias("run_no"), "*"))

    return union_all(
        [
            ingest_and_summarise(1, initial_df),
            ingest_and_summarise(2, current_df, services=[BUS], years=[year]),
            ingest_and_summarise(3, current_df, years=[year]),
        ]
    )


def _ingest_into_new_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Ingest all downloads into a new lake, preserving the raw cell values."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest_workbooks(read_workbooks(spark, data_dir), lake, time_cells=False)
    return lake


def _file_year_from_url() -> Column:
    return file_year(file_name_from_url(F.col("url"))).alias("file_year")


def _get_partitions_to_replace(
    selected_df: DataFrame,
    lake: Lake,
    services: Collection[Service],
    years: Collection[int] | None,
) -> dict[Service, set[PartitionKey]]:
    """Return the partitions for ``years``, or if None, all incoming, stored and unfinished ones."""
    if years is not None:
        return {
            service: {(_INGEST_SOURCE, year) for year in years} for service in services
        }
    incoming_df, stored_df = (
        df.select(*SERVICE_YEAR) for df in (selected_df, lake.workbook_rows.read())
    )
    service_filter = F.col("service_type").isin([service.name for service in services])
    service_years = (
        incoming_df.union(stored_df).filter(service_filter).distinct().collect()
    )
    return {
        service: {
            (_INGEST_SOURCE, year)
            for name, year in service_years
            if name == service.name
        }
        | {
            (source, year)
            for source, year in lake.unfinished(service) or ()
            if source == _INGEST_SOURCE
        }
        for service in services
    }
