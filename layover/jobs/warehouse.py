"""The main batch job: load the five warehouse tables from the lake."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.labels import REGION_SUFFIX
from layover.jobs.lake import store_feeds
from layover.jobs.workbooks import current_downloads, ingest_workbooks
from layover.operators.cleaning import to_reports
from layover.operators.codes import parse_code_list
from layover.operators.combine import union_all
from layover.plans.warehouse.tables import (
    TABLE_SERVICES,
    combined_tables,
    service_tables,
)
from layover.sources.lake import Lake
from layover.sources.tables import read_code_sheet, read_feeds, read_workbooks
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import checkpoint, new_scratch_path, store

WriteMode = Literal["overwrite", "append"]

TABLE_PLACEHOLDER = "{table}"


@dataclass(frozen=True)
class Warehouse:
    """Sink for the warehouse tables: any Spark data source, Parquet directories by default.

    Each table is saved to ``<location>/<name>``. For connectors that identify tables differently,
    use the ``{table}`` placeholder in the location or in an option. If ``in_catalog`` is set,
    the location is a database in the session catalog.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    in_catalog: bool = False

    def write(
        self, tables: Mapping[str, DataFrame], mode: WriteMode
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently and return DataFrames that read the stored tables."""
        write_tasks = [
            partial(self._write, name, df, mode) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def _write(self, name: str, df: DataFrame, mode: WriteMode) -> DataFrame:
        options = {
            key: value.replace(TABLE_PLACEHOLDER, name)
            for key, value in self.options.items()
        }
        target = self._target(name)
        writer = df.write.format(self.format).options(**options).mode(mode)
        if self.in_catalog:
            writer.saveAsTable(target)
            return self.spark.table(target)
        writer.save(target)
        reader = self.spark.read.format(self.format).options(**options)
        # The JDBC reader gets its schema from the database and rejects a user-specified one.
        return (reader if self.format == "jdbc" else reader.schema(df.schema)).load(
            target
        )

    def _target(self, name: str) -> str:
        if TABLE_PLACEHOLDER in self.location:
            return self.location.replace(TABLE_PLACEHOLDER, name)
        return f"{self.location}{'.' if self.in_catalog else '/'}{name}"


def load_warehouse(
    lake: Lake,
    warehouse: Warehouse,
    mode: WriteMode = "overwrite",
    describe_codes: bool = True,
    region_suffix: str = REGION_SUFFIX,
) -> DataFrame:
    """Clean, enrich and combine all years in the lake; return a summary of the stored tables.

    Each service is read and cleaned once, and the combined tables are derived from the result.
    This keeps the tables consistent, and a failed overwrite can simply be rerun. The load fails
    before writing anything if a service is missing from the lake or only partially ingested.
    """
    reports_df = to_reports(lake.read_feeds())
    tables = service_tables(
        reports_df, parse_code_list(lake.read_code_sheet()) if describe_codes else None
    )
    if mode == "overwrite" and warehouse.format == "parquet":
        stored_tables = warehouse.write(tables, mode)
        stored_tables |= warehouse.write(
            combined_tables(stored_tables, region_suffix), mode
        )
    else:
        stored_tables = warehouse.write(
            _build_staged_tables(tables, region_suffix), mode
        )
    return summarise_tables(stored_tables)


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, minutes and date range per table and expected service, even if empty."""
    facts_df = union_all(
        _select_summary_columns(name, df) for name, df in tables.items()
    )
    expected_pairs = [
        [name, service.name] for name in tables for service in TABLE_SERVICES[name]
    ]
    placeholders_df = facts_df.sparkSession.tvf.explode(
        F.lit(expected_pairs)
    ).selectExpr("col[0] AS table_name", "col[1] AS service_type")
    return (
        facts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("table_name", "service_type")
        .agg(
            F.count("stored").alias("row_count"),
            F.sum("Min Delay").alias("delay_minutes"),
            F.sum("Min Gap").alias("gap_minutes"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into a new warehouse via a new lake, and summarise the five tables."""
    return _load_through_lake(
        spark, data_dir, partial(store_feeds, read_feeds(spark, data_dir))
    )


def workbook_warehouse_load(
    spark: SparkSession, data_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Load each year's latest download into a new warehouse via a new lake; return a summary."""
    downloads_df = current_downloads(read_workbooks(spark, data_dir))
    return _load_through_lake(
        spark, data_dir, partial(ingest_workbooks, downloads_df, years=years)
    )


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feeds to a new warehouse twice, without code descriptions; summarise each run.

    Appending is not idempotent, so the second run doubles every total. For scheduled appends,
    use ``layover.jobs.releases`` instead.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    tables = _build_staged_tables(
        service_tables(datasets.reports(spark, data_dir), codes=None), REGION_SUFFIX
    )

    def append_and_summarise(run_no: int) -> DataFrame:
        return summarise_tables(warehouse.write(tables, "append")).selectExpr(
            f"{run_no} AS run_no",
            "table_name",
            "service_type",
            "row_count",
            "delay_minutes",
        )

    return checkpoint(append_and_summarise(1)).unionByName(append_and_summarise(2))


def _build_staged_tables(
    service_dfs: Mapping[str, DataFrame], region_suffix: str
) -> dict[str, DataFrame]:
    """Build all five tables from staged data, for sinks that can't read back just this run."""
    spark = next(iter(service_dfs.values())).sparkSession
    staging_tasks = [partial(store, df, name) for name, df in service_dfs.items()]
    staged_tables = dict(zip(service_dfs, run_concurrently(spark, *staging_tasks)))
    return staged_tables | combined_tables(staged_tables, region_suffix)


def _load_through_lake(
    spark: SparkSession, data_dir: str, ingest: Callable[[Lake], None]
) -> DataFrame:
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    run_concurrently(
        spark,
        lambda: ingest(lake),
        lambda: lake.code_sheet.overwrite(read_code_sheet(spark, data_dir)),
    )
    return load_warehouse(lake, Warehouse(spark, new_scratch_path(spark, "warehouse")))


def _select_summary_columns(name: str, df: DataFrame) -> DataFrame:
    first_service, *other_services = TABLE_SERVICES[name]
    service_type_expr = (
        "service_type" if other_services else f"'{first_service.name}' AS service_type"
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        service_type_expr,
        "Date",
        "`Min Delay`",
        "`Min Gap`",
        "1 AS stored",
    )
