"""Replace the stored rows of each reissued workbook with its latest edition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.file_names import file_year
from layover.functions.measures import delay_minutes
from layover.operators.cleaning import REPORT_SCHEMA
from layover.operators.editions import Reissue, select_latest_editions
from layover.sources.services import BUS
from layover.sources.tables import read_bus_reissue
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import new_scratch_path
from layover.storage.table import Table, partition_filter


class NetworkTable:
    """Warehouse rows with provenance columns, partitioned by service and file year."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{REPORT_SCHEMA}, reissued boolean, file_year int"
        self.table = Table(spark, path, schema, ("service_type", "file_year"))

    def build(self, df: DataFrame) -> None:
        """Overwrite the table with the given warehouse rows."""
        self.table.overwrite(_with_provenance(df, reissued=False))

    def apply(self, reissue: Reissue) -> None:
        """Rewrite the bus partitions with a reissued file. Idempotent, even after a failed run."""
        version = self.table.recover() + 1
        years_df = reissue.files.select(
            file_year(F.col("source_file")).alias("file_year")
        )
        is_affected = (F.col("service_type") == BUS.name) & partition_filter(years_df)
        unchanged_df = (
            self.table.read()
            .filter(is_affected)
            .join(reissue.files, "source_file", "left_anti")
        )
        merged_df = unchanged_df.unionByName(
            _with_provenance(reissue.reports, reissued=True).select(
                unchanged_df.columns
            )
        )
        self.table.rewrite(is_affected, merged_df, version)

    def summary(self) -> DataFrame:
        """Return the row count, delay minutes, last date and reissued flag per source file."""
        return (
            self.table.read()
            .groupBy("service_type", "source_file", "file_year")
            .agg(
                F.count("*").alias("row_count"),
                delay_minutes(),
                F.max("date").alias("last_date"),
                F.max("reissued").alias("reissued"),
            )
        )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new network table, apply the reissued workbooks, and summarise each stored file."""
    network = NetworkTable(spark, new_scratch_path(spark, "network"))
    _, reissue = run_concurrently(
        spark,
        lambda: network.build(datasets.read_warehouse_rows(spark, data_dir)),
        lambda: select_latest_editions(read_bus_reissue(spark, data_dir)),
    )
    network.apply(reissue)
    return network.summary()


def _with_provenance(reports_df: DataFrame, reissued: bool) -> DataFrame:
    return reports_df.withColumns(
        {"reissued": F.lit(reissued), "file_year": file_year(F.col("source_file"))}
    )
