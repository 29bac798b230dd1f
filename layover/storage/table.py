"""A plain Parquet table with a declared schema and the write operations used by the jobs."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover.storage import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition values that need no escaping in a path. Others could resolve to the wrong directory.
_PLAIN_VALUE = re.compile(r"[\w-]+")


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that any engine can read. Assumes one writer at a time."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return bool(self._data_in(self.path))

    def read(self) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        For a partitioned table, anything outside the partition directories is ignored.
        """
        return self._scan(self.path)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._fields
        ]
        return self.spark.range(0).select(nulls).limit(0)

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._writer(self.no_rows(), "static").mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df, "static").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        An interruption can leave those partitions incomplete until the call is retried, so ``df``
        must not be derived from this table. Use ``rewrite`` in that case.
        """
        self._writer(df, "dynamic").parquet(self.path)

    def replace(self, predicate: Column, df: DataFrame) -> None:
        """Like ``replace_partitions``, but also truncate other partitions matching ``predicate``."""
        existing_df = self.read().filter(predicate).select(*self.partition_by)
        self.empty_partitions(
            existing_df.subtract(df.select(*self.partition_by)).collect()
        )
        self.replace_partitions(df)

    def empty_partitions(self, partitions: Iterable[Sequence]) -> None:
        """Truncate the given partitions, each identified by its partition values."""
        for values in partitions:
            empty_df = self.no_rows().drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._folder_of(values)}"
            )

    def rewrite(self, predicate: Column, df: DataFrame, version: int) -> None:
        """Replace the partitions matching ``predicate`` with ``df``, which may derive from them.

        The new rows are fully staged, then copied into place. An interruption during staging
        leaves the table untouched; after that, ``recover`` completes the copy. Call ``recover``
        before reading the table for a rewrite; ``version`` must exceed its result.
        """
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(
                f"{self.path} was never built, so it cannot be changed"
            )
        change_dir = self._change(version)
        staging_dir = files.OwnedFolder(self.spark, change_dir, "rows")
        old_partitions = (
            self.read()
            .filter(predicate)
            .select(*self.partition_by)
            .distinct()
            .collect()
        )
        self._writer(df, "static").parquet(staging_dir.path)
        manifest = json.dumps(
            {"rows": staging_dir.name, "replaced": old_partitions}, default=str
        )
        files.write_marker(self.spark, f"{change_dir}/staged", manifest)
        self._publish(change_dir)
        staging_dir.remove()

    def recover(self) -> int:
        """Complete any interrupted rewrite and return the latest version, or 0 if there is none."""
        names = files.list_child_names(self.spark, f"{self.path}/_changes")
        for version in sorted(map(int, names), reverse=True):
            change_dir = self._change(version)
            if files.exists(self.spark, f"{change_dir}/staged"):
                if not files.exists(self.spark, f"{change_dir}/published"):
                    self._publish(change_dir)
                return version
        return 0

    def _publish(self, change_dir: str) -> None:
        manifest = json.loads(files.read_marker(self.spark, f"{change_dir}/staged"))
        staging_path = f"{change_dir}/{manifest['rows']}"
        self.replace_partitions(self._scan(staging_path))
        self.empty_partitions(
            values
            for values in manifest["replaced"]
            if not files.exists(self.spark, f"{staging_path}/{self._folder_of(values)}")
        )
        files.write_marker(self.spark, f"{change_dir}/published")

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _data_in(self, path: str) -> list[str]:
        if not self.partition_by:
            return [path] if files.exists(self.spark, path) else []
        names = files.list_child_names(self.spark, path)
        return [
            f"{path}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by[0]}=")
        ]

    def _scan(self, path: str) -> DataFrame:
        data_dirs = self._data_in(path)
        if not data_dirs:
            return self.no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", path)
        return reader.parquet(*data_dirs).selectExpr(self._fields.names)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            df.selectExpr(self._fields.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(*self.partition_by)
        )

    def _change(self, version: int) -> str:
        return f"{self.path}/_changes/{version}"

    def _folder_of(self, values: Sequence) -> str:
        names = [NULL_PARTITION if value is None else str(value) for value in values]
        if not all(map(_PLAIN_VALUE.fullmatch, names)):
            raise ValueError(f"{values} are not plain words, numbers or dates")
        return "/".join(map("=".join, zip(self.partition_by, names, strict=True)))


def partition_filter(partitions_df: DataFrame) -> Column:
    """Build a partition pruning predicate from a DataFrame with a single partition column.

    Distinct values are collected to the driver, so use a low-cardinality column such as a year.
    """
    column = F.col(partitions_df.columns[0])
    values = [value for (value,) in partitions_df.distinct().collect()]
    predicate = column.isin([value for value in values if value is not None])
    return predicate | column.isNull() if None in values else predicate
