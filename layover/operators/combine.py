"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, preserving duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def common_columns(first: DataFrame, *others: DataFrame) -> list[str]:
    """Return the columns present in every DataFrame, ordered as in ``first``."""
    shared = set(first.columns).intersection(*(other.columns for other in others))
    return [column for column in first.columns if column in shared]


def union_service_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-service tables on their common columns and add a ``service_type`` column."""
    columns = common_columns(*tables.values())
    return union_all(
        table.select(*columns, F.lit(service).alias("service_type"))
        for service, table in tables.items()
    )
