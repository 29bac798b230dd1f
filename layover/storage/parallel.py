"""Helpers for increasing parallelism through concurrent actions and repartitioning."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import accumulate

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from layover.storage import files

# Parquet files split only at row group boundaries, and row groups are usually at most this size.
TASK_BYTES = 128 * 1024 * 1024


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave cores idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def is_smaller_than(rows: DataFrame, limit_bytes: int) -> bool:
    """Return whether the DataFrame's input files total less than ``limit_bytes``."""
    sizes = (files.size(rows.sparkSession, path) for path in rows.inputFiles())
    return all(total < limit_bytes for total in accumulate(sizes))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if the input is too small to use them.

    Input that is already large enough to be split across the cores is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if len(rows.inputFiles()) < cores and is_smaller_than(rows, cores * TASK_BYTES):
        return rows.repartition(cores)
    return rows
