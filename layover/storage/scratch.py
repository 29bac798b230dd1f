"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from layover.storage.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[OwnedFolder]] = ContextVar("scratch folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset.

    It must be configured except in local mode, which defaults to a temp folder deleted at exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="layover-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    folder = OwnedFolder(spark, shared_folder(spark), label)
    _scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the folders allocated by ``new_scratch_path`` inside the block.

    DataFrames read from those folders lazily, so they must be consumed inside the block.
    """
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a small aggregate so that downstream steps don't each rescan the input."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as compact Parquet, giving Spark a known size for join planning.

    A materialized join side is broadcast only if it is below the session's broadcast threshold,
    in which case the other side needs no shuffle. Above the threshold the join shuffles, and
    adaptive query execution splits skewed partitions. It cannot do so if one side comes directly
    from an aggregation on the join key, so materialize that side if the other may be skewed.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
