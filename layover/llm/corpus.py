"""Corpus table readers and document key columns.

Ids may be null or duplicated, so documents use a composite key: ``rank``, the id with nulls sorted
last, and ``variant``, a hash of the text. Rows with the same key are treated as the same document
and get the same result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.sources.tables import table_path
from layover.storage.parallel import repartition_if_small
from layover.storage.scratch import store

DOCUMENT_KEY = ["rank", "variant"]
MAX_RANK = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def tokenizer_file(name: str) -> str:
    """Return the path of a public vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its source integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def rank() -> Column:
    """Return the document id as a sort key, with nulls last."""
    return F.coalesce(doc_id(), F.lit(MAX_RANK)).alias("rank")


def variant_hash() -> Column:
    """Return the text hash that distinguishes documents with the same id."""
    return F.xxhash64(text()).alias("variant")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``n_folds``.

    Documents with a null id belong to no fold, so they are always used for training.
    """
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to their results on ``DOCUMENT_KEY``.

    Each row of ``docs`` is nested in a ``document`` struct to avoid column name collisions.
    """
    wrapped = docs.select(F.struct("*").alias("document"), rank(), variant_hash())
    return wrapped.join(store(results, "findings"), DOCUMENT_KEY, how)
