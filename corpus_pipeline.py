"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized before the next one starts.
All stages except the last preserve their input columns, including extra ones, and every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm import corpus
from layover.llm.decontamination import drop_contaminated
from layover.llm.language_id import fit_language_model, filter_by_language_score
from layover.llm.line_dedup import delete_repeated_lines
from layover.llm.near_duplicates import drop_near_duplicates
from layover.llm.packing import packing_layout
from layover.llm.words import BATCH_BYTES_SETTING, limit_arrow_batch_size
from layover.storage.scratch import new_scratch_path, scratch_space


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop low-confidence documents.

    Null texts and texts without letters are dropped. A document needs no label or id to be kept,
    but if there are no labels at all, no language is learned and every document is dropped.

    Also limits the session's Arrow batch size, which stays in effect for later stages.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line, however short, and recompute ``n_chars``.

    Documents emptied by deduplication are dropped; those already null or blank are kept.
    """
    deduped_df = delete_repeated_lines(docs, min_lines=1, drop_emptied=True)
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, treating null text as empty."""
    return packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packing layout."""
    docs = corpus.read_documents(spark, sf_dir)
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    try:
        for name, stage in STAGES:
            output_path = new_scratch_path(spark, name)
            # A stage's intermediate data is no longer needed once its output is written.
            with scratch_space():
                stage(spark, docs, sf_dir).write.parquet(output_path)
            docs = spark.read.parquet(output_path)
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)
    return docs
