"""Detect documents that leak benchmark items, using the positional index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover.llm import corpus
from layover.llm.corpus import DOCUMENT_KEY
from layover.llm.positional_index import build_index, find_phrases, indexed_documents

WINDOW = 13
# A document is contaminated if at least 1/N of its words match the benchmark.
CONTAMINATION_DENOMINATOR = 20


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
    slop: int = 0,
) -> DataFrame:
    """Compute ``n_words``, ``n_hit``, ``items`` and the ``contaminated`` flag per indexed row.

    ``n_hit`` counts the words covered by any ``find_phrases`` match. ``items`` holds the distinct
    ids of the matching items as sorted strings; items with a null id count towards ``n_hit`` but
    are not listed. Documents without words are clean, as are all if the benchmark is empty.
    """
    matches = find_phrases(index, benchmark, window, slop).withColumn(
        "rank", corpus.rank()
    )
    # Deduplicate first: duplicate rows have identical matches that would skew one window partition.
    matches = matches.select(*DOCUMENT_KEY, "start", "end", "item_id").distinct()
    preceding_rows = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.col("end") - F.greatest("start", F.max("end").over(preceding_rows))
    hits = (
        matches.withColumn("fresh", F.greatest(n_new_hits, F.lit(0)))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    documents = indexed_documents(index).withColumn("rank", corpus.rank())
    return documents.join(hits, DOCUMENT_KEY, "left").select(
        "doc_id",
        "variant",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        ((n_hit > 0) & (threshold_denominator * n_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by ``measure_contamination``, preserving columns and duplicates."""
    contaminated = measure_contamination(
        build_index(docs), benchmark, **options
    ).filter("contaminated")
    clean = corpus.join_document_results(
        docs, contaminated.select(corpus.rank(), "variant"), "anti"
    )
    return clean.select("document.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matching item ids."""
    index = build_index(corpus.read_documents(spark, data_dir))
    return measure_contamination(index, corpus.read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
