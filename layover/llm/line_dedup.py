"""Line-level deduplication: remove runs of lines that occur earlier in the corpus.

A run qualifies if it has at least ``min_lines`` lines or ``min_bytes`` bytes, so an isolated common
line is kept but a copied paragraph is removed. With ``min_lines=1``, every later occurrence of a
line is removed, including short headers and footers. Lines are trimmed and compared by a 64-bit
hash. Blank lines don't interrupt a run.

Winnowing (Schleimer, Wilkerson and Aiken 2003) uses the minimum line hash of each minimal
qualifying run as a fingerprint, so identical runs are guaranteed to share one. Positions are joined
on fingerprint and then extended in both directions. Identical extensions are grouped rather than
compared pairwise, so a run found in a third of the corpus costs no more than any other.

Both sides of every join grow with the corpus, so sort-merge joins are used at every scale, and
adaptive query execution splits the partitions skewed by frequent lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm import corpus
from layover.llm.corpus import DOCUMENT_KEY
from layover.storage.scratch import store

MIN_LINES = 3
MIN_BYTES = 200


def find_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return the sorted, zero-based line ``numbers`` of repeated runs, for documents with any.

    Occurrences are ordered by document id, then by position in the document. Null ids sort last,
    and different texts with the same id are ordered by hash. Duplicate rows count as the same
    document, not as later occurrences.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")

    def meets_threshold(run: Column) -> Column:
        n_bytes = F.aggregate(run["size"], F.lit(0), lambda acc, x: acc + x)
        return (F.size(run) >= min_lines) | (n_bytes >= min_bytes)

    # Extensions must overlap to cover the blank lines between them, so allow at least two lines.
    max_lines = max(min_lines, 2)
    positions = store(_winnow(docs, max_lines, meets_threshold), "line-fingerprints")
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = positions.hint("merge").join(
        store(shared, "shared-lines"), "fingerprint", "semi"
    )
    runs = store(_extend_runs(matched, max_lines, meets_threshold), "line-runs")

    location = F.struct(*DOCUMENT_KEY, "first")
    earliest = runs.groupBy("run").agg(
        F.min(location).alias("earliest"), F.count("*").alias("count")
    )
    earliest = store(earliest.filter("count > 1").drop("count"), "earliest-runs")
    line_numbers = F.flatten(F.collect_set(F.sequence("first", "last")))
    return (
        runs.hint("merge")
        .join(earliest, "run")
        .filter(location > F.col("earliest"))
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.array_distinct(line_numbers)).alias("numbers"))
    )


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_bytes: int = MIN_BYTES,
    count_as: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Return ``docs`` with the lines found by ``find_repeated_lines`` removed from ``text``.

    Texts with nothing to remove, including null and empty ones, are unchanged. If ``drop_emptied``
    is set, rows whose text becomes blank are dropped. ``count_as`` names an optional extra column
    for the number of lines removed.
    """
    repeated = find_repeated_lines(docs, min_lines, min_bytes)
    joined = corpus.join_document_results(docs.hint("merge"), repeated, "left")
    text = F.col("document.text")
    lines = F.col("lines")
    repeated_numbers = F.col("numbers")
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), repeated_numbers
    )
    deduped_text = F.array_join(
        F.transform(retained_numbers, lambda number: lines[number]), "\n"
    )
    rewritten = joined.withColumn(
        "lines", F.when(repeated_numbers.isNotNull(), F.split(text, "\n"))
    ).select(
        F.col("document")
        .withField("text", F.coalesce(deduped_text, text))
        .alias("document"),
        F.coalesce(F.array_size(repeated_numbers), F.lit(0))
        .cast("long")
        .alias("deleted"),
    )
    if drop_emptied:
        rewritten = rewritten.filter((F.col("deleted") == 0) | text.rlike(r"\S"))
    return rewritten.select(
        "document.*", *([F.col("deleted").alias(count_as)] if count_as else [])
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without previously seen lines of any length, and the number removed."""
    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    return delete_repeated_lines(docs, min_lines=1, count_as="n_removed_lines")


def _winnow(docs: DataFrame, max_lines: int, meets_threshold) -> DataFrame:
    """Return each ``fingerprint``, its context lines (``around``) and its index there (``at``)."""

    def to_line_struct(line, line_number):
        line = F.btrim(line, F.lit(" \t\r"))
        size = F.octet_length(line)
        return F.struct(
            F.xxhash64(line).alias("hash"),
            size.alias("size"),
            line_number.alias("number"),
        )

    def find_min_hash_index(_, start):
        runs = [F.slice(lines, start + 1, length) for length in range(1, max_lines + 1)]
        min_positions = [
            F.array_position(run["hash"], F.array_min(run["hash"])) for run in runs
        ]
        position = F.coalesce(
            *(
                F.when(meets_threshold(run), pos)
                for run, pos in zip(runs, min_positions)
            )
        )
        return (start + position - 1).cast("int")

    def add_context(index):
        offset = F.least(index, F.lit(max_lines - 1))
        context = F.slice(lines, index - offset + 1, offset + max_lines).alias("around")
        return F.struct(
            lines[index]["hash"].alias("fingerprint"), offset.alias("at"), context
        )

    lines = F.col("lines")
    non_blank = F.filter(
        F.transform(F.split("text", "\n"), to_line_struct),
        lambda line: line["size"] > 0,
    )
    fingerprint_indices = F.array_distinct(
        F.array_compact(F.transform(lines, find_min_hash_index))
    )
    return docs.select(
        corpus.rank(), corpus.variant_hash(), non_blank.alias("lines")
    ).select(*DOCUMENT_KEY, F.inline(F.transform(fingerprint_indices, add_context)))


def _extend_runs(positions: DataFrame, max_lines: int, meets_threshold) -> DataFrame:
    """Extend fingerprints to runs of up to ``max_lines`` lines; longer runs are chains of these."""
    offset, run = F.col("at"), F.col("lines")
    extensions = [
        F.when(
            offset >= before, F.slice("around", offset - before + 1, before + 1 + after)
        )
        for before in range(max_lines)
        for after in range(max_lines - before)
    ]
    qualifying_runs = F.array_distinct(F.filter(F.array(*extensions), meets_threshold))
    return positions.select(
        *DOCUMENT_KEY, F.explode(qualifying_runs).alias("lines")
    ).select(
        *DOCUMENT_KEY,
        F.xxhash64(run["hash"]).alias("run"),
        F.array_min(run["number"]).alias("first"),
        F.array_max(run["number"]).alias("last"),
    )
