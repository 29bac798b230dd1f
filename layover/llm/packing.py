"""Pack documents into training sequences, shortest pack first (Krell et al. 2021).

The plan is built from the length histogram alone, so its size depends on the sequence capacity
rather than the corpus size. It is a list of patterns, each with the number of sequences that use
it. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover.llm import corpus
from layover.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, tokenize_into_chunks
from layover.storage.scratch import store

SEQUENCE_LENGTH = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

Pattern = tuple[int, ...]

_SLOT_COLUMNS = [
    "length",
    "zone",
    "first_rank",
    "end_rank",
    "first_sequence",
    "times",
    "offset",
]


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return length patterns that cover the histogram, each with its sequence count.

    Lengths are placed longest first, always into the emptiest packs. Chunks that fit in no existing
    pack open only as many new packs as needed. Each length adds at most two patterns.
    """
    packs = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0][0] + length <= capacity:
            used, pattern, count = heappop(packs)
            n_assigned = min(count, remaining)
            heappush(packs, (used + length, (*pattern, length), n_assigned))
            if n_assigned < count:
                heappush(packs, (used, pattern, count - n_assigned))
            remaining -= n_assigned
        per_pack = capacity // length
        for n_chunks, count in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if n_chunks and count:
                heappush(packs, (n_chunks * length, (length,) * n_chunks, count))
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset``, based on its ``length``.

    Sequences have no gaps. Other columns pass through, duplicate rows each get their own slot, and
    the result doesn't depend on input partitioning. Raises ``ValueError`` if a length is null,
    below 1 or above ``capacity``.
    """
    spark = chunks.sparkSession
    # Salt with the leading bits of the sort key so a frequent length is ranked across many tasks.
    salt = F.shiftright("order", 64 - corpus.shuffle_partitions(spark).bit_length())
    salted = (
        store(chunks, "pieces")
        .select(F.struct("*").alias("piece"), "length", F.xxhash64("*").alias("order"))
        .withColumn("salt", salt)
    )
    counts = store(salted.groupBy("length", "salt").count(), "length-counts")
    histogram = dict(
        counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = counts.select(
        "length", "salt", (running_count - F.col("count")).alias("before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order", "piece")
    )
    rank = F.col("before") + local_rank - 1
    ranked = salted.join(rank_offsets, ["length", "salt"]).withColumn("rank", rank)

    # Bin ranks into zones so the slot lookup becomes an equi-join with few candidates.
    patterns = plan_patterns(histogram, capacity)
    zone_size = sum(histogram.values()) // (len(patterns) + 1) + 1
    slots = np.array(list(_iter_slots(patterns, zone_size)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = spark.createDataFrame(pa.table(list(slots.T), names=_SLOT_COLUMNS))
    chunk = F.col("piece").withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div times")
    )
    chunk = chunk.withField(
        "offset", F.expr("offset + (rank - first_rank) % times * length")
    )
    return (
        ranked.withColumn("zone", F.expr(f"rank div {zone_size}"))
        .join(F.broadcast(slots), ["length", "zone"])
        .filter("first_rank <= rank AND rank < end_rank")
        .select(chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids``, ``n_tokens`` before padding, and chunk ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    chunks = F.col("pieces")
    n_tokens = F.col("n_tokens")
    n_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, n_bytes.cast("int"), F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            chunks["offset"].alias("offsets"),
            padded.alias("ids"),
        )
    )


def packing_layout(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum instead of its token ids.

    Null text is treated as empty, every row is packed regardless of its id, and empty input
    produces no chunks.
    """
    if vocabulary is None:
        vocabulary = Vocabulary(
            corpus.tokenizer_file(VOCABULARY_FILE), EOS_TOKEN_ID, splits_words=True
        )
    chunks = tokenize_into_chunks(docs, vocabulary, capacity).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(chunks, capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4096-token training sequences."""
    return packing_layout(corpus.read_documents(spark, data_dir))


def _iter_slots(
    patterns: list[tuple[Pattern, int]], zone_size: int
) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in groupby(pattern):
            n_chunks = len(list(repeats))
            first_rank = next_rank[length]
            end_rank = next_rank[length] + n_chunks * count
            for zone in range(first_rank // zone_size, (end_rank - 1) // zone_size + 1):
                yield length, zone, first_rank, end_rank, sequence_id, n_chunks, offset
            next_rank[length] = end_rank
            offset += n_chunks * length
        sequence_id += count
