"""Vectorized word splitting over size-bounded blocks of text."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    parent_indices,
    iter_batch_slices,
)
from layover.storage.scratch import store

BLOCK_BYTES = 4 << 20
# Per-row overhead, so that a block of empty texts is also bounded.
ROW_BYTES = 64
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Leave room for per-row overhead, so that a batch fits in one block without a small remainder.
BATCH_BYTES = BLOCK_BYTES * 3 // 4

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    distinct: pa.Array
    ids: np.ndarray  # each word's index in ``distinct``
    bounds: np.ndarray  # each text's start offset in ``ids``, plus the final end offset
    starts: np.ndarray  # each word's byte offset in the concatenated texts

    def texts(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return parent_indices(np.diff(self.bounds))

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.ids, minlength=len(self.distinct))

    def spellings(self) -> np.ndarray:
        """Return the distinct words as ``bytes`` objects."""
        return self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.ids
        ]


def split_words(texts, separators: bytes = WHITESPACE, lower: bool = True) -> Words:
    """Split texts on separator bytes, lowercasing ASCII letters if ``lower`` is set."""
    data, offsets = to_byte_buffer(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_bytes = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    encoded = (
        from_byte_buffer(word_bytes, sizes_to_offsets(sizes))
        .view(pa.string())
        .dictionary_encode()
    )
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts.searchsorted(offsets),
        starts,
    )


def text_portions(texts, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``block_bytes`` each, without splitting any text."""
    return iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, block_bytes
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_bytes`` in the ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in text_portions(batch["text"], block_bytes)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about one block. Larger texts are not split.

    By default Spark batches up to 64 MB, and a task holds several off-heap copies of a batch
    before splitting it. The setting is not restored, since lazy DataFrames read it at execution.
    """
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the materialized ``count`` of each ``word`` in ``text`` per non-null string ``label``.

    Counts are pre-aggregated within each block, so a frequent word is shuffled once per task.
    """

    def count_partition(batches):
        for block in iter_text_blocks(batches):
            for label in block["label"].unique():
                words = split_words(
                    block["text"].filter(pc.equal(block["label"], label))
                )
                columns = [
                    pa.repeat(label, len(words.distinct)),
                    words.distinct,
                    words.counts(),
                ]
                yield pa.record_batch(columns, names=["label", "word", "count"])

    schema = "label string, word string, count long"
    counts = texts.select("label", "text").mapInArrow(count_partition, schema)
    return store(
        counts.groupBy("label", "word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
