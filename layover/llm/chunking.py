"""Document fingerprints by content-defined chunking (Xia et al., FastCDC, 2016).

A text is cut where a gear hash of the bytes just before has enough leading zeros. Cuts thus move
with the content: an insertion changes the chunks around it and no others. The rule is strict until
a chunk has its normal size and lax after that, which keeps sizes close to normal.

A fingerprint is the sorted set of a text's chunks, each a long with 48 bits of its digest above 16
bits of its length. Fingerprints are compared with built-in functions only.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.arrays import BYTE_HASHES, to_byte_buffer, sizes_to_offsets
from layover.llm.words import text_portions
from layover.storage.scratch import store

TARGET_CHUNK_BYTES = 64
LENGTH_BITS = 16
# How many bits stricter the rule is before the normal size, and laxer after it.
NORMALISATION = 2
# A 32-bit gear hash has shifted a byte out after this many more.
GEAR_WINDOW = 32
BLOCK_BYTES = 256 << 10


def fingerprint(text: Column, normal_bytes: int = TARGET_CHUNK_BYTES) -> Column:
    """The set of chunks of a whole text; empty for a null or empty one.

    Chunks have from a quarter of ``normal_bytes`` to four times as many; the last may have fewer.
    """
    if normal_bytes.bit_count() != 1 or not 16 <= normal_bytes <= 8192:
        raise ValueError("normal_bytes must be a power of two from 16 to 8192")

    @F.arrow_udf("array<long>")
    def chunks(texts: pa.Array) -> pa.Array:
        parts = text_portions(texts, BLOCK_BYTES)
        return pa.concat_arrays(
            [_hash_chunks(texts[part], normal_bytes) for part in parts]
        )

    return F.sort_array(F.array_distinct(chunks(text)))


def covered_bytes(chunks: Column) -> Column:
    """The bytes in the distinct chunks of a fingerprint."""
    return F.aggregate(
        chunks, F.lit(0).cast("long"), lambda total, chunk: total + _chunk_length(chunk)
    )


def containment(part: Column, whole: Column) -> Column:
    """The share of one fingerprint's bytes whose chunks the other also has, from 0 to 1.

    An empty fingerprint is wholly contained in another empty one, and not at all in any other.
    """
    share = F.try_divide(
        covered_bytes(F.array_intersect(part, whole)), covered_bytes(part)
    )
    return F.coalesce(share, (F.size(whole) == 0).cast("double"))


def fingerprint_documents(
    docs: DataFrame, normal_bytes: int = TARGET_CHUNK_BYTES
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, repeated or without an id, with no shuffle."""
    return docs.select(
        "doc_id", fingerprint(F.col("text"), normal_bytes).alias("fingerprint")
    )


def containment_in_corpus(prints: DataFrame, known_prints: DataFrame) -> DataFrame:
    """For each row of ``fingerprint_documents``, its ``containment`` in all known ones together.

    This tells how much of a new document a corpus already has, wherever the parts lie. Known chunks
    are made distinct first, so a common one multiplies no rows. An empty fingerprint gives 0.
    """
    chunk = F.explode("fingerprint").alias("chunk")
    numbered = prints.select(
        "doc_id", "fingerprint", F.monotonically_increasing_id().alias("row")
    )
    numbered = store(numbered, "fingerprints")
    found = (
        numbered.select("row", chunk)
        .join(store(known_prints.select(chunk).distinct(), "chunks"), "chunk", "semi")
        .groupBy("row")
        .agg(F.sum(_chunk_length(F.col("chunk"))).alias("found"))
    )
    share = F.coalesce(
        F.try_divide("found", covered_bytes(F.col("fingerprint"))), F.lit(0.0)
    )
    return numbered.join(found, "row", "left").select(
        "doc_id", share.alias("containment")
    )


def find_chunk_ends(
    data: np.ndarray, offsets: np.ndarray, normal_bytes: int
) -> list[list[int]]:
    """For each of some texts laid end to end, where its chunks end."""
    # Zeros in front of each text keep the hashes at its start free of the text before.
    hashes = np.insert(BYTE_HASHES.take(data), np.repeat(offsets[:-1], GEAR_WINDOW), 0)
    for doubling in range(GEAR_WINDOW.bit_length() - 1):
        span = 1 << doubling
        hashes[span:] += hashes[:-span] << np.uint32(span)
    chance = (1 << GEAR_WINDOW) // normal_bytes
    strict = (hashes < chance >> NORMALISATION).tobytes()
    lax = (hashes < chance << NORMALISATION).tobytes()
    least, most = normal_bytes // 4, normal_bytes * 4

    def ends(at, stop, padding):
        while at < stop:
            found = strict.find(1, at + least - 1, at + normal_bytes - 1)
            if found < 0:
                found = lax.find(1, at + normal_bytes - 1, at + most)
            at = min(at + most if found < 0 else found + 1, stop)
            yield at - padding

    paddings = range(GEAR_WINDOW, GEAR_WINDOW * len(offsets), GEAR_WINDOW)
    texts = zip(pairwise(offsets.tolist()), paddings)
    return [list(ends(start + pad, stop + pad, pad)) for (start, stop), pad in texts]


def _chunk_length(chunk: Column) -> Column:
    return chunk.bitwiseAND((1 << LENGTH_BITS) - 1)


def _hash_chunks(texts: pa.Array, normal_bytes: int) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    by_text = find_chunk_ends(data, offsets, normal_bytes)
    cuts = [0, *(end for ends in by_text for end in ends)]
    raw = data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in pairwise(cuts)
    ]
    chunks = np.array(digests, np.uint64).view(np.int64) << LENGTH_BITS | np.diff(cuts)
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(ends) for ends in by_text]), chunks
    )
