"""Test content-defined chunking against a byte-by-byte reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from layover.llm.arrays import BYTE_HASHES, to_byte_buffer
from layover.llm.chunking import (
    find_chunk_ends,
    containment,
    containment_in_corpus,
    fingerprint,
    fingerprint_documents,
)
from tests.llm.support import make_df, edge_case_documents, prose
from tests.support.results import in_order, collect_sorted_rows


def reference_chunks(text, target_size):
    encoded = (text or "").encode()
    gear_hash = 0
    start = 0
    gear_table = BYTE_HASHES.tolist()
    for end, byte in enumerate(encoded, 1):
        gear_hash = (2 * gear_hash + gear_table[byte]) % 2**32
        size = end - start
        divisor = target_size * 4 if size < target_size else target_size // 4
        if (
            size >= target_size // 4
            and gear_hash < 2**32 // divisor
            or size == target_size * 4
            or end == len(encoded)
        ):
            yield encoded[start:end]
            start = end


@pytest.mark.parametrize("normal", [16, 64])
def test_fingerprints_encode_chunk_digests_and_lengths(spark, normal):
    def encode_chunk(chunk):
        return (
            (xxhash.xxh3_64_intdigest(chunk) << 16 | len(chunk)) + 2**63
        ) % 2**64 - 2**63

    docs = [*edge_case_documents(60_000), *((n, prose(n, n)) for n in range(60))]
    expected = [
        (doc_id, sorted(set(map(encode_chunk, reference_chunks(text, normal)))))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(
        fingerprint_documents(make_df(spark, docs), normal)
    ) == in_order(expected)
    assert collect_sorted_rows(fingerprint_documents(make_df(spark, []), normal)) == []


def test_chunk_sizes_stay_close_to_target():
    (ends,) = find_chunk_ends(*to_byte_buffer(pa.array([prose(1, 50_000)])), 64)
    sizes = np.diff(ends)
    assert 64 < sizes.mean() < 80 and np.mean((sizes >= 32) & (sizes <= 128)) > 0.9


def test_containment_measures_byte_overlap_regardless_of_offset(spark):
    text, other_text = prose(1, 2000), prose(2, 2000)
    expected_by_pair = {
        (text, text): 1,
        (text, f"x{text}"): 1,
        (text, f"{other_text} {text} {other_text}"): 1,
        (f"{other_text} {text}", text): 0.5,
        (text, text[: len(text) // 4]): 0.25,
        (text, other_text): 0,
        (text, None): 0,
        ("", text): 0,
        (None, ""): 1,
    }
    fingerprints_df = make_df(
        spark, expected_by_pair, "part string, whole string"
    ).withColumns(
        {"own": fingerprint(F.col("part")), "theirs": fingerprint(F.col("whole"))}
    )
    actual = collect_sorted_rows(
        fingerprints_df.select(
            "part", "whole", containment(F.col("own"), F.col("theirs"))
        )
    )
    assert len(actual) == len(expected_by_pair)
    for part, whole, score in actual:
        part_chunks, whole_chunks = (
            set(reference_chunks(doc, 64)) for doc in (part, whole)
        )
        assert score == (
            sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
            if part_chunks
            else not whole_chunks
        )
        assert score == pytest.approx(expected_by_pair[part, whole], abs=0.04)


@pytest.mark.parametrize("known", [[(1, prose(1, 500)), (2, prose(2, 500))] * 3, []])
def test_corpus_containment_uses_chunks_from_all_documents(spark, known):
    docs = [
        (3, " ".join(prose(seed, 500) for seed in (2, 3, 1))),
        *known,
        *edge_case_documents(),
    ]
    corpus_chunks = {chunk for _, text in known for chunk in reference_chunks(text, 64)}

    def reference_containment(text):
        doc_chunks = set(reference_chunks(text, 64))
        return sum(map(len, doc_chunks & corpus_chunks)) / max(
            sum(map(len, doc_chunks)), 1
        )

    fingerprint_dfs = (
        fingerprint_documents(make_df(spark, rows)) for rows in (docs, known)
    )
    expected = in_order((doc_id, reference_containment(text)) for doc_id, text in docs)
    assert collect_sorted_rows(containment_in_corpus(*fingerprint_dfs)) == expected
