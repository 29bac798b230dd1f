"""Tests for sequence packing against references that tokenize whole texts and pack one chunk at a time."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layover.llm.corpus import tokenizer_file
from layover.llm.packing import (
    assemble_sequences,
    packed_documents,
    packing_layout,
    assign_chunks_to_sequences,
    plan_patterns,
)
from layover.llm.tokens import Vocabulary, tokenize_into_chunks
from tests.llm.support import (
    make_df,
    edge_case_documents,
    prose,
    collect_dicts,
    read_table_rows,
)
from tests.support.results import in_order, collect_sorted_rows

PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def reference_pieces(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            yield doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(token_ids)


def sequence_lengths(layout_df, capacity):
    """Return the token count of each sequence, asserting that there are no gaps or overlaps."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        layout_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_patterns_matches_worst_fit_decreasing(histogram):
    bins = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not bins or min(bins) + length > 24:
            bins.append(0)
        bins[bins.index(min(bins))] += length
    patterns = plan_patterns(histogram, 24)
    planned_bins = [pattern for pattern, count in patterns for _ in range(count)]
    assert sorted(map(sum, planned_bins)) == sorted(bins)
    assert (
        Counter(length for pattern in planned_bins for length in pattern) == histogram
    )
    assert len(patterns) <= 2 * len(histogram)


def test_packed_documents_keep_all_tokens_with_high_utilization(spark, small_dir):
    layout_df = packed_documents(spark, small_dir)
    assert layout_df.dtypes == [
        (name, "bigint") for name in [*PIECE_COLUMNS, "sequence_id", "offset"]
    ]
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(layout_df, *PIECE_COLUMNS) == in_order(
        reference_pieces(docs)
    )
    assert np.mean(sequence_lengths(layout_df, 4096)) > 0.97 * 4096


def tokenizer_edge_case_texts():
    """Generate documents from fragments that a tokenizer may merge, split, drop or normalize."""
    rng = random.Random(5)
    fragments = [
        *"asT.,!'7 \n\x1c\x85\xa0\u2003\u0301\u030cJéİΣ語🙂<",
        "'ll",
        "<|endoftext|>",
    ]
    return [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(600)]


@pytest.mark.parametrize(
    "docs",
    [[*edge_case_documents(), *tokenizer_edge_case_texts()], []],
    ids=["odd", "empty"],
)
def test_edge_case_rows_keep_all_token_ids(spark, docs):
    layout_df = packing_layout(make_df(spark, docs))
    assert collect_sorted_rows(layout_df, *PIECE_COLUMNS) == in_order(
        reference_pieces(docs)
    )
    sequence_lengths(layout_df, 4096)


def test_packing_skewed_lengths_is_efficient_and_independent_of_partitioning(
    spark, setting
):
    length = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50 + 1)
    chunks_df = spark.range(4000).withColumns(
        {"length": length, "offset": F.lit("clash")}
    )
    layout_df = assign_chunks_to_sequences(chunks_df, 64)
    assert np.mean(sequence_lengths(layout_df, 64)) > 0.97 * 64
    expected = collect_sorted_rows(layout_df)
    setting("spark.sql.shuffle.partitions", "11")
    assert (
        collect_sorted_rows(assign_chunks_to_sequences(chunks_df.repartition(3), 64))
        == expected
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_chunks_to_sequences(
            spark.range(1).withColumn("length", F.lit(length).cast("long")), 8
        )


def test_sequences_round_trip_and_are_padded_unless_length_is_power_of_two(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = {n: f" {prose(n, n)}\n" for n in range(40)}
    layout_df = assign_chunks_to_sequences(
        tokenize_into_chunks(make_df(spark, docs.items()), Vocabulary(path, 2), 33), 33
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(layout_df, 33, 7))
    }
    assert {32, 33} < {row["n_tokens"] for row in sequences.values()}
    for row in sequences.values():
        padding = np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
        assert padding == (
            [] if row["n_tokens"].bit_count() == 1 else [7] * (33 - row["n_tokens"])
        )

    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for chunk in collect_dicts(layout_df.orderBy("start")):
        sequence = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")
        token_ids_by_doc[chunk["doc_id"]] += sequence[chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == docs
