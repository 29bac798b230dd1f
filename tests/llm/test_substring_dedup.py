"""Tests for substring deduplication against a reference that indexes every fixed-length substring."""

import os.path
import random
import re
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layover.llm.statements import REPEATED_SUBSTRINGS
from layover.llm.stations import ShardingConfig
from layover.llm.substring_dedup import remove_repeated_substrings, repeated_substrings
from layover.llm.suffix_runs import loser_tree_merge
from tests.llm.support import (
    make_df,
    edge_case_documents,
    prose,
    rank_of,
    collect_dicts,
    run_duckdb_query,
)
from tests.support.results import in_order, get_physical_plan, collect_sorted_rows

SORTED_RUN_STRATEGY = st.lists(
    st.text("ab\x00", min_size=5, max_size=5).map(str.encode), min_size=1
).map(sorted)


def compute_lcp_array(strings):
    return [0, *(len(os.path.commonprefix(pair)) for pair in zip(strings, strings[1:]))]


def merge_sorted_runs(runs):
    strings = sum(runs, [])
    bounds = [0, *accumulate(map(len, runs))]
    run_lcps = [lcp for run in runs for lcp in compute_lcp_array(list(map(bytes, run)))]
    order, merged_lcps = loser_tree_merge(strings, run_lcps, bounds)
    assert sorted(order) == list(range(len(strings)))
    return [strings[pos] for pos in order], merged_lcps


def compute_expected_dedup(docs, min_bytes):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, raw in sorted(encoded_docs, key=lambda row: rank_of(row[0])):
        for pos in range(len(raw) - min_bytes + 1):
            first_doc_ids.setdefault(raw[pos : pos + min_bytes], doc_id)
    for doc_id, raw in encoded_docs:
        duplicate_mask = bytearray(len(raw))
        for pos in range(len(raw) - min_bytes + 1):
            if first_doc_ids[raw[pos : pos + min_bytes]] != doc_id:
                duplicate_mask[pos : pos + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(raw), spans, bytes(
            byte for byte, flag in zip(raw, duplicate_mask) if not flag
        )


def run_substring_dedup(spark, docs, *options):
    return in_order(
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["spans"]],
            row["kept"],
        )
        for row in collect_dicts(
            remove_repeated_substrings(make_df(spark, docs), *options)
        )
    )


@settings(deadline=None)
@given(st.lists(SORTED_RUN_STRATEGY, min_size=1, max_size=9))
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    expected = sorted(sum(runs, []))
    assert merge_sorted_runs(runs) == (expected, compute_lcp_array(expected))


def test_loser_tree_merge_does_not_reread_known_prefixes():
    read_offsets = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, index):
            read_offsets.append(index.start if isinstance(index, slice) else index)
            return bytes(self)[index]

    runs = [
        [ReadTrackingBytes(b"p" * 40 + b"%04d" % n) for n in range(run, 800, 8)]
        for run in range(8)
    ]
    assert merge_sorted_runs(runs)[0] == sorted(sum(runs, []))
    # Only the seven comparisons that initialize the tree read the start of a string.
    assert sum(offset == 1 for offset in read_offsets) == 2 * 7


@pytest.mark.parametrize(
    ("size", "sizing", "hot_count"),
    [
        (50, ShardingConfig(), 4096),
        (50, ShardingConfig(12_000, 3), 5),
        (13, ShardingConfig(20_000, 4), 30),
    ],
)
def test_removes_only_substrings_seen_in_earlier_documents(
    spark, size, sizing, hot_count
):
    rng = random.Random(size)
    source = prose(size, 120, "bdñ\x00", "aé")

    def make_fragment():
        start = rng.randrange(len(source))
        length = rng.choice([size - 9, size, size + 1, 150])
        periodic = rng.choice(["a", "ab", "\x00"]) * rng.randrange(2 * size)
        return rng.choice(
            [source[start : start + length], periodic, prose(rng.random(), 4)]
        )

    docs = [
        (rng.randrange(400), "".join(make_fragment() for _ in range(n % 9)))
        for n in range(200)
    ]
    docs += [
        (500 + n, text) for n, (_, text) in enumerate(docs[:20])
    ] + edge_case_documents()
    docs += [docs[8], (-9, source[:200]), (None, docs[17][1])] * 40
    assert run_substring_dedup(spark, docs, size, sizing, hot_count) == in_order(
        compute_expected_dedup(docs, size)
    )


def test_duplicate_span_boundaries(spark):
    text_a = prose(1, 30)[:50]
    text_b = prose(2, 30)[:50]
    docs = [
        (1, text_a),
        (2, text_b),
        (3, text_a[:49]),
        (4, text_a + text_b),
        (5, f"{text_a}#{text_b}"),
    ]
    docs += [(6, text_b[:25]), (7, text_b[25:]), (8, "#" * 200), (9, text_a[:49])]
    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans, _ in run_substring_dedup(spark, docs)
        if spans
    }
    assert spans_by_doc == {4: [(0, 100)], 5: [(0, 50), (51, 101)]}


def test_repeated_substrings_matches_duckdb_and_shuffles_text_once(
    spark, small_dir, capsys
):
    result_df = repeated_substrings(spark, small_dir)
    assert (result_df.columns, collect_sorted_rows(result_df)) == run_duckdb_query(
        REPEATED_SUBSTRINGS, small_dir
    )
    assert get_physical_plan(result_df, capsys).count(") ReusedExchange") >= 2


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []
