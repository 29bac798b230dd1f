"""Tests for shared operator helpers: word splitting, array packing, sharding and key ranges."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layover.llm.arrays import pack, iter_batch_slices, unpack
from layover.llm.key_ranges import sample_range_bounds, find_range_index, sort_key
from layover.llm.stations import Network, ShardingConfig, shard_documents
from layover.llm.words import NON_ALPHANUMERIC, WHITESPACE, split_words
from tests.llm.support import make_df
from tests.support.results import collect_sorted_rows

WORD_PATTERNS = {
    WHITESPACE: rb"[^\x20\x09-\x0D]+",
    NON_ALPHANUMERIC: rb"[0-9a-z\x80-\xff]+",
}


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9 \n\x0b\x1c_é ")),
    st.sampled_from(list(WORD_PATTERNS)),
)
def test_split_words_matches_regex(texts, separators):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
    actual = [
        list(doc_words)
        for doc_words in np.split(words.spellings()[words.ids], words.bounds)[1:-1]
    ]
    normalized = [(text or "").encode().lower() for text in texts]
    assert actual == [
        re.findall(WORD_PATTERNS[separators], text) for text in normalized
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values), np.array(values[::-1])), 2).tolist() == [
        values,
        values[::-1],
    ]


@given(st.lists(st.integers(0, 30)))
def test_batches_keep_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    batches = [sizes[batch_slice] for batch_slice in iter_batch_slices(sizes, 10)]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < 10 for batch in batches)


@pytest.mark.parametrize(
    ("stations", "fan_out", "hops"), [(1, 2, 1), (7, 8, 1), (50, 4, 3)]
)
def test_routing_reaches_every_shard_with_bounded_fan_out(stations, fan_out, hops):
    network = Network.of_at_least(stations, fan_out)
    assert network.hops == hops and network.stations >= stations
    targets = np.arange(network.stations)
    for start in targets:
        current = start
        for hop in range(hops):
            current, previous = (
                network.next_stop(current, targets, hop),
                current + 0 * targets,
            )
            assert (
                max(
                    Counter(
                        source for source, _ in set(zip(previous, current))
                    ).values()
                )
                <= fan_out
            )
        assert (current == targets).all()


def test_duplicate_texts_are_sharded_evenly_and_flagged(spark):
    sharded = shard_documents(
        make_df(spark, [(doc_id, "same") for doc_id in range(900)]),
        ShardingConfig(7000),
    )
    rows = collect_sorted_rows(sharded.rows, "doc_id", "is_copy", "station")
    assert [is_copy for _, is_copy, _ in rows] == [False] + [True] * 899
    assert max(Counter(shard for *_, shard in rows).values()) < 140
    assert sharded.distinct_texts == 1


def test_duplicate_rows_exceeding_shard_capacity_are_split_across_shards(spark):
    docs = [(1, "same"), (3, "other"), *[(2, "same")] * 601, *[(None, None)] * 600]
    sharded = shard_documents(make_df(spark, docs), ShardingConfig(7000))
    rows = collect_sorted_rows(sharded.rows, "station", "doc_id", "text", "is_copy")
    assert Counter(row[1:] for row in rows) == {
        (1, "same", False): 1,
        (3, "other", False): 1,
        (2, "same", True): 601,
        (None, "", False): 600,
    }
    assert max(Counter(shard for shard, *_ in rows).values()) < 250


def test_key_ranges_are_ordered_and_balanced_with_skewed_ids(spark):
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id") - 1500).alias("number")
    keys_df = spark.range(3000).select(
        skewed_id, sort_key(skewed_id, F.col("id")).alias("key")
    )
    keys_df = keys_df.withColumn("size", F.lit(10))
    bounds = sample_range_bounds(keys_df, 6)
    assert bounds == sample_range_bounds(keys_df.repartition(5), 6)
    rows = collect_sorted_rows(
        keys_df.select("key", find_range_index(F.col("key"), bounds), "number")
    )
    numbers = [number for *_, number in rows]
    assert numbers == [None] * 1000 + sorted(numbers[1000:])
    assert [range_index for _, range_index, _ in rows] == [
        sum(bound < key for bound in bounds) for key, *_ in rows
    ]
    assert max(Counter(range_index for _, range_index, _ in rows).values()) < 750
