"""Tests for near-duplicate clustering against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations
from statistics import median_low

import numpy as np
import pyarrow as pa
import pytest

from layover.llm.arrays import hash_columns
from layover.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
    near_duplicate_classes,
)
from layover.llm.stations import ShardingConfig
from layover.llm.weighted_sets import (
    generate_sampling_tables,
    smooth_document_frequencies,
    shingle,
    weighted_minhash,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_df,
    edge_case_documents,
    reference_words,
    prose,
    rank_of,
    read_table_rows,
)
from tests.support.results import in_order, collect_sorted_rows

RESULT_COLUMNS = ["doc_id", "class_id", "class_size"]


def reference_duplicate_classes(docs):
    def extract_shingles(text):
        words = reference_words(text)
        return [
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        ]

    def compute_tf_idf(shingles):
        freqs = [doc_freqs[ngram] for ngram in shingles]
        smoothed = Counter()
        median_freq = median_low(freqs or [1])
        for pos, ngram in enumerate(shingles):
            window_max = max(freqs[max(pos - 5, 0) : pos + 6])
            smoothed[ngram] = max(
                smoothed[ngram], doc_freqs[ngram], min(window_max, median_freq)
            )
        idf = {
            ngram: 1 + math.log((1 + len(shingles_by_text)) / (1 + n))
            for ngram, n in smoothed.items()
        }
        return Counter(
            {ngram: n * idf[ngram] for ngram, n in Counter(shingles).items()}
        )

    shingles_by_text = {text or "": extract_shingles(text) for _, text in docs}
    doc_freqs = Counter(
        ngram for shingles in shingles_by_text.values() for ngram in set(shingles)
    )
    weights = {
        text: compute_tf_idf(shingles) for text, shingles in shingles_by_text.items()
    }
    clusters = {text: {text} for text in shingles_by_text}
    for (text_a, weights_a), (text_b, weights_b) in combinations(weights.items(), 2):
        intersection = sum(
            min(weights_a[ngram], weights_b[ngram])
            for ngram in weights_a.keys() & weights_b.keys()
        )
        if (
            intersection
            and intersection / (weights_a.total() + weights_b.total() - intersection)
            >= 0.8
        ):
            merged = clusters[text_a] | clusters[text_b]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in docs:
        members = [
            other_id
            for other_id, other_text in docs
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(members, key=rank_of), len(members)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["xa", "xe"])
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 60, 1500])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    tables = generate_sampling_tables(256)
    errors = []
    for trial in range(30):
        hashes = hash_columns([np.arange(size) + trial * size])
        weights_a = rng.exponential(5, size) + 1
        weights_b = rng.exponential(5, size) + 1
        matches = weighted_minhash(hashes, weights_a, tables) == weighted_minhash(
            hashes, weights_b, tables
        )
        errors.append(
            matches.mean()
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_near_duplicate_classes_match_reference(spark, small_dir):
    expected = in_order(
        reference_duplicate_classes(
            read_table_rows(small_dir, "documents", "doc_id", "text")
        )
    )
    assert (
        collect_sorted_rows(near_duplicate_classes(spark, small_dir), *RESULT_COLUMNS)
        == expected
    )
    assert any(size > 1 for *_, size in expected)


def test_clusters_are_complete_with_hot_buckets_chains_and_small_tiles(spark):
    rng = random.Random(4)
    base = prose("base", 120)
    chain = [prose("chain", 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [apply_random_edits(base, rng.randrange(4), rng) for _ in range(200)]
    repetitive_texts = [
        " ".join([prose("refrain", 10)] * n_repeats) for n_repeats in (3, 10, 11)
    ]
    texts = [
        *chain,
        *variants,
        *repetitive_texts,
        "Two Words",
        "two  words",
        "two words more",
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate(texts),
        *edge_case_documents(),
        *[(-9, base), (None, chain[9])] * 60,
    ]
    clusters_df = find_duplicate_clusters(
        make_df(spark, docs), sizing=ShardingConfig(20_000, 3), tile_shingles=3000
    )
    expected = in_order(reference_duplicate_classes(docs))
    assert collect_sorted_rows(clusters_df, *RESULT_COLUMNS) == expected
    assert len({cluster_id for _, cluster_id, size in expected if size > 20}) == 2


def test_finds_near_duplicates_regardless_of_cluster_size(spark):
    # Synthetic copies with three words replaced and one deleted have an unweighted Jaccard similarity >= 0.81.
    rng = random.Random(7)
    docs = []
    cluster_by_doc = {}
    for original_id, n_copies in [(0, 2), (1000, 30), (2000, 400)]:
        docs.append((original_id, original := prose(original_id, 200)))
        cluster_by_doc[original_id] = original_id
        for doc_id in range(original_id + 1, original_id + 1 + n_copies):
            words = original.split()
            for pos in (positions := rng.sample(range(200), 3)):
                words[pos] = f"x{doc_id}"
            del words[rng.randrange(200)]
            docs.append((doc_id, " ".join(words)))
            # Edits at these positions change all of the first ten shingles, as a unique opening passage would.
            cluster_by_doc[doc_id] = (
                doc_id if sorted(positions) == [3, 4, 9] else original_id
            )
    sizes = Counter(cluster_by_doc.values())
    assert sorted(sizes.values()) == [1, 3, 31, 400]
    expected = [
        (doc_id, cluster_id, sizes[cluster_id])
        for doc_id, cluster_id in cluster_by_doc.items()
    ]
    clusters_df = find_duplicate_clusters(
        make_df(spark, docs), sizing=ShardingConfig(80_000, 3)
    )
    assert collect_sorted_rows(clusters_df, *RESULT_COLUMNS) == in_order(expected)


def test_smooths_frequencies_of_edits_but_not_unique_passages_or_boilerplate():
    cases = [
        ([9] * 20 + [1] * 10 + [9] * 20, [9] * 50),
        ([2] * 8 + [9] * 20, [2] * 3 + [9] * 25),
        ([9] * 20 + [1] * 14 + [9] * 20, [9] * 25 + [1] * 4 + [9] * 25),
        ([], []),
        ([3] * 20 + [1] * 5 + [500] * 10, [3] * 25 + [500] * 10),
        ([1] * 10 + [500] * 10, [1] * 10 + [500] * 10),
    ]
    raw_freqs, expected_freqs = zip(*cases)
    texts = [
        prose(n, len(freqs) + 4) if freqs else "" for n, freqs in enumerate(raw_freqs)
    ]
    shingles = shingle(pa.array(texts), 5)
    doc_freqs = dict(zip(shingles.in_order, sum(raw_freqs, [])))
    smoothed = smooth_document_frequencies(
        shingles, np.array([doc_freqs[hash_] for hash_ in shingles.hashes]), 5
    )
    assert dict(zip(shingles.hashes, smoothed)) == dict(
        zip(shingles.in_order, sum(expected_freqs, []))
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = prose(1, 200)
    boilerplate = prose("boilerplate", 100)
    boilerplate_docs = [(10 + n, f"{boilerplate} {prose(n, 8)}") for n in range(30)]
    near_duplicate = apply_random_edits(text, 1, random.Random(1))
    docs = [
        (3, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (None, text),
        (5, None),
        (6, ""),
        *boilerplate_docs,
    ]
    actual = collect_sorted_rows(drop_near_duplicates(make_df(spark, docs)))
    assert actual == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, near_duplicate), (5, None), *boilerplate_docs]
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(find_duplicate_clusters(make_df(spark, []))) == []
