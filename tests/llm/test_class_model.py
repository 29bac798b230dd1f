"""Test the class bigram model against word-by-word reference counts and scores."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from layover.llm import exchange_clustering
from layover.llm.class_model import class_model_scores, fit_class_model, score_texts
from layover.llm.exchange_clustering import log_likelihood, move_gains
from layover.llm.statements import UNIGRAM_SCORES
from tests.llm.support import (
    make_df,
    edge_case_documents,
    reference_words,
    collect_dicts,
    run_duckdb_query,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

WORD_CLASSES = [[f"{role}{i}" for i in range(6)] for role in ("the", "cat", "sees")]


def random_sentence(rng):
    return " ".join(
        rng.choice(class_words) for _ in range(8) for class_words in WORD_CLASSES
    )


def test_exchange_clustering_learns_word_classes_and_order(spark):
    rng = random.Random(1)
    model = fit_class_model(
        make_df(spark, [(n, random_sentence(rng)) for n in range(200)]), n_classes=8
    )
    classes = [
        set(model.classes_of(pa.array(class_words))) for class_words in WORD_CLASSES
    ]
    assert sum(map(len, classes)) == len(set().union(*classes))

    words = random_sentence(rng).split()
    unseen_df = make_df(spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))])
    (_, base_score, ordered_score), (_, reversed_base_score, reversed_score) = (
        collect_sorted_rows(
            score_texts(unseen_df, model), "doc_id", "base_score", "score"
        )
    )
    assert (
        reversed_score < base_score < ordered_score
        and reversed_base_score == pytest.approx(base_score)
    )


def test_recurring_words_are_clustered_by_context_not_suffix(spark):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(6000)] for prefix in "nv")
    texts = [f"the {noun} is" for noun in nouns] + [f"we {verb} it" for verb in verbs]
    model = fit_class_model(make_df(spark, list(enumerate(texts * 2))))
    assert not set(model.classes_of(pa.array(nouns))) & set(
        model.classes_of(pa.array(verbs))
    )


def test_sharded_bigram_counts_are_exact_with_broadcast_or_join(spark, monkeypatch):
    monkeypatch.setattr(exchange_clustering, "SHARD_TOKENS", 40)
    docs = edge_case_documents(3000)
    join_model, broadcast_model = (
        fit_class_model(make_df(spark, docs), 5, iterations=2, lookup_words=n)
        for n in (0, 10**6)
    )
    assert collect_sorted_rows(join_model.vocabulary) == collect_sorted_rows(
        broadcast_model.vocabulary
    )
    class_by_word = dict(collect_sorted_rows(join_model.vocabulary, "word", "class"))
    sequences = [
        [0, *(class_by_word[word.decode()] for word in reference_words(text)), 0]
        for _, text in docs
    ]
    expected = Counter(
        bigram for sequence in sequences for bigram in pairwise(sequence)
    )
    assert Counter(dict(np.ndenumerate(join_model.pairs))) == expected


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(2)
    word_ids = rng.integers(12, size=500)
    classes = rng.integers(4, size=12)

    def count_bigrams(assigned_class, n_classes=4):
        token_classes = np.where(word_ids == 0, assigned_class, classes[word_ids])
        return np.bincount(
            np.roll(token_classes, 1) * n_classes + token_classes, None, n_classes**2
        ).reshape(n_classes, -1)

    isolated_counts = count_bigrams(4, n_classes=5).astype(float)
    log_likelihoods = np.array(
        [log_likelihood(count_bigrams(class_id)) for class_id in range(4)]
    )
    context_counts = (
        isolated_counts[4:, :4],
        isolated_counts.T[4:, :4],
        isolated_counts[4:, 4],
    )
    for class_id in range(4):
        (gains,) = move_gains(
            count_bigrams(class_id), np.array([class_id]), *context_counts
        )
        assert gains == pytest.approx(log_likelihoods - log_likelihoods[class_id])


def test_edge_case_scores_match_reference_with_broadcast_or_join(spark):
    training_docs = edge_case_documents(3000)
    docs = [*edge_case_documents(), (7, "Unseen words, wholly")]
    model = fit_class_model(make_df(spark, training_docs), n_classes=5, iterations=2)
    vocabulary = sorted({word for _, text in docs for word in reference_words(text)})
    class_by_word = dict(
        zip(vocabulary, model.classes_of(pa.array(vocabulary, pa.string())))
    ) | {None: 0}
    sequences = [[None, *reference_words(text), None] for _, text in training_docs]
    word_counts = Counter(word for sequence in sequences for word in sequence[1:])
    bigram_counts = Counter(
        (class_by_word[a], class_by_word[b])
        for sequence in sequences
        for a, b in pairwise(sequence)
    )
    class_counts = Counter(map(class_by_word.get, word_counts.elements()))
    class_vocab_sizes = Counter(class_by_word[word] for word in word_counts if word)

    def compute_expected_scores(doc_id, text):
        tokens = [*reference_words(text), None]
        total = word_counts.total()
        base_score = 0.0
        score = 0.0
        for prev_word, word in pairwise([None, *tokens]):
            prev_class = class_by_word[prev_word]
            word_class = class_by_word[word]
            base_score += math.log10(
                (word_counts[word] + 0.1) / (total + 0.1 * (len(word_counts) + 1))
            )
            score += math.log10(
                (bigram_counts[prev_class, word_class] + 0.1)
                / (class_counts[prev_class] + 0.6)
            )
            score += math.log10(
                (word_counts[word] + 0.1)
                / (class_counts[word_class] + 0.1 * (class_vocab_sizes[word_class] + 1))
            )
        n_in_vocab = sum(word in word_counts for word in tokens)
        return (
            doc_id,
            len(tokens),
            n_in_vocab,
            total,
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    expected = [compute_expected_scores(*row) for row in docs]
    for lookup_words in (0, 100, 10**6):
        scores_df = score_texts(make_df(spark, docs), model, lookup_words=lookup_words)
        assert_same_rows(collect_sorted_rows(scores_df), expected)


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_class_model(make_df(spark, []), n_classes=9, iterations=1)
    assert collect_sorted_rows(score_texts(make_df(spark, []), model)) == []
    scores_df = score_texts(make_df(spark, [(1, "two words")]), model)
    assert_same_rows(collect_sorted_rows(scores_df), [(1, 3, 0, 0, 0.0, -3.0, 10.0)])


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    rows = collect_dicts(class_model_scores(spark, small_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0) for row in rows
    )
    training_ids = pa.table(
        {"doc_id": [row["doc_id"] for row in rows if not row["held_out"]]}
    )
    columns, expected = run_duckdb_query(
        UNIGRAM_SCORES, small_dir, training=training_ids
    )
    assert_same_rows([[row[name] for name in columns] for row in rows], expected)
    gains = [
        (r["score"] - r["base_score"]) / r["n_tokens"] for r in rows if r["held_out"]
    ]
    assert np.mean(gains) > 0.1
