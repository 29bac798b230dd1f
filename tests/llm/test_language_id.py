"""Tests for language identification: lattice likelihoods and accuracy on held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layover.llm.language_id import (
    document_languages,
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from layover.llm.lattice import Lattice, build_trie, iter_lattices
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_df,
    edge_case_documents,
    prose,
    collect_dicts,
    read_table_rows,
)
from tests.support.results import in_order, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
PIECES = [b" ", b" a", b"a", b"aba", b"ab", b"b", b"bb", b"\xc3", b"\xa9", "é".encode()]
PROBABILITIES = np.arange(1, 11) / 55


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def reference_forward_backward(word, pieces, probabilities):
    """Compute a word's log probability and expected piece counts with the forward-backward algorithm."""
    log_probs = np.log(probabilities)
    counts = np.zeros(len(pieces))
    edges = [
        (pos, pos + len(piece), piece_id)
        for pos in range(len(word))
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece, pos)
    ]
    forward, backward = np.full((2, len(word) + 1), -np.inf)
    forward[0] = backward[-1] = 0
    for start, end, piece_id in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece_id])
    for start, end, piece_id in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], log_probs[piece_id] + backward[end]
        )
        counts[piece_id] += math.exp(
            forward[start] + log_probs[piece_id] + backward[end] - forward[-1]
        )
    return forward[-1], counts


def hissing(seed, n_words):
    return prose(seed, n_words, consonants="szxwvh", vowels="üyé")


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    likelihoods, expected = [], Counter()
    for count, word in enumerate(words, 1):
        paths = [
            (path, PROBABILITIES[path].prod())
            for path in segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece_id in path:
                expected[piece_id] += count * weight / likelihoods[-1]
    lattice = Lattice(pa.array(words), *build_trie(PIECES))
    assert lattice.log_likelihoods(PROBABILITIES) == pytest.approx(np.log(likelihoods))
    actual = lattice.expected_counts(PROBABILITIES, np.arange(len(words)) + 1)
    assert actual == pytest.approx(
        [expected[piece_id] for piece_id in range(len(PIECES))]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "é", "ab" * 15]), min_size=1), min_size=1
    ),
    st.sampled_from([1, 1e-6]),
)
def test_lattice_counts_pieces_at_any_offset_in_long_words(word_parts, scale):
    words = ["".join(parts) for parts in word_parts]
    pieces = [*PIECES, b"ab" * 16, b"bab" * 3]
    probabilities = scale * np.append(PROBABILITIES, [0.02, 0.03])
    expected = [
        reference_forward_backward(f" {word}".encode(), pieces, probabilities)
        for word in words
    ]
    likelihoods = np.zeros(len(words))
    counts = 0
    word_counts = np.arange(len(words)) + 1
    for indices, lattice in iter_lattices(pa.array(words), *build_trie(pieces)):
        likelihoods[indices] = lattice.log_likelihoods(probabilities)
        counts += lattice.expected_counts(probabilities, word_counts[indices])
    assert likelihoods == pytest.approx([likelihood for likelihood, _ in expected])
    assert counts == pytest.approx(
        word_counts @ np.array([piece_counts for _, piece_counts in expected])
    )


def test_very_long_word_is_scored_without_truncation():
    lattice = Lattice(pa.array(["a" * 5000]), *build_trie([b" ", b"a"]))
    assert lattice.log_likelihoods(np.array([1, 1e-7])) == pytest.approx(
        [5000 * math.log(1e-7)]
    )


def test_accuracy_on_held_out_documents(spark, usual_dir):
    labels = dict(read_table_rows(usual_dir, "documents", "doc_id", "lang"))
    rows = collect_dicts(document_languages(spark, usual_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) >= 0.98


def test_scores_edge_case_texts_in_full_and_drops_only_low_confidence_rows(spark):
    labelled = [
        (prose(1, 500), "soft"),
        (hissing(1, 500), "sharp"),
        ("x", None),
        (None, "none"),
    ]
    model = fit_language_model(make_df(spark, labelled * 2, LABELLED_SCHEMA))
    assert model.languages == ["sharp", "soft"]

    mixed_language_text = f"{prose(2, 2000)} {hissing(2, 6000)}"
    docs = [
        *edge_case_documents(),
        (1, hissing(3, 3).upper()),
        (2, mixed_language_text),
    ]
    predictions_df = make_df(spark, docs).select(
        "text", predict_language(F.col("text"), model).alias("found")
    )
    predictions = {
        text: prediction
        for text, *prediction in collect_sorted_rows(predictions_df, "text", "found.*")
    }
    non_alphabetic_texts = {None, "", " \t\n\r\x0b\x0c ", "12345 !!! 67890"}
    assert {
        text for text, prediction in predictions.items() if prediction == ["und", 0.0]
    } == non_alphabetic_texts
    assert [predictions[dict(docs)[doc_id]][0] for doc_id in (1004, 1, 2)] == [
        "soft",
        "sharp",
        "sharp",
    ]

    mixed_script_text = dict(docs)[1003]
    high_confidence_docs = [
        row for row in docs if row[1] not in {*non_alphabetic_texts, mixed_script_text}
    ]
    actual = collect_sorted_rows(filter_by_language_score(make_df(spark, docs), model))
    assert actual == in_order(
        (*row, *CONFLICTING_COLUMNS) for row in high_confidence_docs
    )
    assert (
        collect_sorted_rows(filter_by_language_score(make_df(spark, []), model)) == []
    )


def test_distinguishes_languages_written_without_spaces(spark):
    def make_unspaced_texts(seed, n_words):
        return [
            generate_text(seed, n_words).replace(" ", "")
            for generate_text in (prose, hissing)
        ]

    labelled = list(zip(make_unspaced_texts(1, 2000), ["soft", "sharp"]))
    prediction = predict_language(
        F.col("text"), fit_language_model(make_df(spark, labelled, LABELLED_SCHEMA))
    )
    docs_df = make_df(spark, list(enumerate(make_unspaced_texts(2, 40))))
    assert collect_sorted_rows(docs_df.select("doc_id", prediction["lang"])) == [
        (0, "soft"),
        (1, "sharp"),
    ]


def test_drops_long_text_split_almost_evenly_between_languages(spark):
    model = fit_language_model(
        make_df(spark, [("q", "one"), ("z", "other")], LABELLED_SCHEMA)
    )
    docs_df = make_df(
        spark, [(1, "q " * 505 + "z " * 495), (2, "q " * 900 + "z " * 100)]
    )
    assert (
        collect_sorted_rows(
            docs_df.select(predict_language(F.col("text"), model)["lang"])
        )
        == [("one",)] * 2
    )
    assert collect_sorted_rows(filter_by_language_score(docs_df, model), "doc_id") == [
        (2,)
    ]


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [([], ("und", 0.0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
)
def test_empty_training_set_or_tie_gives_low_confidence(spark, labelled, verdict):
    model = fit_language_model(make_df(spark, labelled, LABELLED_SCHEMA))
    docs_df = make_df(spark, [(1, "same")])
    predictions_df = docs_df.select(
        predict_language(F.col("text"), model).alias("found")
    )
    assert collect_sorted_rows(predictions_df, "found.*") == [verdict]
    assert collect_sorted_rows(filter_by_language_score(docs_df, model)) == []
