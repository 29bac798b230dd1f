"""Tests for license detection. The notices are deliberately reworded and corrupted."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layover.llm import licenses
from layover.llm.license_templates import LICENSE_EXCERPTS, Template, common_templates
from layover.llm.licenses import (
    align,
    document_licenses,
    find_licenses,
    read_templates,
    winnow,
)
from tests.llm.support import (
    make_df,
    edge_case_documents,
    prose,
    collect_dicts,
    read_table_rows,
)
from tests.support.results import in_order, collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def scan_texts(spark, texts, **options):
    """Return a list of (license, coverage, matched text) tuples for each text."""
    rows = collect_dicts(
        find_licenses(make_df(spark, list(enumerate(texts))), **options).orderBy(
            "doc_id"
        )
    )
    return [
        [
            (match["license"], match["coverage"], text[match["start"] : match["end"]])
            for match in matches
        ]
        for text, matches in zip(texts, (row["matches"] for row in rows), strict=True)
    ]


def make_license_text(seed, n_clauses=300):
    """Generate a synthetic license that repeats a few phrases, as real licenses do."""
    rng = random.Random(seed)
    phrases = [prose(f"phrase {n}", 6) for n in range(8)]
    return " ".join(
        f"{prose(f'{seed} {n}', 4)} {rng.choice(phrases)}" for n in range(n_clauses)
    )


@given(SEQUENCES, SEQUENCES, st.lists(st.integers(0, 9), min_size=4))
def test_winnow_selects_common_fingerprint_in_shared_window(prefix, suffix, shared):
    assert {pos - len(prefix) for pos in winnow(prefix + shared)} & winnow(
        shared + suffix
    )


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(-14, 0), st.integers(0, 14))
def test_alignment_score_matches_banded_smith_waterman(template, text, low, high):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, template_token in enumerate(template):
        for j, text_token in enumerate(text):
            if low <= j - i <= high:
                diagonal = scores[i][j] + (2 if template_token == text_token else -1)
                scores[i + 1][j + 1] = max(
                    0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
                )
    assert align(template, [False] * len(template), text, low, high)[0] == max(
        map(max, scores)
    )


def test_each_template_matches_only_its_own_license(spark):
    templates = common_templates()
    notices = [re.sub("[{}]", "", template.text).rstrip(".") for template in templates]
    texts = [
        f"é🙂 {prose(n, 9)}. {notice}. {prose(-n, 9)}"
        for n, notice in enumerate(notices)
    ]
    expected = [
        [(template.license, 1.0, notice)]
        for template, notice in zip(templates, notices)
    ]
    assert scan_texts(spark, texts) == expected


def test_reformatted_and_edited_notice_matches_with_lower_coverage(spark):
    words = LICENSE_EXCERPTS["ISC"].rstrip(".").upper().split()
    edited = "\n * ".join(
        [*words[:8], "fine", "old", *words[8:15], "charge", *words[16:]]
    )
    assert scan_texts(spark, [edited, " ".join(words[:15])]) == [
        [("ISC", 33 / 34, edited)],
        [],
    ]
    assert scan_texts(spark, [" ".join(words[:15])], min_coverage=0.4)[0][0][:2] == (
        "ISC",
        16 / 34,
    )


def test_lists_multiple_notices_in_order_and_ignores_near_misses(spark):
    notices = [
        "Released under the MIT License",
        "All rights reserved",
        "All rights reserved",
    ]
    near_misses = [
        "Licensed under the Apache License, Version 1.1",
        "Released under the XYZ License",
    ]
    matches, *other_matches = scan_texts(
        spark, [". ".join(notices), *near_misses, "All rights", "reserved"]
    )
    assert [matched_text for *_, matched_text in matches] == notices
    assert other_matches == [[]] * 4


def test_custom_templates_replace_defaults(spark):
    custom = [Template("House", "Free for {members} of the reading circle")]
    texts = [
        "Free for members of our reading circle",
        "Free for guests of the reading circle",
    ]
    assert scan_texts(spark, texts[:1] + ["All rights reserved"], templates=[]) == [
        [],
        [],
    ]
    assert (
        scan_texts(
            spark, [f"{texts[0]}. {custom[0].text}", texts[1]], templates=custom
        )[1]
        == []
    )
    assert scan_texts(spark, [custom[0].text], templates=custom) == [
        [("House", 1.0, custom[0].text)]
    ]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_texts(spark, texts, templates=[Template("Short", "too short")])


def test_full_licenses_from_files_match_despite_insertions_and_truncation(
    spark, tmp_path
):
    license_a = make_license_text("one")
    license_b = make_license_text("other")
    (tmp_path / "One-1.0.txt").write_text(license_a)
    (tmp_path / "Other").write_text(f"{{year}} {license_b}")
    words = license_a.split()
    with_insertions = " ".join(
        f"x y z {word}" if pos % 100 == 50 else word for pos, word in enumerate(words)
    )
    truncated = " ".join(words[300:])
    second_half = " ".join(words[1500:])
    texts = [
        f"{license_a}. {license_b}. {license_a}",
        f"{prose(1, 99)} {with_insertions}",
        truncated,
        second_half,
    ]
    assert scan_texts(spark, texts, templates=read_templates(spark, str(tmp_path))) == [
        [
            ("One-1.0", 1.0, license_a),
            ("Other", 3000 / 3001, license_b),
            ("One-1.0", 1.0, license_a),
        ],
        [("One-1.0", 1.0, with_insertions)],
        [("One-1.0", 0.9, truncated)],
        [],
    ]


def test_repeated_phrases_do_not_trigger_extra_alignments(monkeypatch):
    band_widths = []

    def align_spy(template, required, text, low, high):
        band_widths.append(high - low)
        return align(template, required, text, low, high)

    monkeypatch.setattr(licenses, "align", align_spy)
    index = licenses._build_index([Template("One", make_license_text("one"))])
    results = licenses._scan(
        pa.array([make_license_text("one"), make_license_text("other")]), *index, 0.8
    )
    assert [len(matches) for matches in results] == [1, 0]
    assert sum(band_widths) <= 4 * licenses.ALIGNMENT_BAND


@pytest.mark.parametrize("docs", [edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_rows_are_returned_without_matches(spark, docs):
    assert collect_sorted_rows(find_licenses(make_df(spark, docs))) == in_order(
        (doc_id, []) for doc_id, _ in docs
    )


def test_document_licenses_flags_exactly_the_documents_with_notices(spark, usual_dir):
    texts = dict(read_table_rows(usual_dir, "documents", "doc_id", "text"))
    rows = collect_dicts(document_licenses(spark, usual_dir))
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("d under|rights reserved", text)
    }
    assert {row["doc_id"] for row in rows} == set(texts)
    assert {row["doc_id"] for row in rows if row["license"]} == expected_ids != set()
