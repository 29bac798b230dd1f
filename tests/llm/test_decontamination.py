"""Tests for phrase search and contamination detection against a brute-force reference."""

import random
from itertools import combinations

import pytest

from layover.llm.decontamination import (
    benchmark_contamination,
    measure_contamination,
    drop_contaminated,
)
from layover.llm.positional_index import build_index, find_phrases
from layover.llm.statements import BENCHMARK_CONTAMINATION
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_df,
    edge_case_documents,
    prose,
    run_duckdb_query,
)
from tests.support.results import in_order, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "items", "contaminated"]


def reference_matches(docs, items, window, slop):
    for item_id, item in items:
        for offset in range(max(len(item.split()) - window + 1, bool(item))):
            phrase = item.split()[offset : offset + window]
            for doc_id, text in docs:
                words = text.split()
                for start in range(len(words)):
                    next_positions = range(
                        start + 1, min(start + len(phrase) + slop, len(words))
                    )
                    candidates = (
                        (start, *rest)
                        for rest in combinations(next_positions, len(phrase) - 1)
                    )
                    ends = [
                        positions[-1] + 1
                        for positions in candidates
                        if [words[i] for i in positions] == phrase
                    ]
                    if ends:
                        yield doc_id, start, min(ends), item_id, offset


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_all_matches_across_segments_and_query_blocks(spark, slop):
    rng = random.Random(slop)

    def make_random_rows(count, word_limit):
        sizes = [rng.randrange(word_limit) for _ in range(count)]
        return list(
            enumerate(" ".join(rng.choices("abcd", [6, 3, 2, 1], k=n)) for n in sizes)
        )

    docs = make_random_rows(40, 40)
    items = [*make_random_rows(12, 8), (99, "a unseen")]
    index = build_index(make_df(spark, docs), segment_bytes=500)
    matches_df = find_phrases(
        index, make_df(spark, items, ITEMS_SCHEMA), 4, slop, block_bytes=500
    )
    expected = in_order(reference_matches(docs, items, 4, slop))
    assert (
        collect_sorted_rows(
            matches_df, "doc_id", "start", "end", "item_id", "item_start"
        )
        == expected
        != []
    )


def test_benchmark_contamination_matches_duckdb(spark, usual_dir):
    result_df = benchmark_contamination(spark, usual_dir)
    columns, expected = run_duckdb_query(BENCHMARK_CONTAMINATION, usual_dir)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (columns, expected)
    assert any(contaminated for *_, contaminated in expected)


def test_contamination_rule_edge_cases(spark):
    words = [f"w{n}" for n in range(20)]
    window = " ".join(words[:13])
    items = [
        (9, " ".join(words)),
        (9, window),
        (10, window),
        (None, "né 7"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (1, f"{window} {'x ' * 247}"),
        (2, f"{window} {'x ' * 248}"),
        (3, " ".join(words[:12])),
        (4, " ".join(words[12:])),
        (5, "_".join(words[2:17]).upper()),
        (6, "NÉ 7; Né-7"),
        (6, "the same id"),
        (None, window),
        (None, window),
        (7, None),
    ]
    docs = make_df(spark, docs)
    items = make_df(spark, items, ITEMS_SCHEMA)
    assert collect_sorted_rows(
        measure_contamination(build_index(docs), items), *RESULT_COLUMNS
    ) == [
        (None, 13, 13, ["10", "9"], True),
        (None, 13, 13, ["10", "9"], True),
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 12, 0, [], False),
        (4, 8, 0, [], False),
        (5, 15, 15, ["9"], True),
        (6, 3, 0, [], False),
        (6, 4, 2, [], True),
        (7, 0, 0, [], False),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id") == [
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        (edge_case_documents(), []),
        (edge_case_documents(), [(1, prose("long", 100))]),
        ([], [(1, "one")]),
    ],
    ids=["no items", "a small share", "no documents"],
)
def test_keeps_uncontaminated_rows_with_all_columns(spark, docs, items):
    clean_df = drop_contaminated(
        make_df(spark, docs), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(clean_df) == in_order(
        (*row, *CONFLICTING_COLUMNS) for row in docs
    )
