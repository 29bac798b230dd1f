"""Tests for line deduplication against a brute-force reference that tracks every run of lines."""

import random

import pytest
import xxhash

from layover.llm.line_dedup import deduplicated_lines, delete_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_df,
    edge_case_documents,
    prose,
    rank_of,
    read_table_rows,
)
from tests.support.results import in_order, collect_sorted_rows


def reference_line_dedup(docs, min_lines=3, min_bytes=200):
    def sort_key(row):
        return (
            rank_of(row[0]),
            xxhash.xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63,
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=sort_key):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (pos, stripped)
            for pos, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for start in range(len(non_blank)):
            for end in range(start, len(non_blank)):
                run = tuple(line for _, line in non_blank[start : end + 1])
                meets_threshold = (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                )
                if meets_threshold and run in seen:
                    removed.update(range(non_blank[start][0], non_blank[end][0] + 1))
                seen.add(run)
        deduplicated_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text if removed else text,
            len(removed),
        )
    return in_order(results[row] for row in docs)


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(1, 200), (3, 12), (5, 200)])
def test_removes_only_later_occurrences_of_line_runs(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c", "ddddd", "ééé", "", " ", "a line long enough"]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(40)]
    docs += [(50, "again\n" * 40), *edge_case_documents()]
    result_df = delete_repeated_lines(
        make_df(spark, docs), min_lines, min_bytes, "n_gone"
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_gone"
    ) == reference_line_dedup(docs, min_lines, min_bytes)


def test_deduplicated_lines_match_reference(spark, small_dir):
    expected = reference_line_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text"), min_lines=1
    )
    assert collect_sorted_rows(deduplicated_lines(spark, small_dir)) == expected
    assert any(n_removed for *_, n_removed in expected)


def test_keeps_only_first_occurrence_of_short_headers_and_footers(spark, tmp_path):
    docs = [(n, f"Home\npage {n}\nShare\nPrint") for n in range(5)] + [
        (5, "twice\nown\ntwice")
    ]
    make_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (*docs[0], 0),
        *((n, f"page {n}", 3) for n in range(1, 5)),
        (5, "twice\nown", 1),
    ]
    assert collect_sorted_rows(deduplicated_lines(spark, str(tmp_path))) == expected


def test_drop_emptied_removes_emptied_documents_and_preserves_columns(spark):
    passage = prose(1, 51)
    many_lines = "\n".join(map(str, range(20_000)))
    docs = [
        (1, f"Home\n{passage}"),
        (2, f"own\n{passage}\nHome"),
        (3, f"{passage}\n"),
        (4, None),
    ]
    docs += [(5, many_lines), (6, f"{many_lines}\nmore")]
    actual = collect_sorted_rows(
        delete_repeated_lines(make_df(spark, docs), drop_emptied=True)
    )
    expected = [docs[0], (2, "own\nHome"), (4, None), (5, many_lines), (6, "more")]
    assert actual == [(*row, *CONFLICTING_COLUMNS) for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(delete_repeated_lines(make_df(spark, []))) == []
