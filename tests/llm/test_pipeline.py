"""End-to-end pipeline tests on a corpus with one synthetic case for each stage."""

import pytest

import corpus_pipeline
from layover.llm.corpus import read_documents
from layover.llm.words import BLOCK_BYTES, text_portions
from layover.storage.scratch import store
from tests.llm.support import make_df, edge_case_documents, prose
from tests.support.results import collect_sorted_rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_input_tables(spark, input_dir, docs, benchmark_items):
    rows = [
        (id_, text, id_ and "xx", None, text and len(text) or None)
        for id_, text in docs
    ]
    make_df(spark, rows, COLUMNS).write.parquet(f"{input_dir}/documents.parquet")
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = prose("passage", 60)
    article = prose("article", 300)
    benchmark_text = prose("item", 20)
    texts_by_id = {
        1: f"{prose(1, 30)}\n{passage}",
        2: f"{passage}\n{prose(2, 30)}",
        3: passage,
        4: article,
        5: f"{article} again",
        6: f"{prose(6, 100)} {benchmark_text}",
        7: "4 8 15 16 23 42",
    }
    input_dir = write_input_tables(
        spark,
        tmp_path,
        [*texts_by_id.items(), *edge_case_documents()],
        [(1, benchmark_text)],
    )
    docs_df = read_documents(spark, input_dir)
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, previous_df = store(stage(spark, docs_df, input_dir), name), docs_df
        assert docs_df.dtypes == previous_df.dtypes
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(removed_df)
        ]
    assert removed_ids_by_stage == {
        "language_id": [None, -5, 7, 1001, 1002, 1006],
        "line_dedup": [None, 3],
        "near_dedup": [5, 1007],
        "decontamination": [6],
    }
    remaining_text = prose(2, 30)
    assert collect_sorted_rows(docs_df.filter("doc_id = 2"), "text", "n_chars") == [
        (remaining_text, len(remaining_text))
    ]
    packed_df = corpus_pipeline.pack(spark, docs_df, input_dir)
    assert collect_sorted_rows(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_language_id_receives_complete_texts_in_bounded_batches(
    spark, setting, monkeypatch
):
    def iter_slices_with_size_check(texts, block_bytes=BLOCK_BYTES):
        if texts[:-1].nbytes > BLOCK_BYTES:
            raise MemoryError(f"{texts.nbytes} bytes of text arrived at once")
        return text_portions(texts, block_bytes)

    for module in ("words", "language_id"):
        monkeypatch.setattr(
            f"layover.llm.{module}.text_portions", iter_slices_with_size_check
        )
    setting(ARROW_MAX_BYTES_CONF, "64m")
    texts = [
        f"{prose(id_, 20)} " * (40_000 if id_ == 50 else 1000) for id_ in range(100)
    ]
    assert len(texts[50]) > BLOCK_BYTES
    rows = [(id_, text, "xx", None, len(text)) for id_, text in enumerate(texts)]
    docs_df = store(make_df(spark, rows, COLUMNS), "documents").coalesce(1)
    result_df = corpus_pipeline.identify_languages(spark, docs_df, "")
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(texts))


def test_run_restores_arrow_batch_limit_on_failure(
    spark, tmp_path, setting, monkeypatch
):
    def failing_stage(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [corpus_pipeline.STAGES[0], ("stop", failing_stage)]
    )
    setting(ARROW_MAX_BYTES_CONF, "48m")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [(1, "one")], [])
        )
    assert spark.conf.get(ARROW_MAX_BYTES_CONF) == "48m"


def test_line_dedup_removes_short_duplicate_lines(spark, tmp_path):
    input_dir = write_input_tables(
        spark, tmp_path, [(1, "Home\none"), (2, "Home\ntwo"), (3, "Home")], []
    )
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark, read_documents(spark, input_dir), input_dir
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (1, "Home\none", 8),
        (2, "two", 3),
    ]


@pytest.mark.parametrize(
    ("docs", "kept"), [([], []), ([(2, "same"), (1, "same")], [(1,)])]
)
def test_run_returns_packed_sequences(spark, tmp_path, docs, kept):
    result_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, docs, [])
    )
    assert (
        "sequence_id" in result_df.columns
        and collect_sorted_rows(result_df, "doc_id") == kept
    )
