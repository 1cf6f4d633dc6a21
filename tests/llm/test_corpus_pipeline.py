"""Tests that each pipeline stage affects only the documents it targets. The credential is fake."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from poolscope.llm.bpe import with_decoded_bytes
from poolscope.session import stage
from tests.llm.texts import collect_by_doc_id, generate_text, with_conflicting_columns
from tests.support import make_arrow_table, make_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_QUESTION = generate_text(500, 30)
CLEAN_TEXTS = [generate_text(seed, 20_000 if seed == 9 else 150) for seed in range(10)]
EDGE_CASE_TEXTS = {
    10: None,
    11: "12 34 ...",
    12: "これは学習していない文字で書かれた長めの文章です",
    13: CLEAN_TEXTS[0],
    14: f"{CLEAN_TEXTS[1]} and a little more",
    15: f"{generate_text(20, 100)} {BENCHMARK_QUESTION}",
    16: f"{generate_text(21, 50)} password = hunter2hunter2",
}


def make_document(doc_id: int, text: str | None) -> tuple:
    return doc_id, text, "aa" if doc_id < 8 else None, None, len(text or "")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        make_document(*row)
        for row in [
            *enumerate(CLEAN_TEXTS),
            *EDGE_CASE_TEXTS.items(),
            (2, CLEAN_TEXTS[2]),
        ]
    ]
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, rows), path / "documents.parquet")
    pq.write_table(
        make_arrow_table("item_id BIGINT, text STRING", [(1, BENCHMARK_QUESTION)]),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_affects_only_targeted_documents(spark, folder):
    conflicting_columns = "lang_score", "n_words", "contaminated", "redacted"
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), *conflicting_columns
    )
    clean_ids = list(range(10))
    input_dtypes = docs_df.dtypes
    expected_ids_by_stage = [
        sorted([*clean_ids, 2, 13, 14, 15, 16]),
        [*clean_ids, 15, 16],
        [*clean_ids, 16],
        [*clean_ids, 16],
    ]
    for (name, apply), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs_df = stage(apply(spark, docs_df, folder), name)
        assert (collect_by_doc_id(docs_df, "doc_id"), docs_df.dtypes) == (
            expected_ids,
            input_dtypes,
        ), name
    expected_texts = [
        *enumerate(CLEAN_TEXTS),
        (16, f"{generate_text(21, 50)} password = [REDACTED]"),
    ]
    assert collect_sorted_tuples(docs_df) == [
        (*make_document(*row), *["mine"] * 7) for row in expected_texts
    ]


def test_pipeline_tokenizes_retained_documents(spark, folder, vocabulary):
    decoded = collect_by_doc_id(
        with_decoded_bytes(corpus_pipeline.run(spark, folder), vocabulary), "decoded"
    )
    assert [text.decode() for text in decoded] == [
        *CLEAN_TEXTS,
        f"{generate_text(21, 50)} password = [REDACTED]",
    ]


def test_language_filter_without_labels_keeps_texts_containing_letters(spark, folder):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(*row) for row in EDGE_CASE_TEXTS.items()],
    )
    assert collect_by_doc_id(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder), "doc_id"
    ) == [12, 13, 14, 15, 16]


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, apply):
    assert apply(spark, make_df(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()
