"""Tests for the language classifier against exact kernel ridge regression and on unseen texts."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from poolscope.llm.language import (
    fit_language_classifier,
    ngram_presence,
    with_language,
)
from poolscope.llm.queries import language_predictions
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "lang STRING, text STRING"
SYLLABLES = {
    "aa": "ka lo mi tren sa vu",
    "bb": "sch ung ei ber lo sa",
    "cc": "ко ли на ст ор ев",
}
TRAINING_ROWS = [
    (lang, generate_text(seed, 5 + 3 * seed, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_and_duplicate_rows = [
        (None, "ka lo mi"),
        ("dd", None),
        ("dd", "123"),
        *TRAINING_ROWS[:5],
    ]
    return fit_language_classifier(
        with_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_and_duplicate_rows),
            "size",
            "draw",
        )
    )


def cosine_similarity_matrix(
    left_texts: list[str], right_texts: list[str]
) -> np.ndarray:
    left, right = (
        np.array([ngram_presence(text) for text in texts], float)
        for texts in (left_texts, right_texts)
    )
    return left @ right.T / np.sqrt(np.outer(left.sum(axis=1), right.sum(axis=1)))


def test_ngram_presence_counts_distinct_ngrams():
    padded = " abab é "
    ngrams = {
        padded[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(padded) - size + 1)
    }
    assert ngram_presence("ABab,É").sum() == len(ngrams)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, classifier
):
    texts = [text for _, text in TRAINING_ROWS]
    targets = np.array(
        [[lang == name for name in SYLLABLES] for lang, _ in TRAINING_ROWS], float
    )
    unseen_texts = [
        generate_text(100 + size, size, syllables)
        for syllables in SYLLABLES.values()
        for size in (3, 12, 200)
    ]
    exact_scores = cosine_similarity_matrix(unseen_texts, texts) @ np.linalg.solve(
        cosine_similarity_matrix(texts, texts) + 0.05 * np.eye(len(texts)), targets
    )
    predictions_df = with_language(make_docs_df(spark, unseen_texts), classifier)
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        lang for lang in SYLLABLES for _ in range(3)
    ]
    assert collect_by_doc_id(predictions_df, "lang_score") == pytest.approx(
        exact_scores.max(axis=1).clip(0, 1), abs=0.01
    )


def test_predicts_correctly_with_few_landmarks_and_small_sample(spark):
    small_classifier = fit_language_classifier(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS),
        texts_per_language=8,
        landmarks=6,
    )
    unseen_texts = [
        generate_text(77, 30, syllables) for syllables in SYLLABLES.values()
    ]
    assert collect_by_doc_id(
        with_language(make_docs_df(spark, unseen_texts), small_classifier), "lang_pred"
    ) == list(SYLLABLES)


def test_handles_edge_case_texts_and_unknown_scripts(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 34 = 46 😀",
        "これは学習していない文字で書かれた長めの文章です",
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, texts), "lang_pred", "lang")
    predictions = collect_by_doc_id(
        with_language(docs_df, classifier), "lang_pred", "lang_score"
    )
    for text, (lang, score) in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert predictions[-1][1] < 0.1


def test_handles_empty_input(spark, classifier):
    assert with_language(make_docs_df(spark, []), classifier).isEmpty()
    empty_classifier = fit_language_classifier(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_by_doc_id(
        with_language(make_docs_df(spark, ["ka lo"]), empty_classifier),
        "lang_pred",
        "lang_score",
    ) == [("und", 0.0)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_docs):
    predictions = collect_by_doc_id(
        language_predictions(spark, sample_dir), "held_out", "lang_pred"
    )
    assert [is_held_out for is_held_out, _ in predictions] == [
        crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in sample_docs
    ]
    assert (
        np.mean(
            [
                lang == doc["lang"]
                for doc, (is_held_out, lang) in zip(sample_docs, predictions)
                if is_held_out
            ]
        )
        > 0.97
    )
