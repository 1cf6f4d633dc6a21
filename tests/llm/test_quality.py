"""Tests for quality signals against brute force, and for the label model against known accuracies and labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from poolscope.llm.label_model import MAX_RULES, LabelModel
from poolscope.llm.quality import RULES, assess_quality, with_quality, with_signals
from poolscope.llm.queries import quality_verdicts, read_text_table
from tests.llm.texts import (
    DOC_TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_expected_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "A ", "#| "], k=size))
        for size in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c d e",
        "a a a a a a",
        "a b c d e f a b c d e",
        "spam " * 50_000,
    ]
    signals_df = with_signals(
        with_conflicting_columns(make_docs_df(spark, texts), "n_words", "words")
    )
    assert collect_by_doc_id(signals_df, *COUNT_COLUMNS) == [
        compute_expected_counts(text) for text in texts
    ]
    assert signals_df.columns.count("n_words") == 1 and "words" in signals_df.columns


def test_computes_line_letter_and_word_signals(spark):
    signals_df = with_signals(
        make_docs_df(spark, ['He said "Go." \nÉté 42 | ok,\n\nend!'])
    )
    columns = (
        "n_lines",
        "n_closed_lines",
        "n_letters",
        "n_capitals",
        "n_letterless_words",
        "n_short_words",
    )
    assert collect_by_doc_id(signals_df, *columns) == [(3, 2, 16, 3, 2, 2)]
    assert collect_by_doc_id(
        with_signals(make_docs_df(spark, ["so so so So\nso", None])), "n_echo_words"
    ) == [2, 0]


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracy_on_good = (0.98, 0.9, 0.95, 0.6, 0.99)
    accuracy_on_bad = (0.9, 0.8, 0.5, 0.55, 0.7)

    def simulate_votes(true_label: int) -> list[int]:
        accuracies = accuracy_on_good if true_label == 1 else accuracy_on_bad
        return [
            (
                0
                if rng.random() < 0.2
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    votes_df = make_df(
        spark,
        "votes ARRAY<INT>",
        [(simulate_votes(1 if rng.random() < 0.7 else -1),) for _ in range(30_000)],
    )
    model = LabelModel.fit(
        votes_df, [col("votes")[rule_index] for rule_index in range(5)]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_posterior_follows_bayes_rule(spark):
    model = LabelModel(0.75, (0.9, 0.8), (0.6, 0.5))
    votes_df = make_df(spark, "doc_id INT, a INT, b INT", [(0, 0, 0), (1, 1, -1)])
    posterior_df = votes_df.withColumn("p", model.probability([col("a"), col("b")]))
    joint_good = 0.75 * 0.9 * 0.2
    joint_bad = 0.25 * 0.4 * 0.5
    assert collect_by_doc_id(posterior_df, "p") == pytest.approx(
        [0.75, joint_good / (joint_good + joint_bad)]
    )


def test_tolerates_one_failed_rule_but_rejects_low_quality_text(spark):
    clean_texts = [generate_text(seed, 120) + "." for seed in range(60)]
    unpunctuated_texts = [generate_text(seed, 120) for seed in range(60, 70)]
    low_quality_texts = [
        generate_text(seed, 60).replace(" ", "xyz ### | ") for seed in range(70, 85)
    ]
    verdicts = collect_by_doc_id(
        assess_quality(
            make_docs_df(
                spark, [*clean_texts, *unpunctuated_texts, *low_quality_texts, None, ""]
            )
        ),
        "quality",
        "objections",
    )
    assert all(quality > 0.5 for quality, _ in verdicts[:70])
    assert all(failed_rules == ["line_ends"] for _, failed_rules in verdicts[60:70])
    assert all(quality < 0.5 for quality, _ in verdicts[70:])


def test_handles_null_ids_duplicates_and_empty_input_and_enforces_rule_limit(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOC_TEXT_SCHEMA, [(None, "a b"), (1, "a"), (1, "a")]), "quality"
    )
    assert collect_sorted_tuples(assess_quality(docs_df), "doc_id", "n_words") == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]
    assert assess_quality(make_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        LabelModel.fit(docs_df, [lit(0)] * (MAX_RULES + 1))


def test_scoring_uses_no_python_udfs(spark):
    model = LabelModel(0.8, (0.9,) * len(RULES), (0.5,) * len(RULES))
    assert_no_python_udfs_or_cross_joins(
        with_quality(with_signals(make_docs_df(spark, ["a"])), model)
    )


def test_verdicts_agree_with_held_out_labels(spark, sample_dir, sample_docs):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert collect_by_doc_id(verdicts_df, *COUNT_COLUMNS) == [
        compute_expected_counts(doc["text"]) for doc in sample_docs
    ]
    labelled_df = verdicts_df.drop("quality").join(
        read_text_table(spark, sample_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_tuples(
        labelled_df.where("NOT base_failed"), "kept", "quality"
    )
    assert sum(prediction == label for prediction, label in outcomes) > 0.98 * len(
        outcomes
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()
