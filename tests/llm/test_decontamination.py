"""Tests for exact detection of benchmark passages and their offsets in the original text."""

from __future__ import annotations

import random

import pytest

from poolscope.llm.decontamination import with_contamination
from tests.llm.texts import (
    DOC_TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 500])
def test_contamination_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(4)
    items = [
        (item_id, generate_text(item_id, size))
        for item_id, size in [(2, 40), (10, 13), (11, 12), (3, 14), (None, 20)]
    ]
    items += [
        (4, None),
        (5, " ?! "),
        (6, "a b " * 15),
        (7, "École"),
        (8, generate_text(2, 25)),
        items[0],
        (9, "a " * 14),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 6,
        "b a " * 7,
        "a " * 13,
        "L'École, l'école",
        "xÉcole",
    ]
    for _, item_text in items[:5]:
        words = item_text.split()
        for start, size in (
            (rng.randrange(len(words) - 11), rng.randint(11, 30)) for _ in range(25)
        ):
            passage = (
                rng.choice([" ", ", ", "\n"]).join(words[start : start + size]).upper()
            )
            texts.append(
                f"{generate_text(900 + start, rng.choice([0, 5, 400]))} {passage} {rng.choice(['', passage])}"
            )
    result_df = with_contamination(
        make_docs_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        max_automaton_bytes=automaton_bytes,
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [brute_force_contamination(text, items) for text in texts]


def test_passage_offsets_refer_to_original_text(spark):
    benchmark_df = make_df(
        spark,
        "item_id STRING, question STRING, answer STRING",
        [("q1", "Wo liegt Köln?", "am Rhein")],
    )
    text = "😀 Frage:  WO liegt...Köln?! Natürlich (am\nRhein)."
    [passages] = collect_by_doc_id(
        with_contamination(
            make_docs_df(spark, [text]), benchmark_df, ["question", "answer"]
        ),
        "passages",
    )
    assert [text[passage["start"] : passage["end"]] for passage in passages] == [
        "WO liegt...Köln",
        "am\nRhein",
    ]
    assert [(passage["first_word"], passage["end_word"]) for passage in passages] == [
        (2, 5),
        (6, 8),
    ]


def test_sharded_benchmark_preserves_duplicate_rows_and_input_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOC_TEXT_SCHEMA, [(None, "a b c d e f")] * 2 + [(1, None)]),
        "item_ids",
        "digest",
    )
    result_df = with_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, enumerate("abcde")), max_automaton_bytes=8
    )
    expected = [(0, [], "mine"), *[(5, list("01234"), "mine")] * 2]
    assert collect_by_doc_id(result_df, "n_hit", "item_ids", "digest") == expected


def test_five_percent_contamination_threshold_is_inclusive(spark):
    texts = ["needle" + " hay" * 19, "needle" + " hay" * 20]
    result_df = with_contamination(
        make_docs_df(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, "needle")])
    )
    assert collect_by_doc_id(result_df, "contaminated") == [True, False]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert with_contamination(
        make_docs_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()
    docs_df = with_conflicting_columns(
        make_df(spark, DOC_TEXT_SCHEMA, [(None, "a b"), (None, "a b")]),
        "passages",
        "contaminated",
    )
    result_df = with_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, []))
    assert (
        collect_sorted_tuples(result_df, "n_words", "passages", "contaminated", "row")
        == [(2, [], False, "mine")] * 2
    )
