"""Tests for detecting license notices by their rare words at any position in a document."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from poolscope.llm.license_notices import NOTICES, Notice
from poolscope.llm.licenses import (
    MIN_SCORE,
    LicenseIndex,
    index_licenses,
    with_licenses,
)
from poolscope.llm.queries import license_findings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)

LICENSE_FAMILIES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def find_expected_licenses(text: str | None) -> list[tuple[int, str]]:
    words = tokenize_words(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_FAMILIES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]


def scan(texts: list[str], seed: int = 0) -> list[list[tuple]]:
    """Return the license matches for each text, using an index with random word frequencies."""
    return LicenseIndex(NOTICES, defaultdict(random.Random(seed).random)).scan(
        pa.array(texts), MIN_SCORE
    )[1]


def test_family_phrases_match_brute_force(spark):
    rng = random.Random(6)
    fragments = [
        "CC",
        "by",
        "cc-by",
        "general public",
        "license",
        "All rights",
        "reserved",
        "ccby",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        *(" ".join(rng.choices(fragments, k=size)) for size in range(120)),
        "cc by " * 5000,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts), "licenses", "n_words"
    )
    results = collect_by_doc_id(
        with_licenses(docs_df, index_licenses(docs_df)), "n_words", "licenses"
    )
    actual = [
        (word_count, [(match["word"], match["label"]) for match in matches])
        for word_count, matches in results
    ]
    assert actual == [
        (len(tokenize_words(text)), find_expected_licenses(text)) for text in texts
    ]


def test_detects_every_notice_regardless_of_word_frequencies():
    texts = [
        f"{generate_text(1, padding)} {notice.wording} {generate_text(2, padding)}"
        for padding in (0, 50)
        for notice in NOTICES
    ]
    results = scan(texts)
    for notice, matches in zip(NOTICES * 2, results, strict=True):
        assert (notice.label, 1.0) in [(label, score) for label, _, score in matches]
    assert scan(texts, seed=1) == scan(texts, seed=2) == results


def test_reworded_notices_match_with_a_lower_score():
    text = (
        "Permission is hereby granted, free of charge, to anyone getting a copy of this program and associated"
        " documentation files (the Software), to deal in the Software without restriction"
    )
    [[(label, word_offset, score)]] = scan([text])
    assert (label, word_offset) == ("mit", 0) and MIN_SCORE < score < 1


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the Apache helicopter License, Version 2.0",
        f"Licensed under the Apache License, {generate_text(3, 20)} Version 2.0",
        "She lost her MIT license plate",
    ],
)
def test_missing_or_non_contiguous_phrases_do_not_match(text):
    assert scan([text]) == [[]]


def test_handles_empty_input_and_rejects_notices_without_a_phrase(spark):
    assert with_licenses(
        make_docs_df(spark, []), index_licenses(make_docs_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError):
        LicenseIndex([Notice("vague", "do as you like")], defaultdict(float))


def test_license_findings_on_sample_data(spark, sample_dir, sample_docs):
    findings = collect_by_doc_id(
        license_findings(spark, sample_dir),
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
    )
    for doc, (*base_values, labels) in zip(sample_docs, findings, strict=True):
        expected_matches = find_expected_licenses(doc["text"])
        starts = [start for start, _ in expected_matches]
        families = sorted({label for _, label in expected_matches})
        assert base_values == [
            len(expected_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(families),
        ]
        assert set(families) <= set(labels.split(","))
        assert (
            "mit" in labels.split(",")
            or "Released under the MIT License" not in doc["text"]
        )
