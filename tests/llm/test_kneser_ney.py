"""Tests for the Kneser-Ney language model against a reference implementation, and for its hash table lookups."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from poolscope.llm import excerpts, ngram_counts
from poolscope.llm.hash_tables import MappedTable, serialize_shard, write_file
from poolscope.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    train_language_model,
    with_perplexity,
)
from poolscope.llm.queries import language_model_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    tokenize_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_close

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimates = Counter(counts.values()), [0]
            if all(n[count] for count in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length - 1] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                follower_counts.total(),
                sum(
                    self.discounts[len(context)][min(count, 3)]
                    for count in follower_counts.values()
                ),
            )
            for context, follower_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + tokenize_on_whitespace(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, context: tuple, token: str) -> float:
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.tokens) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context][token],
            self.sums[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        smoothed_total = self.tokens.total() + 0.5 * (len(self.tokens) + 1)
        return (
            len(ngrams),
            sum(ngram[-1] in self.tokens for ngram in ngrams),
            sum(
                math.log10((self.tokens[ngram[-1]] + 0.5) / smoothed_total)
                for ngram in ngrams
            ),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        )


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_mapped_table_returns_stored_counts(tmp_path, size, whole_keys):
    rng = np.random.default_rng(0)
    keys = np.sort(
        np.append(
            np.array([0, 2**64 - 1], np.uint64), rng.integers(0, 2**64, size, np.uint64)
        )[:size]
    )
    counts = [
        rng.integers(1, 2**40, size, np.uint64),
        rng.integers(0, 3, size, np.uint8),
    ]
    for shard in range(3):
        content = serialize_shard(
            keys[keys % 3 == shard],
            [column[keys % 3 == shard] for column in counts],
            whole_keys,
        )
        for _ in range(2):
            write_file(f"file:{tmp_path}/{shard}.arrow", content)
    table = MappedTable.in_folder(str(tmp_path), shards=3, width=2)
    assert table.get(keys).tolist() == np.column_stack(counts).tolist()
    assert not table.get(rng.integers(0, 2**64, 10_000, np.uint64)).any()


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40, "a b c") for seed in range(40)),
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(99, 300, "a b c d"), "never seen words"]
    model = train_language_model(make_docs_df(spark, training_texts), order=order)
    reference = ReferenceKneserNeyModel(training_texts, order)
    scored_df = with_perplexity(
        with_conflicting_columns(make_docs_df(spark, texts), "score"), model
    )
    assert_close(
        collect_by_doc_id(scored_df, "n_tokens", "n_known", "unigram_score", "score"),
        [reference.scores(text) for text in texts],
    )


def test_loaded_model_probabilities_sum_to_one(spark, tmp_path):
    training_texts = [generate_text(seed, 60, "a b c") for seed in range(30)]
    model_dir = str(tmp_path / "a model")
    train_language_model(make_docs_df(spark, training_texts), model_dir)
    model = load_language_model(spark, model_dir)
    tokens = [
        *{word for text in training_texts for word in text.split()},
        "unknown",
        "",
    ]
    for context in ["", "a", "a b", "unknown a", "b unknown"]:
        continuations = model.tables.tokens(
            pa.array([f"{context} {token}" for token in tokens])
        )
        assert model.probabilities(continuations)[
            continuations.offsets[:-1] + len(context.split())
        ].sum() == pytest.approx(1)
    with pytest.raises(FileExistsError):
        train_language_model(make_docs_df(spark, training_texts), model_dir)


def test_scores_match_when_model_exceeds_memory_map_limit(spark, monkeypatch):
    monkeypatch.setattr(excerpts, "WAVES", 2)
    model = train_language_model(
        make_docs_df(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 40, "a b c") for seed in range(40)),
            ],
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300, "a b c d") for seed in range(30, 50)),
        *["never seen words"] * 20,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts), "score", "digest", "block"
    )
    mapped_df = with_perplexity(docs_df, model)
    fallback_df = with_perplexity(docs_df, model, max_mapped_bytes=0)
    columns = [f"`{name}`" for name in mapped_df.columns]
    assert fallback_df.dtypes == mapped_df.dtypes
    assert collect_by_doc_id(fallback_df, *columns) == collect_by_doc_id(
        mapped_df, *columns
    )
    assert with_perplexity(make_docs_df(spark, []), model, max_mapped_bytes=0).isEmpty()


def test_unmounted_tables_are_copied_or_read_per_shard(spark, monkeypatch):
    texts = [generate_text(seed, 30, "a b c") for seed in range(9)]
    monkeypatch.setattr(ngram_counts, "_mount_of", lambda uri: None)
    model = train_language_model(make_docs_df(spark, texts), order=2)
    reference = ReferenceKneserNeyModel(texts, 2)
    monkeypatch.setattr(excerpts, "WAVES", 1)
    monkeypatch.setattr(
        excerpts, "token_buckets", lambda texts, share: model.tables.shards + 1
    )
    for max_mapped_bytes in (0, None):
        scored_df = with_perplexity(make_docs_df(spark, texts), model, max_mapped_bytes)
        assert collect_by_doc_id(scored_df, "score") == pytest.approx(
            [reference.scores(text)[-1] for text in texts]
        )


def test_handles_empty_input(spark):
    model = train_language_model(make_docs_df(spark, []))
    assert with_perplexity(make_docs_df(spark, []), model).isEmpty()
    assert collect_by_doc_id(
        with_perplexity(make_docs_df(spark, ["a b"]), model),
        "n_tokens",
        "n_known",
        "score",
    ) == [(3, 0, 0.0)]


def test_sample_scores_match_reference_model(spark, sample_dir, sample_docs):
    held_out_mask = [crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in sample_docs]
    reference = ReferenceKneserNeyModel(
        [
            doc["text"]
            for doc, is_held_out in zip(sample_docs, held_out_mask)
            if not is_held_out
        ],
        3,
    )
    scored_df = language_model_scores(spark, sample_dir)
    actual = collect_by_doc_id(
        scored_df,
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    train_token_count = reference.tokens.total()
    assert_close(
        actual,
        [
            (is_held_out, train_token_count, *reference.scores(doc["text"]))
            for doc, is_held_out in zip(sample_docs, held_out_mask)
        ],
    )
    assert (
        sum(
            score - base_score
            for is_held_out, *_, base_score, score in actual
            if is_held_out
        )
        > 0
    )
