"""Score texts with an interpolated modified Kneser-Ney model, as defined by Chen and Goodman (1998).

A token's probability is its discounted n-gram count divided by the context total, plus the backoff weight (the
discounted mass) times the lower-order probability. Unigrams are interpolated with a uniform distribution over
the vocabulary and one unknown token.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from poolscope.llm.columns import map_texts
from poolscope.llm.excerpts import map_by_excerpts
from poolscope.llm.ngram_counts import (
    WORDS,
    NgramTables,
    Tokens,
    count_ngrams,
    open_tables,
)
from poolscope.session import new_scratch_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Size limits for memory-mapping the full model on every worker, set by the page cache (mounted) or transfer cost (copied).
MAX_MOUNTED_BYTES = 64 * 2**30
MAX_COPIED_BYTES = 4 * 2**30

# Each text chunk queries every shard, so chunks are larger here than elsewhere.
_CHUNK_BYTES = 2 * 2**20
_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "unigram_score": pa.float64(),
        "score": pa.float64(),
        "perplexity": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a model's n-gram tables and summary statistics. Only this lightweight metadata is sent to tasks."""

    tables: NgramTables
    summaries: Mapping[str, Mapping[str, int]]

    @property
    def train_tokens(self) -> int:
        return self.summaries[WORDS]["total"]

    @property
    def vocabulary_size(self) -> int:
        return self.summaries[WORDS]["entries"]

    @property
    def stored_bytes(self) -> int:
        return sum(summary["bytes"] for summary in self.summaries.values())

    def discounts(self, order: int) -> tuple[float, ...]:
        """Return the discounts for counts of 1, 2 and 3+ at the given n-gram order."""
        n = {count: self.summaries[str(order)][f"n{count}"] for count in (1, 2, 3, 4)}
        if not all(n.values()):
            return FALLBACK_DISCOUNTS
        scale = n[1] / (n[1] + 2 * n[2])
        estimates = tuple(
            count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the conditional probability of each token given its preceding context."""
        unigram_stats = self.summaries["1"]
        n3_plus = unigram_stats["entries"] - unigram_stats["n1"] - unigram_stats["n2"]
        context_stats = np.array(
            [
                [
                    unigram_stats["total"],
                    unigram_stats["n1"],
                    unigram_stats["n2"],
                    n3_plus,
                ]
            ]
        )
        probs = np.full(len(tokens.places), 1 / (self.vocabulary_size + 1))
        for order in range(1, self.tables.order + 1):
            ngram_stats, discounts = self.tables.figures(
                tokens.stream, order
            ), np.array([0, *self.discounts(order)])
            counts = ngram_stats[tokens.places, 0]
            totals = context_stats[:, 0]
            backoff_mass = sum(
                context_stats[:, count] * discounts[count] for count in (1, 2, 3)
            )
            np.divide(
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probs,
                totals,
                out=probs,
                where=totals > 0,
            )
            context_stats = ngram_stats.take(tokens.places - 1, axis=0)[:, 1:]
        return probs

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = self.tables.tokens(texts)
        unigram_probs = (tokens.counts + 0.5) / (
            self.train_tokens + 0.5 * (self.vocabulary_size + 1)
        )
        token_metrics = (
            (tokens.counts > 0).astype(np.int64),
            np.log10(unigram_probs),
            np.log10(self.probabilities(tokens)),
        )
        n_tokens = np.diff(tokens.offsets)
        sums = [
            np.add.reduceat(values, tokens.offsets[:-1]) for values in token_metrics
        ]
        return [n_tokens, *sums, 10 ** (-sums[-1] / n_tokens)]


def train_language_model(
    docs: DataFrame, model_dir: str | None = None, order: int = 3
) -> LanguageModel:
    """Train a model on the ``text`` column and write it to a new ``model_dir`` on shared storage.

    ``model_dir`` defaults to a path under the checkpoint directory. Duplicate texts are all counted, and an empty
    text contributes only its end token. Empty input leaves only the unknown token, so every text has probability 1.
    """
    model_dir = model_dir or new_scratch_path(docs.sparkSession, "language-model")
    count_ngrams(docs, model_dir, order)
    return load_language_model(docs.sparkSession, model_dir)


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load the model that ``train_language_model`` wrote to ``model_dir``."""
    return LanguageModel(*open_tables(spark, model_dir))


def with_perplexity(
    docs: DataFrame, model: LanguageModel, max_mapped_bytes: int | None = None
) -> DataFrame:
    """Add each text's ``score`` (log10 probability) and per-token ``perplexity``.

    ``n_tokens`` includes the end token, so it is at least 1. ``n_known`` counts the tokens seen in training.
    ``unigram_score`` is a baseline: the log10 probability under a unigram model with add-0.5 smoothing.

    Models up to ``max_mapped_bytes`` are fully memory-mapped on every worker, which avoids a shuffle. For larger
    models, the n-grams are shuffled to the model's shards instead; see ``excerpts``. Both give identical scores.

    A null or empty text is scored as just the end token. Long texts are not truncated.
    All rows are preserved, including duplicates. Output columns overwrite input columns of the same name.
    """
    tables = model.tables
    if max_mapped_bytes is None:
        max_mapped_bytes = MAX_MOUNTED_BYTES if tables.is_mounted else MAX_COPIED_BYTES
    if model.stored_bytes > max_mapped_bytes:
        return map_by_excerpts(
            docs,
            tables,
            _SCORES_TYPE,
            lambda block_tables, texts: replace(model, tables=block_tables).score(
                texts
            ),
        )
    for name in tables.names:
        tables.share(docs.sparkSession, name)
    return map_texts(docs, _SCORES_TYPE, model.score, _CHUNK_BYTES)
