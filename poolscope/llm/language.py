"""Language identification with a string kernel.

The kernel counts the character n-grams (lengths 1 to 4) that two texts share, normalised so that self-similarity
is 1. Kernel ridge regression fits a one-vs-rest function per language, with target 1 for that language and 0 for
the others. The Nystroem approximation restricts the basis to a few hundred landmark texts, so fitting only needs
two small matrices, which are accumulated per partition.

The kernel is an inner product of n-gram presence vectors, so the landmark vectors are multiplied by their
coefficients once, and scoring a batch of texts takes a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from poolscope.llm.arrays import DROP_PUNCTUATION
from poolscope.llm.columns import map_texts, text_of
from poolscope.operators.ranking import top_per_key
from poolscope.session import stage

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256

# N-grams are hashed to this many bits with multiplicative hashing, using the 32-bit golden ratio constant.
_NGRAM_HASH_BITS = 16
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 16
_FITTING_TASKS = 8


@dataclass(frozen=True)
class LanguageClassifier:
    """Linear classifier. ``weights`` has a row per hashed n-gram and a column per language, in sorted order."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        raw_scores = np.concatenate(
            [vectors @ self.weights for vectors in _vector_batches(texts.to_pylist())]
        )
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[raw_scores.argmax(axis=1)]
        scores = raw_scores.max(axis=1).astype(np.float64).clip(0, 1)
        return [
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, scores, 0.0),
        ]


def fit_language_classifier(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 512,
    ridge: float = 0.05,
) -> LanguageClassifier:
    """Fit on ``text`` and ``lang``, hash-sampling up to ``texts_per_language`` distinct full texts per language.

    The ``landmarks`` are selected from the sample, round-robin across languages. Rows with a null language or no
    letters are ignored. If no rows remain, the returned classifier has no languages.
    """
    sample_df = _sample_training_texts(labelled_df, texts_per_language)
    languages = tuple(
        sorted(row.lang for row in sample_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageClassifier((), np.zeros((2**_NGRAM_HASH_BITS, 0), np.float32))

    fields = pa.struct({"grams": pa.binary()})
    features_df = map_texts(
        sample_df,
        fields,
        lambda texts: [[_pack_ngram_presence(text) for text in texts.to_pylist()]],
    )
    bitmaps = [
        row.grams
        for row in features_df.orderBy("place", "lang").select("grams").take(landmarks)
    ]

    def sum_kernel_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (ngram_ids, basis), sums = _landmark_vectors(bitmaps), np.zeros(
            (len(bitmaps), len(bitmaps) + len(languages))
        )
        for batch in batches:
            vector_batches = _vector_batches(batch["text"].to_pylist())
            kernel = np.concatenate(
                [vectors[:, ngram_ids] @ basis.T for vectors in vector_batches],
                dtype=np.float64,
            )
            targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = (
        sample_df.repartition(_FITTING_TASKS)
        .mapInArrow(sum_kernel_products, "sums BINARY")
        .collect()
    )
    gram, moments = np.hsplit(
        sum(np.frombuffer(row.sums) for row in partials).reshape(len(bitmaps), -1),
        [len(bitmaps)],
    )
    ngram_ids, basis = _landmark_vectors(bitmaps)
    # Near-duplicate landmarks make the kernel matrix singular, so add a small jitter to the diagonal.
    penalty = ridge * (basis @ basis.T + 1e-3 * np.eye(len(bitmaps)))
    weights = np.zeros((2**_NGRAM_HASH_BITS, len(languages)), np.float32)
    weights[ngram_ids] = basis.T @ np.linalg.solve(gram + penalty, moments).astype(
        np.float32
    )
    return LanguageClassifier(languages, weights)


def with_language(docs_df: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its regression score ``lang_score``, clipped to [0, 1].

    Predictions use only the text. Scores are near 1 for plain prose, lower for mixed-language or very short texts,
    and near 0 for unseen scripts. Ties are broken by language sort order. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the classifier has no languages. Long texts are not truncated.
    All rows are preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    return map_texts(
        docs_df,
        pa.struct({"lang_pred": pa.string(), "lang_score": pa.float64()}),
        classifier.classify,
    )


def ngram_presence(text: str) -> np.ndarray:
    """Return a boolean vector of hashed n-grams, after lowercasing and replacing ASCII punctuation with spaces."""
    normalised = f" {text.lower()} ".encode().translate(DROP_PUNCTUATION).decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
    presence = np.zeros(2**_NGRAM_HASH_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[offset:]) * _GOLDEN_RATIO
        presence[(hashes >> (32 - _NGRAM_HASH_BITS)).astype(np.intp)] = True
    return presence


def _sample_training_texts(labelled_df: DataFrame, per_language: int) -> DataFrame:
    """Select the lowest-hash texts per language, prefiltering by approximate counts to avoid shuffling the rest."""
    valid_df = (
        labelled_df.select("lang", text_of("text").alias("text"))
        .dropna()
        .where(col("text").rlike(LETTER))
    )
    counts_df = stage(
        valid_df.groupBy("lang").agg(approx_count_distinct("text").alias("size")),
        "languages",
    )
    if counts_df.count() > MAX_LANGUAGES:
        raise ValueError(
            f"Every task holds the weights of all languages, so there may be at most {MAX_LANGUAGES}."
        )
    hashed_df = valid_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5).join(
        broadcast(counts_df), "lang"
    )
    filtered_df = hashed_df.where(
        col("draw") * col("size") <= 1.25 * per_language + 20
    ).distinct()
    return stage(
        top_per_key(filtered_df, ["lang"], ["draw"], per_language, "place").select(
            "lang", "text", "place"
        ),
        "sample",
    )


def _vector_batches(texts: Sequence[str]) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        yield _unit_vectors(
            [ngram_presence(text) for text in texts[start : start + _TEXTS_PER_BATCH]]
        )


def _unit_vectors(presence_vectors: Sequence[np.ndarray]) -> np.ndarray:
    vectors = np.array(presence_vectors, np.float32)
    vectors *= np.array(
        [[np.count_nonzero(presence) ** -0.5] for presence in presence_vectors],
        np.float32,
    )
    return vectors


def _pack_ngram_presence(text: str) -> bytes:
    return np.packbits(ngram_presence(text)).tobytes()


def _landmark_vectors(bitmaps: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ids present in any landmark, and the landmark unit vectors restricted to those ids."""
    packed = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)
    ngram_ids = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(packed)))
    return ngram_ids, _unit_vectors(
        [np.unpackbits(bitmap)[ngram_ids] for bitmap in packed]
    )
