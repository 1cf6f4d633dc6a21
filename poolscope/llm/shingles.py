"""Convert texts to sets of word shingles and count the shingles exclusive to each set."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from poolscope.llm.arrays import (
    KEEP_PUNCTUATION,
    EncodedWords,
    group_indices,
    hash_rows,
    sizes_to_offsets,
    run_starts,
)
from poolscope.llm.columns import map_texts, text_of
from poolscope.llm.parcels import Columns, KeyedShuffle, bucket_count

# The two halves of the 128-bit hash that identifies a shingle set.
FINGERPRINT_COLUMNS = ["set_high", "set_low"]

# Sentinel owner for shingles that appear in more than one set.
_SHARED_OWNER = 0


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Add ``n_shingles`` and the ``FINGERPRINT_COLUMNS`` for each text's shingle set."""

    def fingerprint_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, words)
        return [[len(shingles) for shingles in sets], *_fingerprints(sets).T]

    return map_texts(
        docs,
        pa.struct({name: pa.int64() for name in ["n_shingles", *FINGERPRINT_COLUMNS]}),
        fingerprint_batch,
    )


def with_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Add ``shingles``, each text's shingle set as an array of hashes."""

    def shingle_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, words)
        offsets = sizes_to_offsets([len(shingles) for shingles in sets])
        return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]

    return map_texts(docs, pa.struct({"shingles": pa.list_(pa.int64())}), shingle_batch)


def with_exclusive_shingle_counts(
    sets: DataFrame, docs: DataFrame, words: int
) -> DataFrame:
    """Add ``n_private``, a lower bound on the shingles in no other set, to the distinct, non-empty sets of ``docs``.

    Every shingle of every text is processed. To keep the shuffle small, shingle and set hashes are truncated to a
    few more bits than are needed to count them. Hash collisions can only lower the result.
    """
    set_count, shingle_count = sets.agg(
        F.count("*"), coalesce(F.sum("n_shingles"), lit(0))
    ).first()
    shingle_mask = _bit_mask(shingle_count, spare_bits=5)
    owner_mask = _bit_mask(set_count, spare_bits=6)
    shuffle = KeyedShuffle(
        bucket_count(sets.sparkSession, shingle_count), 2, itemgetter(0)
    )

    def count_by_owner(_: int, entries: Columns) -> list[pa.RecordBatch]:
        _, owners = _resolve_owners(*entries)
        return shuffle.send(_sum_by_key(owners, owners != _SHARED_OWNER))

    def sum_counts(_: int, entries: Columns) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [column.astype(np.int64) for column in _sum_by_key(*entries)],
            ["owner", "n_private"],
        )

    shingle_owners = shuffle.send_texts(
        docs.select(text_of("text")),
        partial(_compute_shingle_owners, words, shingle_mask, owner_mask),
    )
    exclusive_counts = shuffle.receive(
        shuffle.receive(shingle_owners, count_by_owner),
        sum_counts,
        "owner BIGINT, n_private BIGINT",
    )
    joined = sets.withColumn("owner", col("set_low").bitwiseAND(owner_mask)).join(
        exclusive_counts, "owner", "left"
    )
    lower_bound = expr(
        "if(count(*) OVER (PARTITION BY owner) = 1, coalesce(n_private, 0), 0)"
    )
    return joined.withColumn("n_private", lower_bound).drop("owner")


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams (n = ``words``), lowercasing ASCII only.

    A text with fewer than ``words`` words produces a single shingle, and a text with no words produces none.
    """
    encoded = EncodedWords.of(texts, KEEP_PUNCTUATION)
    word_counts = encoded.counts()
    # Zero-pad each text so that shingles never cross text boundaries.
    shifts = (words - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(encoded.codes) + (words - 1) * len(word_counts), np.uint64)
    padded[np.arange(len(encoded.codes)) + np.repeat(shifts, word_counts)] = (
        encoded.distinct_hashes()[encoded.codes]
    )
    hashes = hash_rows(
        [padded[offset : len(padded) - words + 1 + offset] for offset in range(words)]
    )
    sizes = np.maximum(word_counts - words + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + size])
        for start, size in zip(encoded.offsets[:-1] + shifts, sizes)
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def _bit_mask(count: int, spare_bits: int) -> int:
    return (1 << min(count.bit_length() + spare_bits, 63)) - 1


def _compute_shingle_owners(
    words: int, shingle_mask: int, owner_mask: int, texts: pa.Array
) -> Columns:
    sets = shingle_sets(texts, words)
    owners = np.repeat(
        _fingerprints(sets)[:, 1] & owner_mask, [len(shingles) for shingles in sets]
    )
    return _resolve_owners(np.concatenate(sets) & shingle_mask, owners)


def _resolve_owners(shingles: np.ndarray, owners: np.ndarray) -> Columns:
    """Return each distinct shingle with its owner, or with ``_SHARED_OWNER`` if it has more than one."""
    order, starts = group_indices(shingles)
    owners = owners[order]
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return [
        shingles[order[starts]],
        np.where(min_owner == max_owner, min_owner, _SHARED_OWNER),
    ]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> Columns:
    order, starts = group_indices(keys)
    return [
        keys[order[starts]],
        np.add.reduceat(values[order], starts, dtype=np.uint64),
    ]
