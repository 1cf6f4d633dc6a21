"""Array utilities for processing batches on executors: word splitting, hashing and grouping."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target amount of text per chunk. Limits memory use, as intermediate arrays need tens of bytes per input byte.
CHUNK_BYTES = 2**20

# Byte translation tables that lowercase A-Z. The second also maps non-alphanumeric ASCII to spaces.
KEEP_PUNCTUATION = bytes(range(256)).lower()
DROP_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in KEEP_PUNCTUATION
)

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts. ``codes`` index ``distinct``; text i starts at ``offsets[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> EncodedWords:
        """Apply a byte translation table to non-null texts and split them on ASCII whitespace."""
        large_strings = texts.cast(pa.large_string())
        _, byte_offsets, data = large_strings.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64)[
            large_strings.offset : large_strings.offset + len(large_strings) + 1
        ]
        translated = (
            data[byte_offsets[0] : byte_offsets[-1]]
            .to_pybytes()
            .translate(translation_table)
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets - byte_offsets[0]),
            pa.py_buffer(translated),
        ]
        tokens = pc.ascii_split_whitespace(
            pa.Array.from_buffers(large_strings.type, len(large_strings), buffers)
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def distinct_hashes(self) -> np.ndarray:
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def iter_chunks(
    values: pa.Array, sizes: np.ndarray, chunk_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of about ``chunk_size`` each. Oversized values are never split."""
    starts = run_starts(np.cumsum(sizes.astype(np.int64) + 1) // chunk_size)
    for start, stop in pairwise([*starts, len(values)]):
        yield values[start:stop]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    return iter_chunks(texts, pc.binary_length(texts).to_numpy(), chunk_bytes)


def release_memory() -> None:
    """Release unused memory after a task. Workers are reused, and Arrow and malloc would otherwise retain freed pages."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the start offset of each group in the sorted order."""
    order = np.argsort(keys, kind="stable" if keys.itemsize <= 2 else None)
    return order, run_starts(keys[order])


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across unsigned integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes += _INCREMENT
        for multiplier in _MULTIPLIERS:
            hashes ^= hashes >> 30
            hashes *= multiplier
    return hashes ^ (hashes >> 31)
