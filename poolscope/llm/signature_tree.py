"""Similarity join over a bounded number of sets, using a synchronized traversal of two signature trees.

Each leaf stores one set as a bitmap. Each internal node stores the OR of its children's bitmaps and their size range.
The overlap of any two sets under a pair of nodes is bounded by the nodes' common bits and by the size of either
set, so most node pairs are pruned along with their subtrees. Each token has a dedicated bit, which makes the bound
exact at the leaves, so the remaining pairs need no verification step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from poolscope.llm.arrays import group_indices

FAN_OUT = 4

# Approximate batch size for bitmap comparisons, in 64-bit words.
_STEP_WORDS = 2**18


@dataclass(frozen=True)
class Level:
    """The nodes at one level of a tree. The children of node i start at index ``FAN_OUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Level:
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


class SignatureTree:
    """A signature tree over one or more sets. Pruning is most effective when similar sets are adjacent."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        self.levels = [Level(bitmaps, sizes, sizes)]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def join(self, other: SignatureTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf pairs with a Jaccard similarity of at least ``percent``. A self-join returns each pair once."""
        left = right = np.zeros(1, np.int64)
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        for height in reversed(range(max(len(self.levels), len(other.levels)))):
            left_level = self._level(height)
            right_level = other._level(height)
            left = (FAN_OUT * left[:, None] + left_offsets).ravel()
            right = (FAN_OUT * right[:, None] + right_offsets).ravel()
            is_valid = (left < len(left_level.bitmaps)) & (
                right < len(right_level.bitmaps)
            )
            if other is self:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]
            max_overlap = np.minimum(
                left_level.largest[left], right_level.largest[right]
            )
            max_overlap = np.minimum(
                max_overlap,
                count_common_bits(left_level.bitmaps, left, right_level.bitmaps, right),
            )
            is_candidate = 100 * max_overlap >= percent * (
                left_level.smallest[left] + right_level.smallest[right] - max_overlap
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return left, right

    def _level(self, height: int) -> Level:
        """Return the level at ``height``, clamped to the root so that trees of different heights can be joined."""
        return self.levels[min(height, len(self.levels) - 1)]


def token_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build one bitmap per set, with a bit for each token that appears in at least two of the sets."""
    order, starts = group_indices(sets.flatten().to_numpy())
    counts = np.diff(starts, append=len(order))
    set_indices = np.repeat(np.arange(len(sets)), pc.list_value_length(sets))[
        order[np.repeat(counts > 1, counts)]
    ]
    shared_counts = counts[counts > 1]
    bits = np.repeat(np.arange(len(shared_counts), dtype=np.uint64), shared_counts)
    num_words = len(shared_counts) // 64 + 1
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    np.add.at(
        bitmaps,
        set_indices * num_words + (bits >> 6).astype(np.int64),
        np.uint64(1) << (bits & 63),
    )
    return bitmaps.reshape(len(sets), num_words)


def count_common_bits(
    left_bitmaps: np.ndarray,
    left: np.ndarray,
    right_bitmaps: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the bits set in both ``left_bitmaps[left[i]]`` and ``right_bitmaps[right[i]]`` for each i."""
    counts = np.zeros(len(left), np.int64)
    batch_size = max(1, _STEP_WORDS // left_bitmaps.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left_bitmaps[left[batch]] & right_bitmaps[right[batch]]
        ).sum(axis=1)
    return counts
