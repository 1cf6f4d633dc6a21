"""Byte-pair encoding (BPE) merges using a segment tree.

Each byte position in a piece is a leaf that stores the rank of the pair starting there in its high bits and the
position in its low bits. Internal nodes store the minimum of their children, so the root identifies the leftmost
lowest-rank pair. A merge updates three leaves, its own and those of its active neighbours, and each update
propagates to the root. A piece of n bytes therefore takes O(n log n) steps.

Pieces of similar length are stored contiguously in one array, as a forest. Large batches are vectorised, merging
one pair in every piece per step. Small batches run the same steps with scalar operations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from poolscope.llm.arrays import sizes_to_offsets

# Sentinel for both an empty token slot and the rank of a pair that cannot be merged.
NO_MERGE = 2**31 - 1

_LOW_BITS = 2**32 - 1
_MIN_PIECES_FOR_ARRAYS = 16


class MergeTable:
    """Lookup table from token pairs to merged tokens. As in rank files, a token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._ranks = np.array([*self._merges.values(), NO_MERGE])

    def rank(self, left: int, right: int) -> int:
        return self._merges.get(left << 32 | right, NO_MERGE)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids for each piece."""
        sizes = pc.binary_length(pieces).to_numpy()
        depths = np.frexp(sizes)[1]
        merged = [pa.array([], pa.list_(pa.int32()))]
        for depth in np.unique(depths).tolist():
            # Each row is longer than its piece, so adjacent pieces are always separated by padding.
            tokens = np.full((np.count_nonzero(depths == depth), 2**depth), NO_MERGE)
            raw_bytes = np.frombuffer(
                b"".join(pieces.filter(depths == depth).to_numpy(zero_copy_only=False)),
                np.uint8,
            )
            tokens[np.arange(2**depth) < sizes[depths == depth, None]] = (
                self._byte_tokens[raw_bytes]
            )
            tokens = (
                _Forest(self, tokens.ravel(), depth).merge_all().reshape(tokens.shape)
            )
            offsets = sizes_to_offsets((tokens != NO_MERGE).sum(axis=1))
            merged.append(
                pa.ListArray.from_arrays(
                    offsets, tokens[tokens != NO_MERGE].astype(np.int32)
                )
            )
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(depths, kind="stable"))
        )


class _Forest:
    """Segment trees of equal ``depth`` in heap layout: node i has children 2i and 2i + 1, and leaves come last."""

    def __init__(self, table: MergeTable, tokens: np.ndarray, depth: int):
        self._table = table
        self._tokens = tokens
        self._depth = depth
        self._size = size = len(tokens)
        positions = np.arange(size)
        self._before = np.roll(positions, 1)
        self._after = np.roll(positions, -1)
        self._nodes = np.zeros(2 * size, np.int64)
        self._nodes[size:] = table.ranks(tokens, np.roll(tokens, -1)) << 32 | positions
        for width in (size >> height for height in range(1, depth + 1)):
            children = self._nodes[2 * width : 4 * width]
            self._nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def merge_all(self) -> np.ndarray:
        """Merge until no mergeable pairs remain and return the tokens by position."""
        num_trees = self._size >> self._depth
        if num_trees >= _MIN_PIECES_FOR_ARRAYS:
            roots = np.arange(num_trees, 2 * num_trees)
            while len(roots := roots[self._nodes[roots] >> 32 != NO_MERGE]):
                self._merge(self._nodes[roots], self._table.ranks, np.minimum)
            return self._tokens
        arrays = self._tokens, self._before, self._after, self._nodes
        self._tokens, self._before, self._after, self._nodes = map(memoryview, arrays)
        for root in range(num_trees, 2 * num_trees):
            while self._nodes[root] >> 32 != NO_MERGE:
                self._merge(self._nodes[root], self._table.rank, min)
        return arrays[0]

    def _merge(
        self, root_value: int | np.ndarray, rank_fn: Callable, min_fn: Callable
    ) -> None:
        """Merge the pair encoded in ``root_value``, which is a scalar for one tree or an array for several."""
        tokens, nodes = self._tokens, self._nodes
        token = root_value >> 32
        pos = root_value & _LOW_BITS
        removed = self._after[pos]
        prev_pos = self._before[pos]
        next_pos = self._after[removed]
        tokens[pos], tokens[removed] = token, NO_MERGE
        self._after[pos], self._before[next_pos] = next_pos, pos
        updates = (
            (prev_pos, rank_fn(tokens[prev_pos], token)),
            (pos, rank_fn(token, tokens[next_pos])),
            (removed, NO_MERGE),
        )
        for leaf, rank in updates:
            node, value = self._size + leaf, rank << 32 | leaf
            nodes[node] = value
            for _ in range(self._depth):
                node, value = node >> 1, min_fn(value, nodes[node ^ 1])
                nodes[node] = value
