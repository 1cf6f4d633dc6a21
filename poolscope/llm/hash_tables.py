"""Count tables keyed by 64-bit hash, stored as sorted arrays that tasks write in parallel and later memory-map.

A table is sharded across Arrow files by key modulo the shard count. Since the keys are sorted, their leading
bits are replaced by a small ``directory`` of prefix offsets, and only the next 32 bits are stored as a ``tag``.
This gives lookups a false positive rate of about 1 in 300 million, unless the table stores full keys.
Count combinations have low cardinality, so they are dictionary-encoded and each entry stores only a ``code``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from poolscope.llm.arrays import group_indices, hash_rows, downcast_unsigned

_KEYS_PER_PREFIX = 16


def serialize_shard(
    keys: np.ndarray, counts: Sequence[np.ndarray], whole_keys: bool
) -> pa.Buffer:
    """Serialize one shard's sorted, distinct keys and unsigned count columns in the Arrow IPC file format."""
    prefix_bits = max(len(keys) // _KEYS_PER_PREFIX, 1).bit_length()
    sort_order, group_starts = group_indices(hash_rows(counts))
    codes = np.zeros(len(keys), np.int64)
    codes[sort_order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(keys))
    )
    arrays = {
        "directory": downcast_unsigned(
            np.searchsorted(
                keys >> (64 - prefix_bits),
                np.arange(2**prefix_bits + 1, dtype=np.uint64),
            )
        ),
        "tags": _tags(keys, prefix_bits, whole_keys),
        "codes": downcast_unsigned(codes),
        "combinations": downcast_unsigned(
            np.column_stack(
                [column[sort_order[group_starts]] for column in counts]
            ).ravel()
        ),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def write_file(uri: str, content: bytes | pa.Buffer) -> None:
    """Write from a task to a unique temporary path, then rename. Task retries write the same bytes, so are idempotent."""
    file_system, path = _resolve_uri(uri)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


class MappedTable:
    """A count table that opens each shard lazily on first lookup."""

    def __init__(
        self, open_shard: Callable[[int], pa.NativeFile], shards: int, width: int
    ):
        self._open_shard = open_shard
        self._shards = shards
        self._width = width
        self._mapped: dict[int, list[np.ndarray]] = {}

    @classmethod
    def in_folder(cls, table_dir: str, shards: int, width: int) -> MappedTable:
        """Memory-map a table on the local file system. Only the pages accessed by lookups are read."""
        return cls(
            lambda shard_id: pa.memory_map(f"{table_dir}/{shard_id}.arrow"),
            shards,
            width,
        )

    @classmethod
    def at_uri(cls, uri: str, shards: int, width: int) -> MappedTable:
        """Open a table on storage that cannot be memory-mapped. Each accessed shard is read into memory."""

        def open_shard(shard_id: int) -> pa.NativeFile:
            file_system, path = _resolve_uri(f"{uri}/{shard_id}.arrow")
            return file_system.open_input_file(path)

        return cls(open_shard, shards, width)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return one row of counts per key, with zeros for missing keys."""
        counts = np.zeros((len(keys), self._width), np.int64)
        shard_ids = downcast_unsigned(keys % self._shards)
        sort_order, group_starts = group_indices(shard_ids)
        for start, stop in pairwise([*group_starts, len(keys)]):
            key_indices = sort_order[start:stop]
            directory, tags, codes, combinations = self._shard(
                int(shard_ids[key_indices[0]])
            )
            if len(tags):
                is_present, positions = _search(directory, tags, keys[key_indices])
                counts[key_indices[is_present]] = combinations.reshape(
                    -1, self._width
                ).take(codes[positions], axis=0)
        return counts

    def _shard(self, shard_id: int) -> list[np.ndarray]:
        if shard_id not in self._mapped:
            with self._open_shard(shard_id) as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._mapped[shard_id] = [
                column.values.to_numpy() for column in batch.columns
            ]
        return self._mapped[shard_id]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _tags(keys: np.ndarray, prefix_bits: int, whole_keys: bool) -> np.ndarray:
    return keys if whole_keys else (keys >> (32 - prefix_bits)).astype(np.uint32)


def _search(
    directory: np.ndarray, tags: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised binary search over the tags in each key's prefix range. Return a match mask and match positions."""
    prefix_bits = (len(directory) - 1).bit_length() - 1
    prefixes = (keys >> (64 - prefix_bits)).astype(np.intp)
    target_tags = _tags(keys, prefix_bits, tags.dtype == np.uint64)
    positions = directory[prefixes].astype(np.intp)
    ends = directory[prefixes + 1].astype(np.intp)
    for level in reversed(range(int((ends - positions).max()).bit_length())):
        probes = positions + (2**level - 1)
        positions += (
            (probes < ends) & (tags.take(probes, mode="clip") < target_tags)
        ) * 2**level
    is_present = (positions < ends) & (tags.take(positions, mode="clip") == target_tags)
    return is_present, positions[is_present]
