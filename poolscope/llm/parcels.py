"""Shuffle n-grams as compressed binary payloads instead of individual rows.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be several times larger than the
text. Instead, each task pre-aggregates the n-grams in a block of texts and packs those that hash to the same
bucket into one binary value. This also limits skew: even a very frequent n-gram is sent only once per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    downcast_unsigned,
    sizes_to_offsets,
    release_memory,
    run_starts,
    iter_text_chunks,
)

SHUFFLE_BATCH_DDL = "address BIGINT, item_sizes BINARY, payload BINARY"
SHUFFLE_BATCH_SCHEMA = pa.schema(
    {"address": pa.int64(), "item_sizes": pa.binary(), "payload": pa.binary()}
)
# A bucket or text block of this size uses about 100 MB of task memory.
BUCKET_ENTRIES = 1_000_000
BLOCK_BYTES = 3 * 2**20
MAX_TASKS = 2**17

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = list[np.ndarray]
Consumer = Callable[[int, Columns], Iterable[pa.RecordBatch]]


def bucket_count(spark: SparkSession, num_entries: int) -> int:
    """Return a bucket count large enough to fit each bucket in task memory and use all cores."""
    return max(-(-num_entries // BUCKET_ENTRIES), spark.sparkContext.defaultParallelism)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


@dataclass(frozen=True)
class KeyedShuffle:
    """Partitions entries into buckets by ``key``. An entry is a row of ``width`` unsigned integers.

    Each block is split into at most ``fan_out`` payloads so that they stay large enough to compress well. If there
    are more buckets than that, entries go through multiple shuffle stages, each narrowing the bucket range.
    """

    buckets: int
    width: int
    key: Callable[[Columns], np.ndarray]
    fan_out: int = 1024

    def send(self, entries: Columns) -> list[pa.RecordBatch]:
        """Pack entries into payloads for the first shuffle stage. Runs inside a task."""
        return self._pack(self._strides()[0], entries)

    def send_texts(
        self,
        texts_df: DataFrame,
        extract: Callable[[pa.Array], Columns],
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Apply ``extract`` to each block of a non-null text column and pack the entries into payloads."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in iter_text_chunks(batch.column(0), block_bytes):
                    yield from self.send(extract(block))
            release_memory()

        return texts_df.mapInArrow(pack_partition, SHUFFLE_BATCH_DDL)

    def receive(
        self, packed_df: DataFrame, consumer: Consumer, schema: str = SHUFFLE_BATCH_DDL
    ) -> DataFrame:
        """Shuffle the payloads and apply ``consumer`` to each bucket's id and entries, including empty buckets."""
        for stride in self._strides()[1:]:
            packed_df = self._per_address(
                packed_df, partial(self._forward, stride), SHUFFLE_BATCH_DDL
            )
        placeholders_df = packed_df.sparkSession.range(
            self.buckets, numPartitions=1
        ).selectExpr("id", "X''", "X''")
        return self._per_address(packed_df.union(placeholders_df), consumer, schema)

    def _strides(self) -> list[int]:
        """Return the number of consecutive buckets that share a payload at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _forward(self, stride: int, _: int, entries: Columns) -> list[pa.RecordBatch]:
        return self._pack(stride, entries)

    def _per_address(
        self, packed_df: DataFrame, consumer: Consumer, schema: str
    ) -> DataFrame:
        def consume_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for address, bucket_rows in groupby(rows, lambda row: row["address"]):
                yield from consumer(address, self._unpack(bucket_rows))
            release_memory()

        num_partitions = min(self.buckets, MAX_TASKS)
        partitioned_df = packed_df.repartitionById(
            num_partitions, (F.col("address") % num_partitions).cast("int")
        )
        return partitioned_df.sortWithinPartitions("address").mapInArrow(
            consume_partition, schema
        )

    def _pack(self, stride: int, entries: Columns) -> list[pa.RecordBatch]:
        """Compress entries into one payload per bucket range, sorted and delta-encoded on the first column.

        Values are split into byte planes (all first bytes, then all second bytes) because high bytes compress well.
        """
        if not len(entries[0]):
            return []
        range_ids = downcast_unsigned(
            self.key(entries).astype(np.uint64, copy=False) % self.buckets // stride
        )
        sort_idx = np.argsort(downcast_unsigned(entries[0]))
        sort_idx = sort_idx[np.argsort(range_ids[sort_idx], kind="stable")]
        starts, (first_col, *other_cols) = run_starts(range_ids[sort_idx]), (
            downcast_unsigned(col)[sort_idx] for col in entries
        )
        deltas = np.diff(first_col, prepend=first_col[:1])
        deltas[starts] = first_col[starts]
        columns = [deltas, *other_cols]
        planes = np.stack(
            [plane for col in columns for plane in col[:, None].view(np.uint8).T]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            compressor.compress(planes[:, start:end].tobytes())
            for start, end in pairwise([*starts, len(sort_idx)])
        ]
        addresses = [
            first_bucket
            + xxhash.xxh3_64_intdigest(payload)
            % min(stride, self.buckets - first_bucket)
            for first_bucket, payload in zip(
                (stride * int(range_id) for range_id in range_ids[sort_idx[starts]]),
                payloads,
            )
        ]
        item_sizes = [bytes(col.itemsize for col in columns)] * len(payloads)
        return [
            pa.record_batch(
                {"address": addresses, "item_sizes": item_sizes, "payload": payloads}
            )
        ]

    def _unpack(self, rows: Iterable[dict]) -> Columns:
        """Decode payloads into columns in a deterministic order, so that task retries produce identical output."""
        planes_by_layout = defaultdict(list)
        decompressor = zstandard.ZstdDecompressor()
        for item_sizes, payload in sorted(
            (row["item_sizes"], row["payload"]) for row in rows if row["payload"]
        ):
            planes = np.frombuffer(decompressor.decompress(payload), np.uint8)
            planes_by_layout[item_sizes].append(planes.reshape(sum(item_sizes), -1))
        columns = [[np.zeros(0, np.uint8)] for _ in range(self.width)]
        for item_sizes, chunks in planes_by_layout.items():
            planes = np.concatenate(chunks, axis=1)
            for col, (start, end) in zip(
                columns, pairwise(sizes_to_offsets(list(item_sizes))), strict=True
            ):
                col.append(
                    np.stack(planes[start:end], axis=1).view(f"u{end - start}").ravel()
                )
            for deltas in np.split(
                columns[0][-1],
                sizes_to_offsets([chunk.shape[1] for chunk in chunks])[1:-1],
            ):
                np.cumsum(deltas, dtype=deltas.dtype, out=deltas)
        return [np.concatenate(chunks) for chunks in columns]
