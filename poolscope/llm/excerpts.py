"""Shuffle-based lookups in n-gram tables that are too large to memory-map on every worker.

Distinct texts are hash-partitioned into blocks. Each block sends its keys to the shards that own them and receives
an *excerpt* of each table, containing only the requested entries. There are two lookup rounds: words, then n-grams
of word ids. A task therefore holds one shard or one block at a time, and no table is broadcast to all executors.

Requests and responses are many times larger than the source texts, so texts are processed in sequential waves,
and each wave's shuffle files are cleaned up before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from poolscope.llm.arrays import group_indices, iter_text_chunks
from poolscope.llm.columns import join_by_text, text_digest, text_of
from poolscope.llm.hash_tables import MappedTable, serialize_shard
from poolscope.llm.ngram_counts import (
    MAX_ORDER,
    WORDS,
    NgramTables,
    ngram_keys,
    token_buckets,
    token_keys,
)
from poolscope.llm.parcels import (
    MAX_TASKS,
    SHUFFLE_BATCH_SCHEMA,
    Columns,
    KeyedShuffle,
    prompt_shuffle_cleanup,
)
from poolscope.session import stage

WAVES = 8

_EXCERPT_DDL = "block BIGINT, name STRING, content BINARY"

_Compute = Callable[[NgramTables, pa.Array], list]
# Per-block callback. Takes the block id, its rows and tables backed by the excerpts fetched so far.
_BlockStep = Callable[[int, pa.Table, NgramTables], Iterator[pa.RecordBatch]]


def map_by_excerpts(
    docs: DataFrame, tables: NgramTables, fields: pa.StructType, compute: _Compute
) -> DataFrame:
    """Apply ``compute`` like ``map_texts``, also passing it tables that contain every entry its texts can look up."""
    texts_df = docs.select(text_of("text").alias("text"))
    exchange = _LookupExchange(tables, token_buckets(texts_df, share=1 / WAVES))
    wave_dfs = (
        texts_df.where(pmod(F.hash("text"), lit(WAVES)) == wave)
        for wave in range(WAVES)
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        result_dfs = [
            stage(_compute_distinct_texts(df, exchange, fields, compute), "looked-up")
            for df in wave_dfs
        ]
    return join_by_text(docs, reduce(DataFrame.union, result_dfs))


def _compute_distinct_texts(
    texts_df: DataFrame,
    exchange: _LookupExchange,
    fields: pa.StructType,
    compute: _Compute,
) -> DataFrame:
    """Return the ``digest`` and computed ``fields`` for each distinct text."""
    spark = texts_df.sparkSession
    tables = exchange.tables
    distinct_df = texts_df.distinct().withColumn(
        "block", pmod(xxhash64("text"), lit(exchange.blocks))
    )
    blocks_df = distinct_df.repartition(
        min(exchange.blocks, MAX_TASKS), "block"
    ).withColumn("digest", text_digest())
    result_schema = pa.schema([("digest", pa.binary()), *fields])

    def map_blocks(
        excerpts_df: DataFrame, step: _BlockStep, schema: pa.Schema
    ) -> DataFrame:
        def process_block(
            key: tuple[pa.Scalar, ...], rows: pa.Table, excerpts: pa.Table
        ) -> pa.Table:
            return pa.Table.from_batches(
                step(key[0].as_py(), rows, _tables_from_excerpts(tables, excerpts)),
                schema,
            )

        return (
            blocks_df.groupBy("block")
            .cogroup(excerpts_df.groupBy("block"))
            .applyInArrow(process_block, from_arrow_schema(schema))
        )

    def compute_results(
        _: int, rows: pa.Table, block_tables: NgramTables
    ) -> Iterator[pa.RecordBatch]:
        digests = rows["digest"].combine_chunks()
        for chunk in iter_text_chunks(rows["text"].combine_chunks()):
            yield pa.record_batch(
                [digests[: len(chunk)], *compute(block_tables, chunk)],
                schema=result_schema,
            )
            digests = digests[len(chunk) :]

    words_df = exchange.excerpts(
        map_blocks(
            spark.createDataFrame([], _EXCERPT_DDL),
            exchange.ask_words,
            SHUFFLE_BATCH_SCHEMA,
        )
    )
    ngrams_df = exchange.excerpts(
        map_blocks(words_df, exchange.ask_ngrams, SHUFFLE_BATCH_SCHEMA)
    )
    return map_blocks(words_df.union(ngrams_df), compute_results, result_schema)


@dataclass(frozen=True)
class _LookupExchange:
    """Routes lookups between blocks and shards. A request is (key, block id, table id); a response adds the key's counts."""

    tables: NgramTables
    blocks: int

    def ask_words(
        self, block: int, rows: pa.Table, _: NgramTables
    ) -> Iterator[pa.RecordBatch]:
        yield from self._ask(block, WORDS, token_keys(rows["text"].combine_chunks()))

    def ask_ngrams(
        self, block: int, rows: pa.Table, block_tables: NgramTables
    ) -> Iterator[pa.RecordBatch]:
        stream = block_tables.tokens(rows["text"].combine_chunks()).stream
        for length in range(1, self.tables.order + 1):
            yield from self._ask(block, str(length), ngram_keys(stream, length))

    def excerpts(self, requests_df: DataFrame) -> DataFrame:
        """Resolve lookup requests into one excerpt row per (block, table) pair with at least one match."""
        responses_df = self._to_shards().receive(requests_df, self._answer)
        return self._to_blocks().receive(responses_df, self._bind, _EXCERPT_DDL)

    def _to_shards(self) -> KeyedShuffle:
        """Build the request shuffle. If blocks outnumber shards, salt each shard across tasks to limit per-task load."""
        n_shards = np.uint64(self.tables.shards)
        n_salts = np.uint64(-(-self.blocks // self.tables.shards))
        return KeyedShuffle(
            int(n_shards * n_salts),
            3,
            lambda columns: columns[0] % n_shards + n_shards * (columns[1] % n_salts),
        )

    def _to_blocks(self) -> KeyedShuffle:
        return KeyedShuffle(self.blocks, 3 + MAX_ORDER, itemgetter(1))

    def _ask(self, block: int, name: str, keys: np.ndarray) -> list[pa.RecordBatch]:
        sort_order, group_starts = group_indices(keys)
        id_columns = (
            np.full(len(group_starts), value, np.uint32)
            for value in (block, self.tables.names.index(name))
        )
        return self._to_shards().send([keys[sort_order[group_starts]], *id_columns])

    def _answer(self, _: int, requests: Columns) -> Iterator[pa.RecordBatch]:
        for table_id, name in enumerate(self.tables.names):
            table_requests = [column[requests[2] == table_id] for column in requests]
            counts = self.tables.in_place(name).get(table_requests[0].astype(np.uint64))
            is_found = counts.any(axis=1)
            padding = [np.zeros(len(counts), np.uint8)] * (MAX_ORDER - counts.shape[1])
            yield from self._to_blocks().send(
                [column[is_found] for column in (*table_requests, *counts.T, *padding)]
            )

    def _bind(self, block: int, responses: Columns) -> Iterator[pa.RecordBatch]:
        keys, _, table_ids, *counts = responses
        sort_order = np.argsort(keys)
        for table_id in np.unique(table_ids):
            name, row_indices = (
                self.tables.names[table_id],
                sort_order[table_ids[sort_order] == table_id],
            )
            columns = [
                column[row_indices] for column in counts[: self.tables.width(name)]
            ]
            content = serialize_shard(
                keys[row_indices].astype(np.uint64), columns, whole_keys=True
            )
            yield pa.record_batch(
                {"block": [block], "name": [name], "content": [content.to_pybytes()]}
            )


def _tables_from_excerpts(tables: NgramTables, excerpts: pa.Table) -> NgramTables:
    """Build n-gram tables from one block's excerpts. Tables without an excerpt are empty."""
    content_by_name = dict(
        zip(excerpts["name"].to_pylist(), excerpts["content"].to_pylist())
    )
    empty_shard = serialize_shard(
        np.zeros(0, np.uint64), [np.zeros(0, np.uint8)], whole_keys=True
    )

    def open_excerpt(name: str, _: int) -> pa.NativeFile:
        return pa.BufferReader(content_by_name.get(name, empty_shard))

    mapped_tables = {
        name: MappedTable(partial(open_excerpt, name), 1, tables.width(name))
        for name in tables.names
    }
    return tables.using(mapped_tables)
