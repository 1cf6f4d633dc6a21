"""N-gram count tables for a Kneser-Ney language model.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. Each text is left-padded
with start symbols. A model directory contains the following tables, all with the same number of shards:

- ``words``: the count and id of each token. Frequent tokens get low ids so that n-grams compress well.
- ``1`` to ``ORDER``: the n-grams of that length. The highest order stores raw counts. Lower orders store the
  continuation count (the number of distinct preceding tokens) and four context statistics: the total count of the
  n-gram's extensions, and the number of extensions with a count of one, two, and three or more.

Each order takes one shuffle, keyed by the full n-gram so that a context is never concentrated in one task. The
task that writes a shard also emits its contributions to the next lower order. No pruning is applied.
"""

from __future__ import annotations

import copy
import json
import uuid
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from poolscope import files
from poolscope.llm.arrays import (
    KEEP_PUNCTUATION,
    EncodedWords,
    group_indices,
    hash_rows,
    downcast_unsigned,
    sizes_to_offsets,
)
from poolscope.llm.columns import text_of
from poolscope.llm.hash_tables import MappedTable, serialize_shard, write_file
from poolscope.llm.parcels import (
    Columns,
    KeyedShuffle,
    bucket_count,
    prompt_shuffle_cleanup,
)

WORDS = "words"
# Maximum number of values per entry: one count and four context statistics.
MAX_ORDER = 5

_SUMMARY_STATS = ("bytes", "entries", "total", "n1", "n2", "n3", "n4")
# Out-of-vocabulary tokens map to id 0. Words never contain a newline, so it is safe to use as the end token.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_BYTES_PER_TOKEN = 6
# Larger blocks allow more map-side aggregation of n-grams before the shuffle.
_BLOCK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. Text i starts at ``offsets[i]``; ``counts`` holds each token's training count.

    ``stream`` holds the token ids at the indices in ``places``, with start symbols before each text.
    """

    offsets: np.ndarray
    counts: np.ndarray
    stream: np.ndarray
    places: np.ndarray


class NgramTables:
    """Executor-side access to a model's tables.

    Tables on a shared mount (a ``file:`` URI) are memory-mapped in place. For other storage, Spark first copies
    each table to the executors, so table names include a ``suffix`` to avoid collisions between models.
    """

    def __init__(self, uri: str, suffix: str, order: int, shards: int):
        self.uri = uri
        self.suffix = suffix
        self.order = order
        self.shards = shards
        self.names = [WORDS, *map(str, range(1, order + 1))]
        self._mount = _mount_of(uri)
        self._mapped: dict[str, MappedTable] = {}

    @property
    def is_mounted(self) -> bool:
        return self._mount is not None

    def location(self, name: str) -> str:
        return f"{self.uri}/{name}-{self.suffix}"

    def share(self, spark: SparkSession, name: str) -> None:
        """Distribute a completed table to the executors, unless it is on a shared mount."""
        if not self.is_mounted:
            spark.sparkContext.addFile(self.location(name), recursive=True)

    def width(self, name: str) -> int:
        """Return the number of value columns in a table."""
        return {WORDS: 2, str(self.order): 1}.get(name, MAX_ORDER)

    def in_place(self, name: str) -> MappedTable:
        """Open a table at its source, without needing ``share``. Unless mounted, limit lookups to a few shards."""
        if self.is_mounted:
            return self._local(name)
        return MappedTable.at_uri(self.location(name), self.shards, self.width(name))

    def using(self, mapped_tables: dict[str, MappedTable]) -> NgramTables:
        """Return a shallow copy that uses ``mapped_tables`` for lookups."""
        tables = copy.copy(self)
        tables._mapped = mapped_tables
        return tables

    def tokens(self, texts: pa.Array) -> Tokens:
        hashes, codes, sizes = _encode_tokens(texts)
        counts, ids = self._table(WORDS).get(hashes).T
        padding = self.order - 1
        positions = np.arange(len(codes)) + np.repeat(
            padding * np.arange(1, len(texts) + 1), sizes
        )
        stream = np.full(len(codes) + padding * len(texts), _START_ID)
        stream[positions] = ids[codes]
        return Tokens(
            sizes_to_offsets(sizes), counts[codes], downcast_unsigned(stream), positions
        )

    def figures(self, stream: np.ndarray, length: int) -> np.ndarray:
        """Return one row per stream position, with the statistics of the ``length``-gram ending there."""
        return self._table(str(length)).get(ngram_keys(stream, length))

    def write_shard(
        self, name: str, shard: int, keys: np.ndarray, value_columns: Columns
    ) -> None:
        content = serialize_shard(keys, value_columns, whole_keys=name == WORDS)
        counts = value_columns[0]
        write_file(f"{self.location(name)}/{shard}.arrow", content)
        sums = [
            int(values.sum())
            for values in (
                counts > 0,
                counts,
                *(counts == count for count in (1, 2, 3, 4)),
            )
        ]
        summary = {
            "name": name,
            **dict(zip(_SUMMARY_STATS, [content.size, *sums], strict=True)),
        }
        write_file(
            f"{self.uri}/summaries/{name}-{shard}.json", json.dumps(summary).encode()
        )

    def _table(self, name: str) -> MappedTable:
        if name not in self._mapped:
            self._mapped[name] = self._local(name)
        return self._mapped[name]

    def _local(self, name: str) -> MappedTable:
        folder = f"{self._mount or SparkFiles.getRootDirectory()}/{name}-{self.suffix}"
        return MappedTable.in_folder(folder, self.shards, self.width(name))


def token_keys(texts: pa.Array) -> np.ndarray:
    """Return the ``words`` table lookup keys for the distinct tokens in ``texts``."""
    return _encode_tokens(texts)[0]


def ngram_keys(stream: np.ndarray, length: int) -> np.ndarray:
    """Return the hash key of the ``length``-gram ending at each position in a stream of token ids."""
    return hash_rows([np.roll(stream, lag) for lag in reversed(range(length))])


def token_buckets(texts: DataFrame, share: float = 1) -> int:
    """Estimate the bucket count for one entry per token in the ``text`` column, or a fraction ``share`` of them."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return bucket_count(
        texts.sparkSession, int(share * total_bytes) // _BYTES_PER_TOKEN
    )


def count_ngrams(docs_df: DataFrame, folder: str, order: int) -> None:
    """Write n-gram tables to a new folder on shared storage. The settings file is written last, as a commit marker."""
    spark = docs_df.sparkSession
    texts_df = docs_df.select(text_of("text").alias("text"))
    if order < 1:
        raise ValueError(f"An n-gram has at least one token, not {order}.")
    if files.glob(spark, f"{folder}/*"):
        raise FileExistsError(folder)
    num_shards = token_buckets(texts_df)
    tables = NgramTables(
        files.make_folder(spark, folder), uuid.uuid4().hex, order, num_shards
    )
    for location in [f"{tables.uri}/summaries", *map(tables.location, tables.names)]:
        files.make_folder(spark, location)

    shuffle = KeyedShuffle(num_shards, 2, itemgetter(0))
    _run_job(
        shuffle.receive(
            shuffle.send_texts(texts_df, _count_words, _BLOCK_BYTES),
            partial(_write_word_shard, tables),
        )
    )
    tables.share(spark, WORDS)

    packed_df = _ngram_shuffle(tables, order).send_texts(
        texts_df, partial(_count_highest_order_ngrams, tables), _BLOCK_BYTES
    )
    for length in range(order, 0, -1):
        packed_df = _ngram_shuffle(tables, length).receive(
            packed_df, partial(_write_ngram_shard, tables, length)
        )
    _run_job(packed_df)
    settings = {"suffix": tables.suffix, "order": order, "shards": num_shards}
    write_file(f"{tables.uri}/settings.json", json.dumps(settings).encode())


def open_tables(
    spark: SparkSession, folder: str
) -> tuple[NgramTables, dict[str, dict[str, int]]]:
    """Return a folder's tables and their stats: ``bytes``, ``entries``, ``total`` count and counts of counts 1 to 4."""
    settings = spark.read.json(f"{folder}/settings.json").first()
    tables = NgramTables(files.make_folder(spark, folder), **settings.asDict())
    schema = ", ".join(["name STRING", *(f"{stat} BIGINT" for stat in _SUMMARY_STATS)])
    stats_df = (
        spark.read.schema(schema)
        .json(f"{tables.uri}/summaries")
        .groupBy("name")
        .sum(*_SUMMARY_STATS)
    )
    return tables, {
        name: dict(zip(_SUMMARY_STATS, stats)) for name, *stats in stats_df.collect()
    }


def _mount_of(uri: str) -> str | None:
    return (
        f"/{uri.removeprefix('file:').lstrip('/')}" if uri.startswith("file:") else None
    )


def _run_job(df: DataFrame) -> None:
    with prompt_shuffle_cleanup(df.sparkSession):
        df.write.format("noop").mode("append").save()


def _encode_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    words = EncodedWords.of(texts, KEEP_PUNCTUATION)
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return np.append(words.distinct_hashes(), _END_HASH), codes, words.counts() + 1


def _count_words(texts: pa.Array) -> Columns:
    hashes, codes, _ = _encode_tokens(texts)
    return [hashes, np.bincount(codes, minlength=len(hashes))]


def _write_word_shard(
    tables: NgramTables, shard: int, entries: Columns
) -> list[pa.RecordBatch]:
    sort_idx, starts = group_indices(entries[0])
    counts = np.add.reduceat(entries[1][sort_idx], starts, dtype=np.uint64)
    ids = np.zeros(len(counts), np.uint64)
    ids[np.argsort(counts, kind="stable")[::-1]] = (
        _FIRST_WORD_ID + shard + tables.shards * np.arange(len(counts))
    )
    tables.write_shard(WORDS, shard, entries[0][sort_idx[starts]], [counts, ids])
    return []


def _ngram_shuffle(tables: NgramTables, length: int) -> KeyedShuffle:
    """Build a shuffle keyed by n-gram. Each entry holds the n-gram's token ids followed by its statistics."""
    return KeyedShuffle(
        tables.shards,
        length + tables.width(str(length)),
        lambda entries: hash_rows(entries[:length]),
    )


def _merge_entries(entries: Columns, length: int) -> Columns:
    """Group entries by n-gram and sum their statistics. The result is sorted by hash."""
    sort_idx, starts = group_indices(hash_rows(entries[:length]))
    sums = [
        downcast_unsigned(np.add.reduceat(stat[sort_idx], starts, dtype=np.uint64))
        for stat in entries[length:]
    ]
    return [*(ids[sort_idx[starts]] for ids in entries[:length]), *sums]


def _count_highest_order_ngrams(tables: NgramTables, texts: pa.Array) -> Columns:
    tokens = tables.tokens(texts)
    ids = [tokens.stream[tokens.places - lag] for lag in reversed(range(tables.order))]
    return _merge_entries([*ids, np.ones(len(tokens.places), np.uint8)], tables.order)


def _write_ngram_shard(
    tables: NgramTables, length: int, shard: int, entries: Columns
) -> list[pa.RecordBatch]:
    """Write a shard, then emit a continuation count for each n-gram's suffix and context statistics for its prefix."""
    merged = _merge_entries(entries, length)
    ids, counts = merged[:length], merged[length]
    tables.write_shard(str(length), shard, hash_rows(ids), merged[length:])
    if length == 1:
        return []
    observed, n1, n2, n3_plus = (
        mask.view(np.uint8)
        for mask in (counts > 0, counts == 1, counts == 2, counts > 2)
    )
    zeros = np.zeros_like(observed)
    suffixes = [*ids[1:], observed, *[zeros] * (MAX_ORDER - 1)]
    contexts = [*ids[:-1], zeros, counts, n1, n2, n3_plus]
    shuffle = _ngram_shuffle(tables, length - 1)
    return [
        batch
        for columns in (suffixes, contexts)
        for batch in shuffle.send(_merge_entries(columns, length - 1))
    ]
