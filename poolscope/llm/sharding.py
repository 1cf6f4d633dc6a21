"""Shuffle a corpus into shards stratified by source, using only built-in Spark functions.

Rows within a source are ordered by a seeded hash, and the k-th of n gets the fractional rank (k + phase) / n.
Sorting all rows by fractional rank interleaves the sources proportionally, so every contiguous range, and thus every
shard, matches the overall source distribution. The phase is a random per-source offset that spreads out small sources.

Neither sort runs in a single task. Each is range-partitioned into bands, which are sorted in parallel and offset by
the cumulative size of the preceding bands. The number of bands does not affect the result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from poolscope.files import write_parquet
from poolscope.operators.joins import broadcast_if_small
from poolscope.session import checkpoint, get_shuffle_partitions, stage

MAX_BANDS = 2**18

_BANDS_PER_TASK = 8
_COPIES_PER_RUN = 1024
# JSON serialization truncates timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(
    df: DataFrame,
    num_shards: int,
    strata: Sequence[str] = ("source",),
    key: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both zero-based. Shard sizes differ by at most one row.

    The order depends only on ``seed`` and the data, never on partitioning. All columns are hashed by default, so null
    or duplicate IDs cannot cause skew. If some columns uniquely identify rows, pass them as ``key`` to avoid a second
    scan of the other columns. Duplicate rows and rows with the same key are distributed like any others.

    Null is treated as its own stratum. With fewer rows than shards, some shards are empty (all, for empty input).
    Existing ``shard`` and ``slot`` columns are replaced; all others pass through regardless of name or size. The input
    is scanned twice, or three times if it has duplicates, so stage it first if it is expensive or might change.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    num_bands = min(
        _BANDS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BANDS
    )
    payload = df.drop("shard", "slot")
    row = struct(payload["*"])
    # Spark cannot hash maps or variants, so fall back to hashing those rows as JSON, which is slower.
    hash_input = (
        to_json(row, _TIMESTAMP_FORMAT_OPTIONS)
        if re.search("map<|variant", payload.schema.simpleString())
        else row
    )
    hashed = df.select(
        row.alias("row"),
        to_json(struct(*strata)).alias("stratum"),
        xxhash64(lit(seed), *(key or [hash_input])).alias("draw"),
        xxhash64(hash_input).alias("tie"),
    )
    hash_band = expr(f"floor({_hash_to_unit_interval('draw')} * {num_bands})")
    hashed, sort_keys = (
        table.withColumn("draw_band", hash_band)
        for table in _resolve_hash_collisions(hashed)
    )

    histogram = stage(_build_stratum_histogram(sort_keys, seed), "strata")
    rank = (
        col("before")
        + row_number().over(
            Window.partitionBy("stratum", "draw_band").orderBy("draw", "tie")
        )
        - 1
    )
    ranked = _with_band(
        hashed.join(histogram, ["stratum", "draw_band"]).withColumn("rank", rank),
        num_bands,
    )

    sharded = (
        ranked.select("row", "stratum", "fraction", "band")
        .join(broadcast(_band_offsets(histogram, num_bands)), "band")
        .withColumn(
            "place",
            expr(
                "start + row_number() OVER (PARTITION BY band ORDER BY fraction, stratum) - 1"
            ),
        )
        .withColumn("shard", expr(f"int(place * {num_shards} div total)"))
    )
    return sharded.selectExpr(
        "row.*",
        "shard",
        f"place - (shard * total + {num_shards - 1}) div {num_shards} AS slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    write_parquet(sharded.orderBy("shard", "slot"), output_dir, partition_by=["shard"])


def _hash_to_unit_interval(hash_expr: str) -> str:
    """Return SQL mapping a 64-bit hash monotonically to [0, 1). Using 20 bits leaves room for a rank in a double."""
    return f"(shiftright({hash_expr}, 44) / {2**20} + 0.5)"


def _resolve_hash_collisions(hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rehash rows whose ``draw`` collides. Return all rows and a cheap-to-scan table of ``stratum`` and ``draw``."""
    key = ["stratum", "draw"]
    key_counts = stage(hashed.groupBy(*key).count(), "draws")
    unique_keys, collisions = (
        key_counts.where(condition).select(*key)
        for condition in ("count = 1", "count > 1")
    )
    collision_count = collisions.count()
    if not collision_count:
        return hashed, unique_keys
    collisions = broadcast_if_small(collisions, collision_count)
    rehashed = _rehash_rows(hashed.join(collisions, key, "left_semi"))
    return hashed.join(collisions, key, "left_anti").unionByName(
        rehashed
    ), unique_keys.union(rehashed.select(*key))


def _rehash_rows(hashed: DataFrame) -> DataFrame:
    """Recompute ``draw`` from the full row and its index among its duplicates.

    Duplicates are shuffled as a single row with a count, then exploded in small chunks across many tasks.
    Spark's hash functions skip nulls, so a JSON digest is needed to identify duplicates reliably.
    """
    digest = sha2(to_json("row", _TIMESTAMP_FORMAT_OPTIONS), 256).alias("digest")
    deduped = hashed.groupBy("stratum", "draw", "tie", digest).agg(
        first("row").alias("row"), count("*").alias("n")
    )
    chunks = deduped.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {_COPIES_PER_RUN}L)) AS start"
    )
    repartitioned = checkpoint(
        chunks.repartition(
            get_shuffle_partitions(hashed.sparkSession), "digest", "start"
        )
    )
    copies = repartitioned.selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_COPIES_PER_RUN}, n) - 1)) AS copy",
    )
    return copies.selectExpr(
        "row", "stratum", "xxhash64(draw, tie, digest, copy) AS draw", "tie"
    )


def _build_stratum_histogram(sort_keys: DataFrame, seed: int) -> DataFrame:
    """Count rows per stratum and hash band, adding the offset (``before``) and the stratum's ``size`` and ``phase``."""
    return (
        sort_keys.groupBy("stratum", "draw_band")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY stratum ORDER BY draw_band) - count AS before",
            "sum(count) OVER (PARTITION BY stratum) AS size",
            f"{_hash_to_unit_interval(f'xxhash64({seed}, stratum)')} AS phase",
        )
    )


def _with_band(ranked: DataFrame, num_bands: int) -> DataFrame:
    fractional_ranks = ranked.withColumn("fraction", expr("(rank + phase) / size"))
    return fractional_ranks.withColumn("band", expr(f"floor(fraction * {num_bands})"))


def _band_offsets(histogram: DataFrame, num_bands: int) -> DataFrame:
    """Compute the global start offset of each fractional rank band from the histogram, without scanning the rows."""
    repartitioned = histogram.repartition(
        get_shuffle_partitions(histogram.sparkSession), "stratum", "draw_band"
    )
    ranks = repartitioned.selectExpr(
        "phase", "size", "explode(sequence(before, before + count - 1)) AS rank"
    )
    sizes = _with_band(ranks, num_bands).groupBy("band").count()
    return sizes.selectExpr(
        "band",
        "sum(count) OVER (ORDER BY band) - count AS start",
        "sum(count) OVER () AS total",
    )
