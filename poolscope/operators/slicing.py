"""Detect a table's hot keys and range-partition their rows into slices of roughly equal size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from poolscope.files import TABLE_CODEC
from poolscope.session import get_shuffle_partitions, stage

# A key with at most this many rows is never worth slicing.
MIN_HOT_ROWS_SETTING = "spark.poolscope.series.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000
MAX_SLICES = 2**14
# A task can sort this many rows in memory, even after the analysis has made them five times as wide.
ROWS_PER_TASK = 800_000

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SlicingPlan:
    """The hot keys, their slice boundaries and, for large inputs, the number of ``tasks`` for non-hot keys.

    Boundaries are estimated once and embedded in the query plan as literals, so a task retried after
    executor loss assigns every row to the same slice.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    hot_hashes: Sequence[int] = ()
    cuts: Sequence[dict | None] = ()
    tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> SlicingPlan:
        """Build a plan from per-key row counts. The ``order`` columns are read only if there are hot keys."""
        row_count = df.count()
        hot_sizes = _find_hot_keys(df, key, row_count)
        num_tasks = _task_count(df.sparkSession, row_count - sum(hot_sizes.values()))
        if not hot_sizes:
            return cls(tuple(key), tuple(order), tasks=num_tasks)
        bounds = _estimate_slice_boundaries(
            df.where(_hash_is_in(key, hot_sizes)),
            [*key, *order],
            sum(hot_sizes.values()),
        )
        return cls(tuple(key), tuple(order), list(hot_sizes), bounds, num_tasks)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-hot and hot rows. The latter is None if there are no hot keys.

        Each hot row gets a ``_slice`` and a ``_copies`` count of the input rows it represents. The count is 1 unless
        the row has enough duplicates to overload a task. Hot rows are reused many times, so they are staged:
        downstream steps scan the full table only once more, for the non-hot keys.
        """
        if not self.hot_hashes:
            return self._deal(df), None
        is_hot = _hash_is_in(self.key, self.hot_hashes)
        sort_key = [*self.key, *self.order]
        hot_df = stage(
            _with_slice(df.where(is_hot), sort_key, self.cuts), "hot-rows", TABLE_CODEC
        )
        return self._deal(df.where(~is_hot)), _collapse_hot_duplicates(
            hot_df, sort_key, self.cuts
        )

    def _deal(self, non_hot_df: DataFrame) -> DataFrame:
        """Repartition by key if ``tasks`` is set, replacing the shuffle that the first per-key window would need."""
        return (
            non_hot_df.repartition(self.tasks, *self.key) if self.tasks else non_hot_df
        )


def min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def _hash_is_in(columns: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(
        f"xxhash64({', '.join(columns)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count in full waves, with up to about ``ROWS_PER_TASK`` rows per task; None if one wave suffices.

    Spark sizes tasks by compressed bytes, which gives them millions of rows and leaves most of the last wave idle.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = -(-row_count // (cores * ROWS_PER_TASK))
    return waves * cores if waves > 1 else None


def _find_hot_keys(df: DataFrame, key: Sequence[str], row_count: int) -> dict[int, int]:
    """Return row counts, by key hash, for keys that exceed the average partition size and are worth slicing.

    There are fewer such keys than partitions, which bounds what the driver collects. Slicing costs a few extra
    table scans, which pays off once a key holds an eighth of the rows, or ten times the minimum row count.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    min_rows = min_hot_rows(df.sparkSession)
    if row_count <= min_rows:
        return {}
    counts_df = df.groupBy(*key).count().where(f"count > {min_rows}")
    largest_keys = (
        counts_df.select(xxhash64(*key), "count")
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    threshold = max(row_count / num_partitions, min(row_count / 8, 10 * min_rows))
    return {key_hash: size for key_hash, size in largest_keys if size > threshold}


def _estimate_slice_boundaries(
    df: DataFrame, sort_key: Sequence[str], row_count: int
) -> list[dict | None]:
    """Return the sort key values and ``_hash`` of the boundaries that split ``df`` evenly into 2**k slices.

    Boundaries are quantiles of a sample whose size depends on the number of slices, not on the number of rows.
    """
    target_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    num_slices = 1 << (target_slices - 1).bit_length()
    sample_df = df.select(*sort_key).sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    sorted_keys = sort_array(
        collect_list(struct(*sort_key, xxhash64(*sort_key).alias("_hash")))
    )
    quantiles = f"transform(sequence(1L, {num_slices - 1}L), n -> get(places, int(n * size(places) div {num_slices})))"
    return json.loads(
        sample_df.agg(sorted_keys.alias("places"))
        .selectExpr(f"to_json({quantiles})")
        .first()[0]
    )


def _collapse_hot_duplicates(
    df: DataFrame, sort_key: Sequence[str], bounds: Sequence[dict | None]
) -> DataFrame:
    """Add ``_copies``. Duplicates spanning two boundaries would fill a slice, so collapse them to one counted row."""
    heavy_hitters = {
        bound["_hash"]
        for bound, next_bound in pairwise(bounds)
        if bound and bound == next_bound
    }
    uncollapsed_df = df.selectExpr("*", "1L AS _copies")
    if not heavy_hitters:
        return uncollapsed_df
    is_heavy_hitter = _hash_is_in(sort_key, heavy_hitters)
    return uncollapsed_df.where(~is_heavy_hitter).union(
        df.where(is_heavy_hitter).groupBy(*df.columns).count()
    )


def _with_slice(
    df: DataFrame, sort_key: Sequence[str], bounds: Sequence[dict | None]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row. Each projection is one binary search step."""
    df = df.selectExpr("*", f"struct({', '.join(sort_key)}) AS _place", "0 AS _slice")
    pivots_schema = ArrayType(df.schema["_place"].dataType)
    for level in reversed(range(len(bounds).bit_length())):
        pivots = from_json(
            lit(json.dumps(bounds[2**level - 1 :: 2 ** (level + 1)])), pivots_schema
        )
        is_at_or_after_pivot = coalesce(
            pivots[col("_slice")] <= col("_place"), lit(False)
        )
        df = df.withColumn(
            "_slice", col("_slice") * 2 + is_at_or_after_pivot.cast("int")
        )
    return df.drop("_place")
