"""Skew-safe per-group deduplication, ranking and medians that never send a large group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, max_by, min_by, struct

from poolscope.operators.joins import lookup_join
from poolscope.operators.series import Series, total
from poolscope.session import checkpoint


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in ascending ``order``. Null keys are grouped together."""
    return _pick_per_key(rows, key, order, min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key in ascending ``order``. Null keys are grouped together."""
    return _pick_per_key(rows, key, order, max_by)


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in the column ``name``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(name, row_number).where(col(name) <= limit)


def number_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key, or across the table if ``key`` is empty.

    ``order`` contains SQL expressions, sorted ascending, that must uniquely order the rows of each key.
    """
    sort_columns = {
        f"_order_{index}": expr(expression) for index, expression in enumerate(order)
    }
    prepared_df = checkpoint(rows.withColumns({"_table": lit(0), **sort_columns}))
    series = Series.of(
        prepared_df, key or ["_table"], list(sort_columns), has_copies=False
    )
    numbered = series.scan(_before=total("1")).with_columns(**{name: "_before + 1"})
    return numbered.rows().drop("_table", "_before", *sort_columns)


def with_group_size(rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Add the size of each row's group. Unlike a window, a join lets Spark split a skewed group."""
    return lookup_join(rows, rows.groupBy(*key).agg(count("*").alias(name)), key)


def exact_medians(rows: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Return the exact ``median`` and non-null ``count`` of ``value_column`` per key.

    Avoids Spark's built-in ``median``, which holds all of a group's values in one task's memory.
    """
    counts_df = checkpoint(
        rows.where(col(value_column).isNotNull()).groupBy(*key, value_column).count()
    )
    sizes_df = counts_df.groupBy(*key).agg(F.sum("count").alias("size"))
    ranked_df = (
        Series.of(counts_df, key, [value_column], has_copies=False)
        .scan(below=total("count"))
        .rows()
    )
    middle_df = lookup_join(ranked_df, sizes_df, key).where(
        "2 * below <= size AND 2 * (below + count) >= size"
    )
    return middle_df.groupBy(*key).agg(
        avg(value_column).alias("median"), F.max("size").alias("count")
    )


def _pick_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Select one row per key. Uses an aggregate, not a window, so each task shuffles only one candidate per key."""
    value_columns = [name for name in rows.columns if name not in key]
    selected_df = rows.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return selected_df.select(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )
