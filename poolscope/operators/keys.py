"""Natural and surrogate keys of insert-only tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from poolscope.operators.joins import lookup_join
from poolscope.operators.ranking import number_rows
from poolscope.session import run_concurrently


def filter_new_keys(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is non-null and not already in ``existing``."""
    return incoming.where(col(key).isNotNull()).join(
        existing.select(key), key, "left_anti"
    )


def with_surrogate_ids(
    df: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a sequential ``id``, ordered by ``order_by``, starting after the maximum ``id`` in ``existing``."""
    numbered, [max_id] = run_concurrently(
        df.sparkSession,
        partial(number_rows, df, [], order_by, "id"),
        existing.selectExpr("coalesce(max(id), 0)").first,
    )
    return numbered.withColumn("id", col("id") + max_id)


def look_up_id(
    df: DataFrame, join_key: str, lookup: DataFrame, lookup_key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the ``id`` of the ``lookup`` row whose ``lookup_key`` equals ``join_key``, or null if none.

    If a corrupt lookup table has duplicate keys, the lowest (oldest) id is used, so the join never duplicates rows.
    """
    ids = lookup.groupBy(col(lookup_key).alias(join_key)).agg(
        F.min("id").alias(output_col)
    )
    return lookup_join(df, ids, [join_key], "left").select(*df.columns, output_col)


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether the row's key exists in ``lookup``."""
    joined = lookup_join(
        df,
        lookup.select(*key).distinct().withColumn(output_col, lit(True)),
        key,
        "left",
    )
    return joined.select(*df.columns, col(output_col).isNotNull().alias(output_col))
