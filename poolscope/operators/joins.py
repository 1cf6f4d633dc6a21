"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

# Broadcast limit for narrow numeric rows; this many take a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Broadcast limit for tables with string columns, by in-memory size.
MAX_BROADCAST_BYTES = 100_000_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, such as an aggregate of ``df`` itself.

    Spark broadcasts the lookup table if it is small enough. Otherwise it splits skewed keys across tasks, but
    only if both sides are shuffled for the join itself, and an aggregate is already partitioned by its key.
    Passing the table through a generator hides that partitioning from Spark, which forces the shuffle.
    """
    return df.join(lookup.selectExpr("inline(array(struct(*)))"), list(key), how)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is small. Checkpoints hide their size from Spark."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Estimate the size of a stored table of numbers and strings, and hint it as the build side of a hash join.

    The much larger probe side is then never sorted, so task memory does not grow with key skew. If the table is
    small enough to broadcast, the probe side is not shuffled either.
    """
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, sql_type in df.dtypes
        if sql_type == "string"
    )
    [size_bytes] = df.agg(F.sum(sum(string_sizes, lit(16 * len(df.columns))))).first()
    return df.hint(
        "broadcast" if (size_bytes or 0) <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )
