"""Build the edge list of the token graph from pools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolscope.plans.history import get_latest_rows


def funded_links(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return one edge in each direction for every pair of distinct tokens whose latest liquidity is positive.

    Each edge has ``source``, ``target``, ``target_is_x``, ``pair_id`` and the latest ``price`` and ``liquidity``.
    """
    latest_states = get_latest_rows(history, ["price", "liquidity"]).where(
        "liquidity > 0"
    )
    non_loop_pairs = pairs.where("mint_x_id != mint_y_id").withColumnRenamed(
        "id", "pair_id"
    )
    return latest_states.join(non_loop_pairs, "pair_id").selectExpr(
        "stack(2, mint_x_id, mint_y_id, false, mint_y_id, mint_x_id, true) AS (source, target, target_is_x)",
        "pair_id",
        "price",
        "liquidity",
    )
