"""Backtest a liquidity provider's returns from rebalancing a position whenever the price goes out of range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from poolscope.plans.history import FEE_COUNTER, build_pair_series
from poolscope.reports.range_exits import BLOCK_ROWS, with_exits

BASIS_POINTS = 10_000


def backtest_rebalancing(
    history: DataFrame, pairs: DataFrame, bins: int = 35, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per simulated position, each spanning ``bins`` price bins on either side of its opening price.

    The row that closes a position also opens the next. ``fee_return`` is the pool's fees over the position's lifetime
    divided by mean liquidity. ``net_ratio`` is the position's final value relative to holding its tokens, including
    fees and assuming the divergence loss of a full-range position.
    """
    series = (
        build_pair_series(history, ["price", "liquidity", FEE_COUNTER])
        .distinct()
        .forward_fill(FEE_COUNTER)
    )
    indexed_polls = (
        series.where("price > 0")
        .rolling(0, lambda df, _: df)
        .drop("ordinal", "snapshot_id")
    )
    width_expr = f"pow(1 + bin_step / {BASIS_POINTS}D, {bins}) AS width"
    widths = pairs.where("bin_step > 0").selectExpr("id AS pair_id", width_expr)
    position_polls = with_exits(
        indexed_polls.join(widths, "pair_id"), block_rows
    ).selectExpr(
        "*",
        "explode(if(is_exit, array(exits, exits + 1), array(exits + 1))) AS position_no",
    )
    non_null_fee_index = f"nvl2({FEE_COUNTER}, position, NULL)"
    positions = position_polls.groupBy("pair_id", "position_no").agg(
        expr("min(created_at) AS opened_at"),
        expr("max(created_at) AS ended_at"),
        expr("count(*) AS polls"),
        expr("bool_or(exits = position_no) AS is_closed"),
        expr("max_by(price, position) / min_by(price, position) AS price_ratio"),
        expr(
            f"coalesce(max_by({FEE_COUNTER}, {non_null_fee_index}) - min_by({FEE_COUNTER}, {non_null_fee_index}), 0) AS fees"
        ),
        expr("avg(liquidity) AS mean_liquidity"),
    )
    returns = positions.selectExpr(
        "pair_id",
        "int(position_no) AS position_no",
        "opened_at",
        "ended_at",
        "polls",
        "CASE WHEN NOT is_closed THEN 'open' WHEN price_ratio > 1 THEN 'above' ELSE 'below' END AS exit_side",
        "price_ratio",
        "if(mean_liquidity > 0, fees / mean_liquidity, NULL) AS fee_return",
    )
    return returns.selectExpr(
        "*", "2 * sqrt(price_ratio) / (1 + price_ratio) + fee_return AS net_ratio"
    )
