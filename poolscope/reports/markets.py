"""Market-level reports. A market is the set of pools that hold the same two tokens, in either order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from poolscope.functions.times import MINUTE, time_bucket_start
from poolscope.operators.ranking import with_group_size
from poolscope.plans.history import get_last_rows_per_interval
from poolscope.session import stage

MARKET_KEY = ("token_a", "token_b")


def with_market_key(pairs: DataFrame) -> DataFrame:
    """Add the lower token id as ``token_a`` and the higher as ``token_b``, and rename ``id`` to ``pair_id``."""
    return pairs.selectExpr(
        "id AS pair_id",
        "least(mint_x_id, mint_y_id) AS token_a",
        "greatest(mint_x_id, mint_y_id) AS token_b",
        "* EXCEPT (id)",
    )


def get_closing_quotes(
    history: DataFrame, pools: DataFrame, interval_seconds: int, interval_col: str
) -> DataFrame:
    """Return each pool's closing ``rate`` (token A to token B) and ``liquidity`` per interval.

    ``pools`` comes from ``with_market_key``. Pools with the same token on both sides are excluded, as are
    intervals that close without a positive price and liquidity.
    """
    closes = get_last_rows_per_interval(
        history, interval_seconds, interval_col, ["price", "liquidity"]
    ).where("price > 0 AND liquidity > 0")
    return closes.join(pools.where("token_a != token_b"), "pair_id").selectExpr(
        *MARKET_KEY,
        interval_col,
        "pair_id",
        "if(mint_x_id = token_a, price, 1 / price) AS rate",
        "liquidity",
    )


def compute_price_spread(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the price spread across pools for each market and minute with multiple quotes."""
    pools = with_group_size(
        with_market_key(pairs).select("pair_id", *MARKET_KEY, "mint_x_id"),
        MARKET_KEY,
        "market_pools",
    )
    shared_market_pools = stage(pools.where("market_pools > 1"), "rival-pools")
    market_stats = (
        get_closing_quotes(history, shared_market_pools, MINUTE, "minute")
        .groupBy(*MARKET_KEY, "minute")
        .agg(
            expr("count(*) AS pools"),
            expr("min(rate) AS low_rate"),
            expr("max(rate) AS high_rate"),
            expr("min_by(pair_id, struct(rate, pair_id)) AS low_pair_id"),
            expr("min_by(pair_id, struct(-rate, pair_id)) AS high_pair_id"),
            expr("sum(rate * liquidity) / sum(liquidity) AS weighted_rate"),
        )
    )
    spreads = market_stats.where("pools > 1").selectExpr(
        "*", "high_rate / low_rate AS spread_ratio"
    )
    return spreads.withColumn(
        "minute", time_bucket_start("minute", MINUTE)
    ).withColumnRenamed("minute", "time")
