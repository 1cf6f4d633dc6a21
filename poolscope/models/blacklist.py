"""Score pools by their similarity to those blacklisted by the data source."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from poolscope.models.fitting import (
    feature_vector,
    safe_log_ratio,
    safe_log1p,
    with_risk,
)
from poolscope.session import checkpoint, run_concurrently

FEATURES = {
    "bin_step": safe_log1p("bin_step"),
    "base_fee": safe_log1p("base_fee_percentage"),
    "hidden": "hide",
    "odd_symbol_x": "symbol_x IS NULL OR symbol_x NOT RLIKE '^[A-Z0-9]+$'",
    "odd_symbol_y": "symbol_y IS NULL OR symbol_y NOT RLIKE '^[A-Z0-9]+$'",
    "has_history": "minutes_listed IS NOT NULL",
    "minutes_listed": safe_log1p("minutes_listed"),
    "peak_liquidity": safe_log1p("peak_liquidity"),
    "liquidity_range": f"least({safe_log1p('peak_liquidity')} - {safe_log1p('low_liquidity')}, 5D)",
    "price_volatility": f"least({safe_log_ratio('high_price', 'low_price')} / sqrt(minutes_listed + 1), 0.1D)",
    "turnover": f"{safe_log1p('traded')} - {safe_log1p('peak_liquidity')}",
}


def blacklist_risk(
    tokens: DataFrame, pairs: DataFrame, history: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Return each pair's blacklist flag and its predicted ``risk`` of being blacklisted.

    Predictions are out-of-fold: pairs are hashed into ``num_folds`` folds, each scored by a model trained on
    the others. This prevents label leakage, so a high risk on an unflagged pair is meaningful.
    """
    history_stats = history.groupBy("pair_id").agg(
        expr(
            "(unix_seconds(max(created_at)) - unix_seconds(min(created_at))) / 60 AS minutes_listed"
        ),
        expr("max(liquidity) AS peak_liquidity"),
        expr("min(liquidity) AS low_liquidity"),
        expr("max(price) AS high_price"),
        expr("min(price) AS low_price"),
        expr("max(cumulative_trade_volume) - min(cumulative_trade_volume) AS traded"),
    )
    enriched = pairs.withColumnRenamed("id", "pair_id").join(
        history_stats, "pair_id", "left"
    )
    for side in "xy":
        symbols = tokens.selectExpr(f"id AS mint_{side}_id", f"symbol AS symbol_{side}")
        enriched = enriched.join(symbols, f"mint_{side}_id", "left")
    fold = pmod(xxhash64("pair_id"), lit(num_folds))
    examples = checkpoint(
        enriched.select("pair_id", "is_blacklisted", feature_vector(FEATURES))
    )
    scored_folds = run_concurrently(
        pairs.sparkSession,
        *(
            partial(
                with_risk,
                examples.where(fold != held_out),
                examples.where(fold == held_out),
                "is_blacklisted",
            )
            for held_out in range(num_folds)
        ),
    )
    return reduce(DataFrame.union, scored_folds).drop("features")
