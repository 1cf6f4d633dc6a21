"""Early warning of pools that are about to lose most of their liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from poolscope.functions.times import HOUR
from poolscope.models.fitting import (
    feature_vector,
    safe_log_ratio,
    safe_log1p,
    with_risk,
)
from poolscope.plans.horizon import get_latest_minute
from poolscope.reports.bars import PAIR_HOUR_WINDOW, aggregate_by_pair_hour
from poolscope.session import checkpoint

TIER_FEATURES = {
    "bin_step": safe_log1p("bin_step"),
    "base_fee": safe_log1p("base_fee_percentage"),
}
# Point-in-time features, as of the end of each hour.
FEATURES = {
    **TIER_FEATURES,
    "hours_listed": safe_log1p(f"hour - min(hour) {PAIR_HOUR_WINDOW}"),
    "liquidity": safe_log1p("close_liquidity"),
    "liquidity_trend": f"tanh({safe_log_ratio('close_liquidity', 'mean_liquidity')})",
    "liquidity_unrest": "tanh(try_divide(stddev_liquidity, abs(mean_liquidity)))",
    "price_move": f"tanh({safe_log_ratio('close_price', 'open_price')})",
    "price_range": f"tanh({safe_log_ratio('high_price', 'low_price')})",
    "turnover": f"{safe_log1p('60 * trade_volume / polls')} - {safe_log1p('mean_liquidity')}",
    "activity": "trading_polls / polls",
}


def drain_risk(
    history: DataFrame, pairs: DataFrame, scored_hours: int = 6, min_loss: float = 0.5
) -> DataFrame:
    """Predict the ``risk`` that a pool loses at least the fraction ``min_loss`` of its liquidity in the next hour.

    Scores pools with positive liquidity in the last ``scored_hours``, training only on outcomes known by the
    end of the first scored hour. ``drained`` is the actual outcome, or null if the next hour was not observed;
    the rows for the latest hour are the live warnings. ``tier_risk`` is a baseline prediction that uses only
    the pool's bin step and base fee.
    """
    tiers = pairs.selectExpr("id AS pair_id", "bin_step", "base_fee_percentage")
    next_close = f"if(lead(hour) {PAIR_HOUR_WINDOW} = hour + 1, lead(close_liquidity) {PAIR_HOUR_WINDOW}, NULL)"
    hourly = (
        aggregate_by_pair_hour(history)
        .join(tiers, "pair_id", "left")
        .select(
            "pair_id",
            "hour",
            "hour_start",
            col("close_liquidity").alias("liquidity"),
            expr(f"{next_close} <= close_liquidity * {1 - min_loss}D AS drained"),
            feature_vector(FEATURES),
        )
    )
    examples = checkpoint(hourly.where("liquidity > 0"))
    is_scored = col("hour") > get_latest_minute(history) // HOUR - scored_hours
    training = examples.where(~is_scored).where("drained IS NOT NULL")
    scored = with_risk(
        training, examples.where(is_scored), "drained"
    ).withColumnRenamed("risk", "full_risk")
    baseline_dfs = (
        df.withColumn("features", F.slice("features", 1, len(TIER_FEATURES)))
        for df in (training, scored)
    )
    return with_risk(*baseline_dfs, "drained").selectExpr(
        "pair_id",
        "hour_start",
        "liquidity",
        "full_risk AS risk",
        "risk AS tier_risk",
        "drained",
    )
