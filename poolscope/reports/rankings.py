"""Pool yield rankings, net returns and yield signal backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from poolscope.functions.times import HOUR, MINUTE, time_bucket_start
from poolscope.functions.yields import adjusted_daily_yield, daily_yield, window_label
from poolscope.operators.joins import broadcast_if_small
from poolscope.operators.ranking import (
    exact_medians,
    number_rows,
    top_per_key,
    with_group_size,
)
from poolscope.plans.analysis import WINDOWS
from poolscope.plans.history import FEE_COUNTER, with_deltas, with_volumes
from poolscope.plans.horizon import History, Horizon, is_at_or_after
from poolscope.reports.bars import PAIR_HOUR_WINDOW, aggregate_by_pair_hour
from poolscope.reports.markets import MARKET_KEY, with_market_key
from poolscope.session import checkpoint, checkpoint_and_count


def pool_ranking(
    history: History, pairs: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Rank visible pools polled in the last two minutes by adjusted yield per window, keeping positive yields only."""
    attribute_cols = ["pair_address", "name", "bin_step", "base_fee_percentage"]
    visible_pairs = pairs.where("NOT hide AND NOT is_blacklisted").selectExpr(
        "id AS pair_id", *attribute_cols
    )
    metrics = _compute_latest_window_metrics(
        Horizon.of(history), visible_pairs, windows
    )
    positive_yields = metrics.where(
        "adjusted_yield > 0 AND adjusted_yield < double('Infinity')"
    )
    ranked = number_rows(
        positive_yields.join(visible_pairs, "pair_id"),
        ["window_label"],
        ["-adjusted_yield", "pair_id"],
        "rank",
    )
    return ranked.selectExpr(
        "window_label",
        "pair_id",
        "int(rank) AS yield_rank",
        *attribute_cols,
        "pct_minutes_with_volume",
        "mean_liquidity",
        "fees",
        "fee_yield",
        "adjusted_yield",
    )


def compute_last_day_earnings(history: History) -> DataFrame:
    """Compute the last day's fees, fee-to-TVL percentage and open and close prices for each pair with liquidity."""
    horizon = Horizon.of(history)
    polls = (
        with_deltas(horizon.series([FEE_COUNTER]))
        .where(is_at_or_after(horizon.start))
        .rows()
    )
    earnings = polls.groupBy("pair_id").agg(
        expr("sum(fee_delta) AS fees"),
        expr("avg(liquidity) AS mean_liquidity"),
        expr("min_by(price, ordinal) AS open_price"),
        expr("max_by(price, ordinal) AS close_price"),
    )
    return earnings.where("mean_liquidity > 0").selectExpr(
        "*", "100 * fees / mean_liquidity AS fee_to_tvl"
    )


def compute_net_returns(history: History) -> DataFrame:
    """Compute the last day's fee return minus divergence (impermanent) loss, both in percent.

    The loss assumes a full-range position. A narrower position has both higher fees and a higher loss.
    """
    earnings = compute_last_day_earnings(history).where(
        "open_price > 0 AND close_price > 0"
    )
    price_ratios = earnings.selectExpr(
        "pair_id",
        "mean_liquidity",
        "fee_to_tvl",
        "close_price / open_price AS price_ratio",
    )
    losses = price_ratios.selectExpr(
        "*",
        "100 * pow(sqrt(price_ratio) - 1, 2) / (1 + price_ratio) AS divergence_loss",
    )
    return losses.selectExpr("*", "fee_to_tvl - divergence_loss AS net_return")


def best_pools_per_market(
    history: History, pairs: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top ``places`` pools per market by fees per unit of liquidity over the last day."""
    earnings = compute_last_day_earnings(history).drop("open_price", "close_price")
    market_pools = checkpoint(
        earnings.join(
            with_market_key(pairs).select("pair_id", *MARKET_KEY, "bin_step"), "pair_id"
        )
    )
    top_pools = top_per_key(
        market_pools, MARKET_KEY, [desc("fee_to_tvl"), "pair_id"], places, "place"
    )
    pool_counts = market_pools.groupBy(*MARKET_KEY).agg(count("*").alias("pools"))
    return top_pools.join(pool_counts, list(MARKET_KEY)).select(
        *MARKET_KEY,
        "place",
        "pair_id",
        "pools",
        "bin_step",
        "fees",
        "mean_liquidity",
        "fee_to_tvl",
    )


def rank_pools_by_hourly_yield(history: DataFrame, places: int = 10) -> DataFrame:
    """Return each hour's top pools by yield, with their previous hour's rank and consecutive hours in the top."""
    positive_yields = aggregate_by_pair_hour(history).where(
        "fee_volume > 0 AND mean_liquidity > 0"
    )
    ranked = number_rows(
        positive_yields.select("pair_id", "hour", "fee_yield"),
        ["hour"],
        ["-fee_yield", "pair_id"],
        "place",
    )
    top_pools = ranked.selectExpr(
        "*",
        f"if(lag(hour) {PAIR_HOUR_WINDOW} = hour - 1, lag(place) {PAIR_HOUR_WINDOW}, NULL) AS previous_place",
    ).where(f"place <= {places}")
    streak_start_expr = (
        f"max(if(previous_place <= {places}, NULL, hour)) {PAIR_HOUR_WINDOW}"
    )
    return top_pools.withColumn(
        "hour_start", time_bucket_start("hour", HOUR)
    ).selectExpr(
        "hour_start",
        "int(place) AS place",
        "pair_id",
        "fee_yield",
        "int(previous_place) AS previous_place",
        f"int(hour - {streak_start_expr} + 1) AS hours_in_top",
    )


def backtest_yield_signals(history: DataFrame) -> DataFrame:
    """Compute the median next-hour yield for each quintile of plain and adjusted yield."""
    adjusted_yield_expr = adjusted_daily_yield(
        "fee_volume", "mean_liquidity", "stddev_liquidity", HOUR // MINUTE
    )
    signals = (
        aggregate_by_pair_hour(history)
        .where("polls >= 2 AND mean_liquidity > 0")
        .selectExpr(
            "*",
            f"lead(hour) {PAIR_HOUR_WINDOW} AS next_hour",
            f"lead(fee_yield) {PAIR_HOUR_WINDOW} AS next_yield",
        )
        .where("next_hour = hour + 1")
        .selectExpr(
            "pair_id",
            "hour",
            "next_yield",
            f"stack(2, 'plain', fee_yield, 'adjusted', {adjusted_yield_expr}) AS (signal, strength)",
        )
    )
    ranked = number_rows(signals, ["signal", "hour"], ["strength", "pair_id"], "number")
    quintile_values = with_group_size(ranked, ["signal", "hour"], "size").selectExpr(
        "signal",
        "int(5 * (number - 1) div size + 1) AS quintile",
        "stack(2, true, strength, false, next_yield) AS (is_signal, value)",
    )
    medians = exact_medians(
        quintile_values, ["signal", "quintile", "is_signal"], "value"
    )
    return medians.groupBy("signal", "quintile").agg(
        expr("max(count) AS pair_hours"),
        expr("max(median) FILTER (WHERE is_signal) AS median_signal"),
        expr("max(median) FILTER (WHERE NOT is_signal) AS median_next_yield"),
    )


def _compute_latest_window_metrics(
    horizon: Horizon, pairs: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute metrics over the complete windows ending at the latest row of each pair polled in the last two minutes.

    Only that row's windows are needed, so each uses a plain aggregate instead of a rolling computation.
    """
    pair_stats = (
        horizon.rows()
        .groupBy("pair_id")
        .agg(count("*").alias("size"), F.max("created_at").alias("created_at"))
    )
    recent_pairs = (
        pair_stats.where(is_at_or_after(horizon.end - MINUTE))
        .join(pairs, "pair_id", "left_semi")
        .drop("created_at")
    )
    active_pairs = broadcast_if_small(*checkpoint_and_count(recent_pairs))
    polls = (
        horizon.of_pairs(active_pairs)
        .filled(FEE_COUNTER)
        .rolling(1, with_volumes)
        .join(active_pairs, "pair_id")
    )
    windows_sql = ", ".join(
        f"struct({n} AS length, '{window_label(n)}' AS window_label)" for n in windows
    )
    window_rows = polls.selectExpr("*", f"inline(array({windows_sql}))").where(
        "size - position <= length"
    )
    totals = window_rows.groupBy("pair_id", "length", "window_label").agg(
        expr("count(fee_volume) AS known"),
        expr("count_if(trade_volume > 0) / length * 100 AS pct_minutes_with_volume"),
        expr("avg(liquidity) AS mean_liquidity"),
        expr("stddev(liquidity) AS deviation"),
        expr("sum(fee_volume) AS fees"),
    )
    return totals.where("known = length").selectExpr(
        "*",
        f"{daily_yield('fees / length', 'mean_liquidity', minutes=1)} AS fee_yield",
        f"{adjusted_daily_yield('fees / length', 'mean_liquidity', 'deviation', minutes=1)} AS adjusted_yield",
    )
