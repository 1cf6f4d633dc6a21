"""Entry points that run each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolscope.reports import (
    bars,
    flows,
    markets,
    rankings,
    rebalancing,
    risk,
    sketches,
    totals,
)
from poolscope.schemas import LISTING_RECORDS, PAIR_HISTORY, PAIRS, TOKENS
from poolscope.session import stage
from poolscope.sources.tables import open_history, read_table, read_tables


def hourly_pair_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLC bars per pair, with liquidity, volume, fees and projected daily yield."""
    return bars.build_hourly_bars(read_table(spark, data_dir, PAIR_HISTORY))


def minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the last day to exactly one row per pair and minute."""
    return bars.minute_grid(open_history(spark, data_dir))


def clock_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, fees and yield over time-based windows, which gaps and extra polls do not distort."""
    return bars.compute_time_window_metrics(read_table(spark, data_dir, PAIR_HISTORY))


def pool_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currently active pools by volatility-adjusted daily fee yield for each window."""
    return rankings.pool_ranking(
        open_history(spark, data_dir), read_table(spark, data_dir, PAIRS)
    )


def best_pools_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pools per market by fees per unit of liquidity over the last day."""
    return rankings.best_pools_per_market(
        open_history(spark, data_dir), read_table(spark, data_dir, PAIRS)
    )


def pool_net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's fee return over the last day, net of divergence loss."""
    return rankings.compute_net_returns(open_history(spark, data_dir))


def rebalance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the duration and returns of positions that are rebalanced whenever the price goes out of range."""
    return rebalancing.backtest_rebalancing(
        *read_tables(spark, data_dir, PAIR_HISTORY, PAIRS)
    )


def liquidity_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pool's reserve changes as deposits, withdrawals, swaps or price-only moves."""
    return flows.classify_liquidity_flows(read_table(spark, data_dir, LISTING_RECORDS))


def hourly_yield_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten pools by yield, with their previous rank and consecutive hours in the top ten."""
    return rankings.rank_pools_by_hourly_yield(
        read_table(spark, data_dir, PAIR_HISTORY)
    )


def yield_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plain and adjusted yield as predictors of the next hour's yield."""
    return rankings.backtest_yield_signals(read_table(spark, data_dir, PAIR_HISTORY))


def rolling_liquidity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of liquidity used in the adjusted yield."""
    return risk.compute_rolling_liquidity_stats(
        read_table(spark, data_dir, PAIR_HISTORY)
    )


def pair_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's price volatility and its maximum price and liquidity drawdowns."""
    return risk.compute_risk_profile(read_table(spark, data_dir, PAIR_HISTORY))


def trading_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive polls with trades, to distinguish steady fee income from one-off spikes."""
    return risk.trading_streaks(read_table(spark, data_dir, PAIR_HISTORY))


def lead_pool_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pool's price moves with those of the most polled pool, as a guide to diversification."""
    return risk.compute_benchmark_correlation(read_table(spark, data_dir, PAIR_HISTORY))


def cross_pool_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute price spread across pools in the same market, to detect stale or mispriced pools."""
    return markets.compute_price_spread(
        *read_tables(spark, data_dir, PAIR_HISTORY, PAIRS)
    )


def token_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pools, liquidity, volume and fees by token and day, across both sides of all pairs."""
    return totals.aggregate_by_token_day(
        *read_tables(spark, data_dir, TOKENS, PAIRS, PAIR_HISTORY)
    )


def fee_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fees and effective fee rate by bin step and base fee, with all subtotals."""
    return totals.aggregate_by_fee_tier(
        *read_tables(spark, data_dir, PAIR_HISTORY, PAIRS)
    )


def new_pair_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track pool cohorts from the hour they first appear, to measure how fast their trading and fees decay."""
    return totals.build_pair_cohorts(read_table(spark, data_dir, PAIR_HISTORY))


def total_liquidity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total value locked (TVL) and its concentration per minute, filling gaps from missed polls."""
    return totals.build_liquidity_timeline(read_table(spark, data_dir, PAIR_HISTORY))


def launchpad_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the current listing by launchpad and tag: pools, blacklisting, liquidity and reported fees."""
    return totals.aggregate_by_launchpad_tag(
        read_table(spark, data_dir, LISTING_RECORDS)
    )


def approx_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pair and token counts per hour, per day and overall, from stored hourly summaries."""
    summaries = sketches.hourly_summaries(
        *read_tables(spark, data_dir, PAIR_HISTORY, PAIRS)
    )
    return sketches.estimate_distinct_counts_by_period(
        stage(summaries, "hourly-summaries")
    )


def approx_liquidity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pool liquidity quantiles per day and bin step, for choosing minimum-size filters."""
    return sketches.estimate_liquidity_quantiles(
        *read_tables(spark, data_dir, PAIR_HISTORY, PAIRS)
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in the raw listing, with approximate counts."""
    return sketches.find_frequent_tokens(read_table(spark, data_dir, LISTING_RECORDS))
