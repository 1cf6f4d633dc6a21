"""Pool risk metrics: liquidity and price volatility, drawdowns, trading streaks and benchmark correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, lit, max_by

from poolscope.functions.times import MINUTE, MINUTES_PER_DAY, time_bucket_index
from poolscope.functions.yields import window_label
from poolscope.operators.joins import lookup_join
from poolscope.operators.rolling import with_row_windows
from poolscope.operators.series import Ordering, running_max, last_non_null, total
from poolscope.plans.history import (
    get_last_rows_per_interval,
    build_pair_series,
    compute_poll_deltas,
)
from poolscope.reports.bars import PAIR_MINUTE_WINDOW

SPREAD_WINDOWS = (5, 60, 1440)


def compute_rolling_liquidity_stats(
    history: DataFrame, windows: Sequence[int] = SPREAD_WINDOWS
) -> DataFrame:
    """Compute each pair's rolling mean and sample standard deviation of liquidity over trailing row windows."""

    def with_rolling_stats(df: DataFrame, ordering: Ordering) -> DataFrame:
        return with_row_windows(
            df, ordering.key, ordering.order, windows, moments=["liquidity"]
        )

    rolling_stats = build_pair_series(history, ["liquidity"]).rolling(
        max(windows) - 1, with_rolling_stats
    )
    return rolling_stats.selectExpr(
        "pair_id",
        "snapshot_id",
        "created_at",
        *(
            f"liquidity_{stat}_{n} AS {stat}_{window_label(n)}"
            for n in windows
            for stat in ("mean", "stddev")
        ),
    )


def compute_risk_profile(history: DataFrame) -> DataFrame:
    """Compute each pair's daily price volatility and its maximum price and liquidity drawdowns."""
    polls = (
        build_pair_series(history, ["price", "liquidity"])
        .distinct(
            earlier_price=running_max("price"),
            earlier_liquidity=running_max("liquidity"),
        )
        .with_columns(
            price_drawdown=_drawdown_sql("price"),
            liquidity_drawdown=_drawdown_sql("liquidity"),
        )
    )
    return polls.summarise(_aggregate_risk_per_pair)


def trading_streaks(history: DataFrame, min_polls: int = 5) -> DataFrame:
    """Find streaks of at least ``min_polls`` consecutive polls with trades. ``is_open`` flags ongoing streaks."""
    # The poll that ends a streak is grouped with it, so a streak without such a poll is open.
    polls = (
        compute_poll_deltas(history)
        .with_columns(traded="trade_delta > 0")
        .scan(streak=total("int(NOT traded)"), was_trading=last_non_null("traded"))
        .where("traded OR was_trading")
    )
    streaks = (
        polls.rows()
        .groupBy("pair_id", "streak")
        .agg(
            expr("min_by(snapshot_id, ordinal) AS first_snapshot_id"),
            expr("min(created_at) AS started_at"),
            expr("max(created_at) FILTER (WHERE traded) AS ended_at"),
            expr("count_if(traded) AS polls"),
            expr("sum(trade_delta) FILTER (WHERE traded) AS trade_volume"),
            expr("sum(fee_delta) FILTER (WHERE traded) AS fee_volume"),
            expr("every(traded) AS is_open"),
        )
    )
    return streaks.where(f"polls >= {min_polls}").drop("streak")


def compute_benchmark_correlation(
    history: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Compute the correlation and beta of each pair's minute returns, using the most polled pair as the benchmark."""
    poll_counts = history.groupBy("pair_id").agg(
        count_distinct("snapshot_id").alias("polls")
    )
    most_polled = poll_counts.orderBy(desc("polls"), "pair_id").first()
    benchmark_id = lit(most_polled.pair_id if most_polled else None).cast("bigint")

    def compute_returns(df: DataFrame) -> DataFrame:
        return _with_log_returns(
            get_last_rows_per_interval(df, MINUTE, "minute", ["price"])
        ).where("log_return IS NOT NULL")

    benchmark_returns = compute_returns(
        history.where(col("pair_id") == benchmark_id)
    ).selectExpr("minute", "log_return AS lead_return")
    aligned_returns = lookup_join(
        compute_returns(history.where(col("pair_id") != benchmark_id)),
        benchmark_returns,
        ["minute"],
    )
    moments = aligned_returns.groupBy("pair_id").agg(
        benchmark_id.alias("lead_pair_id"),
        expr("count(*) AS shared_minutes"),
        expr("covar_pop(log_return, lead_return) AS covariance"),
        expr(
            "if(min(log_return) < max(log_return), var_pop(log_return), NULL) AS own_variance"
        ),
        expr(
            "if(min(lead_return) < max(lead_return), var_pop(lead_return), NULL) AS lead_variance"
        ),
    )
    return moments.where(f"shared_minutes >= {min_minutes}").selectExpr(
        "pair_id",
        "lead_pair_id",
        "shared_minutes",
        "try_divide(covariance, sqrt(own_variance * lead_variance)) AS correlation",
        "try_divide(covariance, lead_variance) AS beta",
    )


def _aggregate_risk_per_pair(polls: DataFrame) -> DataFrame:
    max_drawdowns = [
        F.max(name).alias(name) for name in ("price_drawdown", "liquidity_drawdown")
    ]
    minute_bars = polls.groupBy(
        "pair_id", time_bucket_index("created_at", MINUTE).alias("minute")
    ).agg(max_by("price", "ordinal").alias("price"), *max_drawdowns)
    return (
        _with_log_returns(minute_bars)
        .groupBy("pair_id")
        .agg(
            expr("count(log_return) AS return_count"),
            expr(
                f"sqrt({MINUTES_PER_DAY} * avg(log_return * log_return)) AS daily_volatility"
            ),
            *max_drawdowns,
        )
    )


def _drawdown_sql(measure: str) -> str:
    peak = f"greatest(earlier_{measure}, {measure})"
    return f"if({peak} > 0, ({peak} - {measure}) / {peak}, NULL)"


def _with_log_returns(minute_bars: DataFrame) -> DataFrame:
    """Add the one-minute ``log_return`` of ``price``; null after a gap or if either price is not positive."""
    prev_price_sql = f"if(lag(minute) {PAIR_MINUTE_WINDOW} = minute - 1, lag(price) {PAIR_MINUTE_WINDOW}, NULL) AS price_before"
    return minute_bars.selectExpr("*", prev_price_sql).selectExpr(
        "*",
        "if(price > 0 AND price_before > 0, ln(price / price_before), NULL) AS log_return",
    )
