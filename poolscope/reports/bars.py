"""Time-based aggregations of history: hourly bars, minute resampling and rolling time windows.

Each report first aggregates to one row per pair and minute or hour. The size of each pair's window partition
then depends only on the time range covered, not on the polling frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by

from poolscope.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
)
from poolscope.functions.yields import funded_daily_yield, window_label
from poolscope.operators.rolling import with_range_sums
from poolscope.operators.series import last_non_null
from poolscope.plans.history import FEE_COUNTER, MEASURES, compute_poll_deltas
from poolscope.plans.horizon import History, Horizon

CLOCK_WINDOWS = (5, 60, 1440)
PAIR_HOUR_WINDOW = "OVER (PARTITION BY pair_id ORDER BY hour)"
PAIR_MINUTE_WINDOW = "OVER (PARTITION BY pair_id ORDER BY minute)"


def aggregate_by_pair_hour(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate polls by pair and ``hour`` (hours since the Unix epoch), including any ``extra_aggs``."""
    polls = compute_poll_deltas(history, ["price", "liquidity"]).rows()
    hourly_stats = polls.groupBy(
        "pair_id", time_bucket_index("created_at", HOUR).alias("hour")
    ).agg(
        expr("count(*) AS polls"),
        expr("count_if(trade_delta > 0) AS trading_polls"),
        expr("min_by(price, ordinal) AS open_price"),
        expr("max(price) AS high_price"),
        expr("min(price) AS low_price"),
        expr("max_by(price, ordinal) AS close_price"),
        expr("avg(liquidity) AS mean_liquidity"),
        expr("stddev_samp(liquidity) AS stddev_liquidity"),
        expr("max_by(liquidity, ordinal) AS close_liquidity"),
        expr("sum(trade_delta) AS trade_volume"),
        expr("sum(fee_delta) AS fee_volume"),
        *extra_aggs,
    )
    fee_yield = expr(funded_daily_yield("fee_volume", "mean_liquidity", HOUR // MINUTE))
    return hourly_stats.withColumns(
        {"hour_start": time_bucket_start("hour", HOUR), "fee_yield": fee_yield}
    )


def build_hourly_bars(history: DataFrame) -> DataFrame:
    """Build hourly OHLC bars per pair, with liquidity, volume, fees and projected daily yield."""
    remaining_cols = (
        "* EXCEPT (pair_id, hour, hour_start, stddev_liquidity, close_liquidity)"
    )
    return aggregate_by_pair_hour(history).selectExpr(
        "pair_id", "hour_start", remaining_cols
    )


def minute_grid(history: History, horizon: int = DAY) -> DataFrame:
    """Resample the last ``horizon`` seconds to one row per pair and minute, forward-filling missed polls."""
    recent = Horizon.of(history, horizon)
    polls = recent.series(MEASURES).distinct(previous_fee=last_non_null(FEE_COUNTER))
    minute_closes = (
        polls.with_columns(**{FEE_COUNTER: f"coalesce({FEE_COUNTER}, previous_fee)"})
        .rows()
        .groupBy("pair_id", time_bucket_index("created_at", MINUTE).alias("minute"))
        .agg(
            count("*").alias("polls"),
            *(max_by(name, "ordinal").alias(name) for name in MEASURES),
        )
    )
    start_minute = recent.start // MINUTE
    return (
        minute_closes.selectExpr(
            "*",
            f"coalesce(lead(minute) {PAIR_MINUTE_WINDOW} - 1, minute) AS last_minute",
        )
        .where(f"last_minute >= {start_minute}")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(minute, {start_minute}), last_minute)) AS shown",
        )
        .select(
            "pair_id",
            time_bucket_start("shown", MINUTE).alias("time"),
            *MEASURES,
            expr("if(shown = minute, polls, 0) AS polls"),
            expr("shown - minute AS minutes_since_poll"),
        )
    )


def compute_time_window_metrics(
    history: DataFrame, windows: Sequence[int] = CLOCK_WINDOWS
) -> DataFrame:
    """Compute activity, liquidity, fees and yield over trailing ``windows`` (in minutes) per pair and polled minute."""
    minute_stats = (
        compute_poll_deltas(history, ["liquidity"])
        .rows()
        .groupBy("pair_id", time_bucket_index("created_at", MINUTE).alias("minute"))
        .agg(
            expr("1 AS polled"),
            expr("max(int(trade_delta > 0)) AS traded"),
            expr("max_by(liquidity, ordinal) AS liquidity"),
            expr("sum(fee_delta) AS fees"),
        )
    )
    metric_exprs = []
    for n in windows:
        label = window_label(n)
        mean_liquidity = f"liquidity_sum_{n} / polled_sum_{n}"
        metric_exprs += [
            f"int(polled_sum_{n}) AS minutes_{label}",
            f"traded_sum_{n} * 100 / {n} AS pct_active_{label}",
            f"{mean_liquidity} AS liquidity_{label}",
            f"fees_sum_{n} AS fees_{label}",
            f"{funded_daily_yield(f'fees_sum_{n}', mean_liquidity, n)} AS fee_yield_{label}",
        ]
    rolling_sums = with_range_sums(
        minute_stats,
        ["pair_id"],
        "minute",
        windows,
        ["polled", "traded", "liquidity", "fees"],
    )
    return rolling_sums.withColumn(
        "time", time_bucket_start("minute", MINUTE)
    ).selectExpr("pair_id", "time", *metric_exprs)
