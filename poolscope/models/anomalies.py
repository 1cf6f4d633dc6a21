"""Detect pool-hours that are outliers within their peer group, such as wash trading that inflates a yield."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from poolscope.models.fitting import safe_log_ratio
from poolscope.operators.joins import lookup_join
from poolscope.reports.bars import aggregate_by_pair_hour
from poolscope.session import checkpoint

_PRICE_RANGE = f"ln({safe_log_ratio('high_price', 'low_price')} + 0.001)"
_TURNOVER = safe_log_ratio("trade_volume", "mean_liquidity")
# All signals are log-scaled. High volume with little price movement indicates wash trading.
SIGNALS = {
    "turnover": _TURNOVER,
    "fee_rate": "ln(100 * fee_volume / trade_volume) - ln(base_fee_percentage)",
    "price_range": _PRICE_RANGE,
    "volume_per_move": f"{_TURNOVER} - {_PRICE_RANGE}",
}
PEER_GROUP_COLUMNS = ("bin_step", "liquidity_magnitude")
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor for the deviation. Without it, peers within 5% of each other would give small differences extreme z-scores.
_MIN_DEVIATION = 0.05


def anomaly_scores(
    history: DataFrame, pairs: DataFrame, min_peers: int = 30
) -> DataFrame:
    """Compute a robust z-score per signal and an overall ``score`` for each pool-hour with trades and liquidity.

    Peer groups share a bin step and an order of magnitude of liquidity. Groups smaller than ``min_peers`` fall
    back to statistics over all pool-hours. Medians and quartiles keep outliers from distorting the baseline.
    ``score`` is the root mean square of the z-scores, and ``reason`` is the signal with the largest absolute one.
    """
    hourly = checkpoint(
        aggregate_by_pair_hour(history)
        .where("trade_volume > 0 AND mean_liquidity > 0")
        .join(
            pairs.selectExpr("id AS pair_id", "bin_step", "base_fee_percentage"),
            "pair_id",
            "left",
        )
        .selectExpr(
            "pair_id",
            "hour_start",
            "fee_yield",
            "bin_step",
            "floor(log10(mean_liquidity)) AS liquidity_magnitude",
            *(f"{sql} AS {name}" for name, sql in SIGNALS.items()),
        )
    )
    quartiles = ", ".join(
        f"percentile_approx({name}, array(0.25, 0.5, 0.75), 1000) AS {name}"
        for name in SIGNALS
    )
    stats_expr = expr(f"struct(count(*) AS hours, {quartiles}) AS peers")
    peer_stats = (
        hourly.groupBy(*PEER_GROUP_COLUMNS)
        .agg(stats_expr)
        .where(f"peers.hours >= {min_peers}")
    )
    with_stats = lookup_join(hourly, peer_stats, PEER_GROUP_COLUMNS, "left").withColumn(
        "peers", coalesce("peers", hourly.agg(stats_expr).scalar())
    )
    scored = with_stats.selectExpr(
        "pair_id",
        "hour_start",
        "fee_yield",
        "peers.hours AS peer_hours",
        *map(_z_score, SIGNALS),
    )
    sum_sq = " + ".join(f"pow({name}_z, 2)" for name in SIGNALS)
    abs_z = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in SIGNALS
    )
    return scored.selectExpr(
        "*",
        f"sqrt(({sum_sq}) / {len(SIGNALS)}) AS score",
        f"greatest({abs_z}).name AS reason",
    )


def _z_score(signal: str) -> str:
    q1, median, q3 = (f"peers.{signal}[{index}]" for index in range(3))
    deviation = f"greatest(({q3} - {q1}) / {_NORMAL_IQR}D, {_MIN_DEVIATION}D)"
    return f"coalesce(({signal} - {median}) / {deviation}, 0D) AS {signal}_z"
