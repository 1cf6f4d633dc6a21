"""Forecast each pool's fees for the next hour, as an alternative to extrapolating from the last hour."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from poolscope.functions.times import HOUR
from poolscope.models.fitting import feature_vector, fit_linear_score, safe_log1p
from poolscope.plans.horizon import get_latest_minute
from poolscope.reports.bars import PAIR_HOUR_WINDOW, aggregate_by_pair_hour
from poolscope.session import checkpoint

_LOG_FEES = safe_log1p("fee_volume")
# Exponential recency weight: a poll's weight decays by a factor of e per 15 minutes before the end of the hour.
_RECENCY = f"exp(pmod(unix_seconds(created_at), {HOUR}) / {HOUR // 4})"
# Fees are normalised to 60 polls to correct for partial hours. Counter resets count as zero fees.
_FEE_RATES = {
    "fee_rate": safe_log1p("60 * avg(greatest(fee_delta, 0))"),
    "closing_fee_rate": safe_log1p(
        f"60 * sum(greatest(fee_delta, 0) * {_RECENCY}) / sum({_RECENCY})"
    ),
}
# Point-in-time features, as of the end of each hour. Keeping them few and bounded stops a single drained
# pool from causing a large forecast error.
FEATURES = {
    "fees": _LOG_FEES,
    "fee_rate": "fee_rate",
    "closing_fee_rate": "closing_fee_rate",
    "usual_fee_rate": "avg(fee_rate) OVER (PARTITION BY pair_id ORDER BY hour RANGE 23 PRECEDING)",
    "liquidity_trend": f"tanh({safe_log1p('close_liquidity')} - {safe_log1p('mean_liquidity')})",
}


class Forecast(NamedTuple):
    """Predictions for the held-out hours, with the MSE of the model and of the naive last-hour baseline."""

    predictions: DataFrame
    error: float | None
    naive_error: float | None


def forecast_fees(history: DataFrame, test_hours: int = 6) -> Forecast:
    """Predict ln(1 + fees) one hour ahead for each of the last ``test_hours``.

    A ridge regression, trained on all earlier hours, predicts the hour-over-hour change. When the features
    carry little signal, the forecast therefore stays close to the naive baseline of repeating the last hour.
    """
    hourly = aggregate_by_pair_hour(
        history, *(expr(sql).alias(name) for name, sql in _FEE_RATES.items())
    )
    examples = hourly.select(
        "pair_id",
        "hour",
        feature_vector(FEATURES),
        expr(f"{_LOG_FEES} AS naive"),
        expr(
            f"lead(struct(hour, hour_start, {_LOG_FEES} AS actual)) {PAIR_HOUR_WINDOW} AS next"
        ),
    )
    examples = checkpoint(
        examples.where("next.hour = hour + 1").select(
            "pair_id", "features", "naive", "next.*"
        )
    )
    is_test = col("hour") > get_latest_minute(history) // HOUR - test_hours
    training = examples.where(~is_test)
    predicted = lit(0.0)
    if not training.isEmpty():
        delta = fit_linear_score(
            LinearRegression(solver="normal", regParam=0.01), training, "actual - naive"
        )
        predicted = greatest(col("naive") + delta, predicted)
    scored = examples.where(is_test).withColumn("predicted", predicted)
    errors = scored.selectExpr(
        "avg(pow(actual - predicted, 2))", "avg(pow(actual - naive, 2))"
    ).first()
    return Forecast(
        scored.select("pair_id", "hour_start", "actual", "predicted"), *errors
    )
