"""Tests for model accuracy on held-out data and for target leakage."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from poolscope.functions.times import HOUR
from poolscope.models.anomalies import anomaly_scores
from poolscope.models.blacklist import blacklist_risk
from poolscope.models.drains import drain_risk
from poolscope.models.fee_forecast import forecast_fees
from poolscope.models.fitting import roc_auc
from poolscope.models.segments import FEATURES, pool_segments
from poolscope.plans.horizon import get_latest_minute, is_at_or_after
from poolscope.schemas import PAIR_HISTORY, PAIRS, TOKENS
from poolscope.sources.tables import read_table, read_tables
from poolscope.sql_text import load_sql
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_pair,
    poll,
    run_sql,
    collect_sorted_tuples,
)


def compute_roc_auc(scored: list[tuple[bool, float]]) -> float:
    positive, negative = (
        np.array([risk for label, risk in scored if label is target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_fee_forecast_outperforms_naive_baselines(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    forecast = forecast_fees(read_table(spark, data_dir, PAIR_HISTORY))
    examples_sql = f"""
        SELECT pair_id, hour_start, ln(1 + greatest(fee_volume, 0)) AS actual,
            hour_start > max(hour_start) OVER () - INTERVAL 6 HOURS AS is_test
        FROM ({load_sql("hourly_pair_bars")})
        QUALIFY lag(hour_start) OVER (PARTITION BY pair_id ORDER BY hour_start) = hour_start - INTERVAL 1 HOUR
    """
    test_set = run_sql(
        data_dir, f"SELECT * EXCLUDE (is_test) FROM ({examples_sql}) WHERE is_test"
    )
    [(train_mean,)] = collect_sorted_tuples(
        run_sql(data_dir, f"SELECT avg(actual) FROM ({examples_sql}) WHERE NOT is_test")
    )
    assert_same_rows(forecast.predictions.drop("predicted"), test_set)
    actual, predicted = np.array(
        collect_sorted_tuples(forecast.predictions, "actual", "predicted")
    ).T
    assert predicted.min() >= 0
    assert forecast.error == pytest.approx(np.mean((actual - predicted) ** 2))
    assert forecast.error < min(
        forecast.naive_error, 0.5 * np.mean((actual - train_mean) ** 2)
    )


def test_forecast_has_no_leakage_from_target_hour(spark, data_root):
    history = read_table(spark, f"{data_root}/sf0.01", PAIR_HISTORY)
    scale = when(
        is_at_or_after(get_latest_minute(history) // HOUR * HOUR), 3
    ).otherwise(1)
    perturbed = history.withColumns(
        {name: col(name) * scale for name in ("liquidity", "cumulative_fee_volume")}
    )
    assert_same_rows(
        *(forecast_fees(df).predictions.drop("actual") for df in (history, perturbed))
    )


def test_forecast_is_zero_without_training_data(spark):
    forecast = forecast_fees(
        make_df(spark, PAIR_HISTORY, [poll(0), poll(HOUR, fees=4)])
    )
    assert collect_sorted_tuples(forecast.predictions) == [
        (1, at(HOUR), pytest.approx(math.log(5)), 0)
    ]


def test_segments_are_compact_and_independent_of_input_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    history = read_table(spark, data_dir, PAIR_HISTORY)
    pools = pool_segments(history).toArrow()
    assert_same_rows(
        pools.drop(["segment"]), run_sql(data_dir, load_sql("pool_traits"))
    )
    assert_same_rows(pools, pool_segments(history.repartition(5)))

    points, segments = (
        np.array([pools[name] for name in FEATURES]).T,
        pools["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert np.choose(segments, distances).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("depths", [[5], [5, 5, 5], [5, 5, 900]])
def test_clustering_handles_fewer_distinct_pools_than_segments(spark, depths):
    history = [
        poll(60 * minute, n, liquidity=depth)
        for n, depth in enumerate(depths)
        for minute in range(5)
    ]
    segments = collect_sorted_tuples(
        pool_segments(make_df(spark, PAIR_HISTORY, history)), "pair_id", "segment"
    )
    assert segments == [(n, int(depth > 5)) for n, depth in enumerate(depths)]


def test_blacklisted_pools_rank_higher_without_target_leakage(spark, data_root):
    tokens, pairs, history = read_tables(
        spark, f"{data_root}/sf0.1", TOKENS, PAIRS, PAIR_HISTORY
    )
    scored = blacklist_risk(tokens, pairs, history)
    auc = compute_roc_auc(collect_sorted_tuples(scored, "is_blacklisted", "risk"))
    assert auc >= 0.75
    assert roc_auc(scored, "is_blacklisted") == pytest.approx(auc, abs=0.01)
    assert scored.where("risk BETWEEN 0 AND 1").count() == pairs.count()

    relabelled_pairs = pairs.withColumn(
        "is_blacklisted", expr("is_blacklisted != (id = 1)")
    )
    rescored = blacklist_risk(tokens, relabelled_pairs, history)
    assert_same_rows(
        *(df.where("pair_id = 1").select("risk") for df in (scored, rescored))
    )


def test_predicts_liquidity_drains_preceded_by_price_spike(spark):
    rng, history = random.Random(6), []
    for pair_id in range(120):
        drain_hour = rng.randint(1, 24)
        for second in range(0, 12 * HOUR, HOUR // 2):
            is_price_spike = second == drain_hour * HOUR - HOUR // 2
            price = rng.uniform(1, 1.3) * (1.5 if is_price_spike else 1)
            history.append(
                poll(
                    second,
                    pair_id,
                    price,
                    liquidity=1000 if second < drain_hour * HOUR else 10,
                )
            )
    scored = drain_risk(
        make_df(spark, PAIR_HISTORY, history), make_df(spark, PAIRS, [])
    ).toArrow()
    assert {
        hour
        for hour, drained in collect_sorted_tuples(scored, "hour_start", "drained")
        if drained is None
    } == {at(11 * HOUR)}
    assert compute_roc_auc(collect_sorted_tuples(scored, "drained", "risk")) > 0.9
    assert len(set(collect_sorted_tuples(scored, "tier_risk"))) == 1


def test_wash_trading_gets_highest_anomaly_score(spark):
    rng, history = random.Random(8), []
    for pair_id in range(60):
        volume, price = (
            (90_000, 1.0)
            if pair_id == 17
            else (rng.uniform(50, 200), rng.uniform(1.01, 1.05))
        )
        history += [
            poll(0, pair_id),
            poll(60, pair_id, price, trades=volume, fees=volume / 400),
        ]
    pairs = make_df(
        spark,
        PAIRS,
        [make_pair(n, 1, 2, bin_step=10 if n < 50 else n) for n in range(59)],
    )
    scores = collect_sorted_tuples(
        anomaly_scores(make_df(spark, PAIR_HISTORY, history), pairs),
        "score",
        "pair_id",
        "peer_hours",
    )
    assert scores[-1][1] == 17
    assert scores[-1][0] > 4 * scores[-2][0]
    assert {pair_id: peer_hours for _, pair_id, peer_hours in scores} == {
        n: 50 if n < 50 else 60 for n in range(60)
    }
