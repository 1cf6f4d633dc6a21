"""Tests for the analysis metrics against manually calculated values."""

from __future__ import annotations

import datetime
import math

import pytest

from poolscope.functions.times import DAY, HOUR, utc_day
from poolscope.plans.analysis import analyse, backfill_metrics, metric_columns
from poolscope.plans.history import in_single_precision
from poolscope.schemas import PAIR_HISTORY
from tests.support import assert_close, at, make_df, poll, collect_sorted_tuples


@pytest.mark.usefixtures("any_slicing")
def test_handles_null_counter_time_gap_and_counter_decrease(spark):
    series = [
        (0, 100, 1000, 10),
        (1, 100, 1010, 11),
        (2, 110, 1010, None),
        (3, 90, 1030, 13),
        (4, 100, 1030, 13),
        (5, 100, 1060, 16),
        (9, 150, 1050, 15),
    ]
    rows = [poll(60 * minute + 7, 1, 2.0, *measures) for minute, *measures in series]
    metrics_df = analyse(make_df(spark, PAIR_HISTORY, rows), [5])
    assert_close(
        collect_sorted_tuples(
            metrics_df, "time", "trade_volume", "fee_volume", *metric_columns(5)
        ),
        [
            (at(60), 10, 1, None, None, None, None, None),
            (at(120), 0, 0, None, None, None, None, None),
            (at(180), 20, 2, None, None, None, None, None),
            (at(240), 0, 0, None, 100, None, None, None),
            (at(300), 30, 3, 60, 100, 6, 1728, 6 * 28_800 / (100 + 50**0.5)),
            (
                at(540),
                -10,
                -1,
                40,
                110,
                4,
                4 * 28_800 / 110,
                4 * 28_800 / (110 + 550**0.5),
            ),
        ],
    )


@pytest.mark.usefixtures("any_slicing")
def test_daily_fee_metrics_require_a_full_window(spark):
    rows = [
        poll(60 * minute, trades=minute // 2, fees=minute / 4) for minute in range(1500)
    ]
    metrics_table = analyse(make_df(spark, PAIR_HISTORY, rows)).toArrow()
    assert metrics_table.shape == (1440, 41)
    assert collect_sorted_tuples(metrics_table, "time", *metric_columns(1440))[-3:] == [
        (at(60 * 1497), None, None, None, None, None),
        (at(60 * 1498), None, 100, None, None, None),
        (at(60 * 1499), 50, 100, 360, 360, 360),
    ]


def test_lookback_ends_at_latest_poll_across_pairs_and_includes_start_minute(spark):
    rows = [
        poll(59, trades=1),
        poll(60, trades=2),
        poll(120, trades=6),
        poll(DAY + 119, pair_id=2),
    ]
    assert collect_sorted_tuples(
        analyse(make_df(spark, PAIR_HISTORY, rows), [5]), "pair_id", "trade_volume"
    ) == [(1, 4)]


@pytest.mark.parametrize("by_day", [False, True])
@pytest.mark.parametrize(
    "known_at",
    [[-9 * DAY], [-9 * DAY, -60], [-HOUR - 1]],
    ids=["far", "near", "short past"],
)
def test_rows_before_lookback_only_forward_fill_fee_counter(spark, known_at, by_day):
    rows = [
        poll(offset_seconds, fees=3 if offset_seconds == max(known_at) else 1)
        for offset_seconds in known_at
    ]
    rows += [poll(-1, liquidity=9, fees=None), poll(0, fees=None), poll(DAY, fees=5)]
    history_df = make_df(spark, PAIR_HISTORY, rows)
    metrics_df = analyse(
        history_df.withColumn("day", utc_day("created_at")) if by_day else history_df,
        [2, 3],
    )
    assert collect_sorted_tuples(
        metrics_df, "fee_volume", "liquidity_2m_avg", "liquidity_3m_avg"
    ) == [(2, 100, None)]


def test_polls_in_same_minute_remain_separate_and_ordered_by_timestamp(spark):
    rows = [
        poll(50, trades=9, snapshot_id=1),
        poll(10, trades=3, snapshot_id=3),
        poll(10, trades=1, snapshot_id=2),
    ]
    assert collect_sorted_tuples(
        analyse(make_df(spark, PAIR_HISTORY, rows), [5]), "time", "trade_volume"
    ) == [(at(0), 2), (at(0), 6)]


def test_single_precision_loses_small_increments_on_large_counter(spark):
    history_df = make_df(
        spark, PAIR_HISTORY, [poll(0, trades=1e8), poll(60, trades=1e8 + 3)]
    )
    assert collect_sorted_tuples(analyse(history_df, [5]), "trade_volume") == [(3,)]
    assert collect_sorted_tuples(
        analyse(in_single_precision(history_df), [5]), "trade_volume"
    ) == [(0,)]


@pytest.mark.parametrize("windows", [[], [5, 5], [1]])
def test_rejects_invalid_windows(spark, windows):
    with pytest.raises(ValueError):
        analyse(make_df(spark, PAIR_HISTORY, []), windows, horizon=None)


def test_backfill_overwrites_only_affected_day_partitions(spark, tmp_path):
    initial_rows = [
        poll(0),
        poll(60, trades=1),
        poll(DAY, trades=3),
        poll(DAY + 60, trades=7),
    ]
    backfill_metrics(make_df(spark, PAIR_HISTORY, initial_rows), str(tmp_path), [2])
    stored_df = backfill_metrics(
        make_df(spark, PAIR_HISTORY, [poll(DAY), poll(DAY + 60, trades=9)]),
        str(tmp_path),
        [2],
    )
    assert collect_sorted_tuples(stored_df, "day", "trade_volume") == [
        (datetime.date(2024, 1, 1), 1),
        (datetime.date(2024, 1, 2), 9),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_tuples(stored_df)


def test_metrics_are_fully_computed_in_window_step(spark, capsys):
    fees_by_pair = {1: 2, 2: -2, 3: 0}
    rows = [
        poll(60 * minute, pair_id, liquidity=-0.0, fees=minute * fees_by_pair[pair_id])
        for pair_id in fees_by_pair
        for minute in range(3)
    ]
    metrics_df = analyse(in_single_precision(make_df(spark, PAIR_HISTORY, rows)), [2])
    metrics_df.explain()
    assert "CASE WHEN" not in capsys.readouterr().out.partition("MapInArrow")[0]
    fee_yields = collect_sorted_tuples(
        metrics_df.where("fees_2m_avg IS NOT NULL"), "pair_id", *metric_columns(2)[3:]
    )
    assert fee_yields == [
        (1, math.inf, math.inf),
        (2, -math.inf, -math.inf),
        (3, None, None),
    ]
