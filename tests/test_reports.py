"""Tests for each report against hand-computed results, using small inputs with ties, gaps, duplicates and nulls."""

from __future__ import annotations

import datetime
from math import exp, log, sqrt

import pytest

from poolscope.functions.times import DAY, HOUR
from poolscope.reports import bars, flows, markets, rankings, risk, totals
from poolscope.schemas import LISTING_RECORDS, PAIR_HISTORY, PAIRS, TOKENS
from tests.support import (
    START_EPOCH_SECONDS,
    assert_close,
    at,
    make_df,
    make_listing_row,
    make_pair,
    poll,
    collect_sorted_tuples,
)

FIRST = datetime.date(2024, 1, 1)
SECOND = datetime.date(2024, 1, 2)


@pytest.fixture
def history(spark):
    """Return a factory that builds a history DataFrame from the given rows, reversed and with the last one duplicated."""
    return lambda *rows: make_df(spark, PAIR_HISTORY, [rows[-1], *reversed(rows)])


def test_hourly_bars(history):
    history_df = history(
        poll(0, price=2, liquidity=100, trades=10, fees=1),
        poll(60, price=5, liquidity=200, trades=14, fees=None),
        poll(3 * HOUR, price=4, liquidity=0, trades=20, fees=9),
        poll(60, price=1, liquidity=300, trades=13, fees=3, snapshot_id=61),
    )
    assert collect_sorted_tuples(bars.build_hourly_bars(history_df)) == [
        (1, at(0), 3, 1, 2, 5, 1, 1, 200, 3, 2, 24),
        (1, at(3 * HOUR), 1, 1, 4, 4, 4, 4, 0, 7, 6, None),
    ]


def test_resample_to_minutes(history):
    earlier_rows = poll(-HOUR, price=7, fees=3), poll(-HOUR, pair_id=2)
    history_df = history(
        *earlier_rows, poll(125, price=8, fees=None), poll(130, price=9, fees=None)
    )
    assert collect_sorted_tuples(bars.minute_grid(history_df, horizon=120)) == [
        (1, at(0), 7, 100, 0, 3, 0, 60),
        (1, at(60), 7, 100, 0, 3, 0, 61),
        (1, at(120), 9, 100, 0, 3, 2, 0),
    ]


def test_time_window_metrics(history):
    history_df = history(
        poll(0, liquidity=10),
        poll(30, liquidity=100, trades=1, fees=1),
        poll(240, liquidity=300, trades=1, fees=None),
        poll(900, liquidity=0, trades=0, fees=5),
        poll(300, liquidity=100, trades=2, fees=3),
    )
    assert collect_sorted_tuples(bars.compute_time_window_metrics(history_df, [5])) == [
        (1, at(0), 1, 20, 100, 1, 288),
        (1, at(240), 2, 20, 200, 1, 144),
        (1, at(300), 2, 20, 200, 2, 288),
        (1, at(900), 1, 0, 0, 2, None),
    ]


@pytest.mark.usefixtures("any_slicing")
def test_pool_ranking(spark):
    def make_polls(
        pair_id: int, fees: float, end: int = 180, liquidity: tuple = (100, 100, 100)
    ) -> list[tuple]:
        readings = zip(
            (end - 120, end - 60, end), liquidity, (0, 0, 1), (0, None, fees)
        )
        return [poll(second, pair_id, 1, *measures) for second, *measures in readings]

    tied_rows = [*make_polls(2, 1), *make_polls(1, 1, end=120)]
    volatile_rows = make_polls(3, 4, 180, (9, 50, 150))
    zero_liquidity = (0, 0, 0)
    unranked_rows = [
        *make_polls(4, 9),
        *make_polls(5, 9),
        *make_polls(6, 9, end=119),
        *make_polls(7, 0),
        *make_polls(8, 9, 180, zero_liquidity),
    ]
    rows_with_duplicates = [poll(60, 9), *[poll(180, 9, trades=1, fees=0.5)] * 2]
    history_df = make_df(
        spark,
        PAIR_HISTORY,
        [
            *tied_rows,
            *volatile_rows,
            *unranked_rows,
            *rows_with_duplicates,
            *make_polls(10, 9),
        ],
    )
    pairs = make_df(
        spark,
        PAIRS,
        [make_pair(n, 1, 2, hide=n == 4, is_blacklisted=n == 5) for n in range(1, 10)],
    )
    ranking = rankings.pool_ranking(history_df, pairs, [2, 3]).drop(
        "name", "bin_step", "base_fee_percentage"
    )
    expected = [
        ("2m", 1, 2, "pool1", 50, 100, 1, 720, 720),
        ("2m", 2, 3, "pool2", 50, 100, 1, 720, 720),
        ("2m", 3, 1, "pool3", 50, 100, 4, 2880, 288_000 / (100 + 50 * sqrt(2))),
        ("2m", 9, 4, "pool9", 50, 100, 0.5, 360, 360),
    ]
    assert_close(collect_sorted_tuples(ranking), expected)


def test_best_pools_and_net_returns(spark, history):
    history_df = history(
        poll(-HOUR, 1, liquidity=9, fees=1),
        poll(0, 1, price=1, fees=3),
        *(poll(0, pair_id, liquidity=100 * (pair_id != 4)) for pair_id in (2, 3, 4)),
        poll(60, 2, fees=5),
        poll(DAY, 1, price=4, fees=6),
    )
    pairs = make_df(
        spark,
        PAIRS,
        [
            make_pair(1, 2, 1),
            make_pair(2, 1, 2),
            make_pair(3, 1, 2),
            make_pair(4, 1, 2),
        ],
    )
    best_pools = rankings.best_pools_per_market(history_df, pairs, places=2)
    assert collect_sorted_tuples(best_pools) == [
        (1, 2, 1, 1, 3, 10, 5, 100, 5),
        (1, 2, 2, 2, 3, 10, 5, 100, 5),
    ]
    assert collect_sorted_tuples(rankings.compute_net_returns(history_df)) == [
        (1, 100, 5, 4, 20, -15),
        (2, 100, 5, 1, 0, 5),
        (3, 100, 0, 1, 0, 0),
    ]


def test_hourly_yield_ranking(history):
    cumulative_fees = {1: {0: 0, 1: 2, 2: 4, 3: 5, 5: 6}, 2: {0: 0, 1: 2, 2: 3, 3: 9}}
    history_df = history(
        *(
            poll(hour * HOUR, n, fees=fees)
            for n, fees_by_hour in cumulative_fees.items()
            for hour, fees in fees_by_hour.items()
        )
    )
    assert collect_sorted_tuples(
        rankings.rank_pools_by_hourly_yield(history_df, places=1)
    ) == [
        (at(HOUR), 1, 1, 48, None, 1),
        (at(2 * HOUR), 1, 1, 48, 1, 2),
        (at(3 * HOUR), 1, 2, 144, 2, 1),
        (at(5 * HOUR), 1, 1, 24, None, 1),
    ]


def test_signal_backtest(history):
    cumulative_fees = {1: (0, 1, 1, 4, 4, 9), 2: (0, 2, 2, 6, 6, 7), 3: (0, 9, 9)}
    history_df = history(
        *(
            poll(1800 * step, n, fees=fees)
            for n, values in cumulative_fees.items()
            for step, fees in enumerate(values)
        )
    )
    quintiles = [(1, 2, 48, 96), (3, 2, 72, 60)]
    expected = [(signal, *row) for signal in ("adjusted", "plain") for row in quintiles]
    assert (
        collect_sorted_tuples(rankings.backtest_yield_signals(history_df)) == expected
    )


def test_rolling_liquidity_stats(history):
    stats = risk.compute_rolling_liquidity_stats(
        history(poll(0, liquidity=1e9), poll(DAY, liquidity=2), poll(60, liquidity=4)),
        [2],
    )
    expected = [
        (1, 0, at(0), None, None),
        (1, 60, at(60), 4, 0),
        (1, 60, at(60), 5e8 + 2, (1e9 - 4) / sqrt(2)),
        (1, DAY, at(DAY), 3, sqrt(2)),
    ]
    assert_close(collect_sorted_tuples(stats), expected)


def test_risk_profile(history):
    history_df = history(
        poll(0, 2, price=0, liquidity=0),
        poll(0, price=8, liquidity=10),
        poll(30, price=2, liquidity=10),
        poll(180, price=1, liquidity=30),
        poll(60, price=4, liquidity=20),
    )
    assert_close(
        collect_sorted_tuples(risk.compute_risk_profile(history_df)),
        [(1, 1, log(2) * sqrt(1440), 7 / 8, 0), (2, 0, None, None, None)],
    )


def test_trading_streaks(history):
    cumulative_trades = {0: 0, 60: 1, 600: 3, 660: 3, 720: 4, 780: 2, 900: 9, 840: 5}
    history_df = history(
        *(
            poll(second, trades=trades, fees=trades / 2)
            for second, trades in cumulative_trades.items()
        )
    )
    assert collect_sorted_tuples(risk.trading_streaks(history_df, min_polls=2)) == [
        (1, 60, at(60), at(600), 2, 3, 1.5, False),
        (1, 840, at(840), at(900), 2, 7, 3.5, True),
    ]


def test_benchmark_correlation(history):
    log_prices = {1: (0, 1, 0, 2), 2: (0, -2, 0, -4), 3: (0, 0, 0, 0), 4: (0, 1)}
    history_df = history(
        *(
            poll(60 * step, n, exp(log_price))
            for n, values in log_prices.items()
            for step, log_price in enumerate(values)
        )
    )
    assert_close(
        collect_sorted_tuples(
            risk.compute_benchmark_correlation(history_df, min_minutes=2)
        ),
        [(2, 1, 3, -1, -2), (3, 1, 3, None, 0)],
    )


def test_price_spread(spark, history):
    pairs = make_df(
        spark,
        PAIRS,
        [
            make_pair(1, 1, 2),
            make_pair(2, 2, 1),
            make_pair(3, 1, 2),
            make_pair(4, 1, 2),
        ],
    )
    history_df = history(
        poll(0, 1, price=9),
        poll(30, 1, price=2),
        poll(0, 3, price=2),
        poll(0, 4, price=50, liquidity=0),
        poll(60, 1, price=3),
        poll(0, 2, price=0.25, liquidity=200),
    )
    assert collect_sorted_tuples(markets.compute_price_spread(history_df, pairs)) == [
        (1, 2, at(0), 3, 2, 4, 1, 2, 3, 2)
    ]


@pytest.fixture
def two_days(history):
    return history(
        poll(0, 1, liquidity=5, trades=10, fees=1),
        poll(60, 1, liquidity=70, trades=30, fees=None),
        poll(0, 2, liquidity=70),
        poll(DAY, 1, liquidity=20, trades=25, fees=4),
    )


def test_daily_token_totals(spark, two_days):
    tokens = make_df(spark, TOKENS, [(1, "a", "S"), (2, "b", "S")])
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 2), make_pair(2, 2, 2)])
    assert collect_sorted_tuples(
        totals.aggregate_by_token_day(tokens, pairs, two_days)
    ) == [
        (1, FIRST, "a", "S", 1, 70, 20, 0, 1),
        (1, SECOND, "a", "S", 1, 20, -5, 3, 1),
        (2, FIRST, "b", "S", 2, 140, 20, 0, 1),
        (2, SECOND, "b", "S", 1, 20, -5, 3, 1),
    ]


def test_fee_tier_totals(spark, two_days):
    totals_by_day = {
        None: (2, 4, 15, 3, 20),
        FIRST: (2, 3, 20, 0, 0),
        SECOND: (1, 1, -5, 3, None),
    }
    expected = [
        (day, bin_step, fee, *metrics)
        for day, metrics in totals_by_day.items()
        for bin_step in (None, 10)
        for fee in (None, 0.25)
    ]
    assert (
        collect_sorted_tuples(
            totals.aggregate_by_fee_tier(
                two_days,
                make_df(spark, PAIRS, [make_pair(1, 1, 2), make_pair(2, 2, 2)]),
            )
        )
        == expected
    )


def test_cohorts(history, two_days):
    assert collect_sorted_tuples(
        totals.build_pair_cohorts(two_days.union(history(poll(DAY + 5, 3, trades=7))))
    ) == [
        (at(0), 0, 2, 2, 1, 140, 0),
        (at(0), 24, 2, 1, 0, 20, 3),
        (at(DAY), 0, 1, 1, 0, 100, 0),
    ]


def test_liquidity_timeline(history):
    history_df = history(
        poll(0, liquidity=9),
        poll(300, liquidity=0),
        poll(60, 2, liquidity=10),
        poll(30, liquidity=30),
    )
    assert collect_sorted_tuples(
        totals.build_liquidity_timeline(history_df, live_minutes=2)
    ) == [
        (at(0), 1, 1, 30, 1),
        (at(60), 2, 1, 40, 0.75),
        (at(120), 1, 0, 10, 1),
        (at(300), 1, 1, 0, None),
    ]


def test_launchpad_tags(spark):
    records = [
        make_listing_row(1, START_EPOCH_SECONDS, address="a", launchpad="old"),
        make_listing_row(
            2,
            START_EPOCH_SECONDS,
            address="a",
            launchpad=" Pump ",
            tags=["Meme", " meme", None, ""],
            is_blacklisted=True,
        ),
        make_listing_row(
            2, START_EPOCH_SECONDS, pos=1, address="a", launchpad="second"
        ),
        make_listing_row(
            2,
            START_EPOCH_SECONDS,
            pos=2,
            address="b",
            launchpad="pump",
            tags=["MEME", "ai"],
            daily_volume=0.0,
            liquidity="n/a",
        ),
        make_listing_row(
            2,
            START_EPOCH_SECONDS,
            pos=3,
            address="c",
            launchpad=None,
            tags=None,
            fees_24h=None,
        ),
        make_listing_row(2, START_EPOCH_SECONDS, pos=4, address=None),
    ]
    assert collect_sorted_tuples(
        totals.aggregate_by_launchpad_tag(make_df(spark, LISTING_RECORDS, records * 2))
    ) == [
        ("", "", 1, 1, 0, 1.5, 0),
        ("pump", "ai", 1, 0, 0, 0, 2.5),
        ("pump", "meme", 2, 1, 1, 1.5, 5),
    ]


@pytest.mark.usefixtures("any_slicing")
def test_liquidity_flows(spark):
    large_amount = 10**20 - 1
    reserves = [
        (0, 5),
        (large_amount, 4),
        (None, 9),
        (large_amount, 4),
        (large_amount, 6),
        (1, 6),
    ]
    records = [
        make_listing_row(
            9 - n,
            START_EPOCH_SECONDS + n,
            reserve_x_amount=x,
            reserve_y_amount=y,
            liquidity="n/a" if n == 5 else str(n * n),
        )
        for n, (x, y) in enumerate(reserves)
    ]
    assert collect_sorted_tuples(
        flows.classify_liquidity_flows(make_df(spark, LISTING_RECORDS, records * 2))
    ) == [
        ("pool1", 4, at(5), at(4), 1 - large_amount, 0, None, "withdrawal"),
        ("pool1", 5, at(4), at(3), 0, 2, 7, "deposit"),
        ("pool1", 6, at(3), at(1), 0, 0, 8, "price_only"),
        ("pool1", 8, at(1), at(0), large_amount, -1, 1, "swap"),
    ]
