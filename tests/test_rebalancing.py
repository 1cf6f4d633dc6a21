"""Tests for the rebalancing backtest against hand-computed results and, across block sizes, a sequential reference."""

from __future__ import annotations

import random
from itertools import accumulate
from math import sqrt

import pytest

from poolscope.reports.rebalancing import backtest_rebalancing
from poolscope.schemas import PAIR_HISTORY, PAIRS
from tests.support import (
    assert_close,
    at,
    make_df,
    make_pair,
    poll,
    collect_sorted_tuples,
)


def test_out_of_range_row_closes_position_and_opens_the_next(spark):
    readings = [(1, 100, None), (2, 100, 1), (0, 7, 3), (4, 100, None), (1, 0, 8)]
    rows = [
        poll(60 * n, 1, price, liquidity, fees=fees)
        for n, (price, liquidity, fees) in enumerate(readings)
    ]
    history = make_df(spark, PAIR_HISTORY, [*rows, *rows, poll(0, 2), poll(0, 3)])
    pairs = make_df(
        spark,
        PAIRS,
        [make_pair(1, 1, 2, bin_step=10_000), make_pair(2, 1, 2, bin_step=0)],
    )
    value_vs_hold = 2 * sqrt(4) / (1 + 4)
    expected = [
        (1, 1, at(0), at(180), 3, "above", 4, 0.02, value_vs_hold + 0.02),
        (1, 2, at(180), at(240), 2, "below", 0.25, 0.1, value_vs_hold + 0.1),
        (1, 3, at(240), at(240), 1, "open", 1, None, None),
    ]
    assert_close(
        collect_sorted_tuples(backtest_rebalancing(history, pairs, bins=1)), expected
    )


@pytest.mark.usefixtures("any_slicing")
@pytest.mark.parametrize("block_rows", [1, 20])
def test_positions_match_sequential_reference_across_block_sizes(spark, block_rows):
    rng = random.Random(8)
    rows = []
    expected = []
    max_price_ratio = 1.001**35
    for pair_id, row_count in enumerate([400, 40, 19, 1]):
        prices = list(
            accumulate(
                (rng.uniform(0.98, 1.02) for _ in range(row_count)),
                lambda price, factor: price * factor,
            )
        )
        rows += [poll(second, pair_id, price) for second, price in enumerate(prices)]
        open_times = [0]
        for second, price in enumerate(prices):
            if (
                not 1 / max_price_ratio
                <= price / prices[open_times[-1]]
                <= max_price_ratio
            ):
                open_times.append(second)
        intervals = enumerate(zip(open_times, [*open_times[1:], row_count - 1]), 1)
        expected += [
            (pair_id, position_no, at(start), end - start + 1)
            for position_no, (start, end) in intervals
        ]
    pairs = make_df(spark, PAIRS, [make_pair(pair_id, 1, 2) for pair_id in range(4)])
    positions = backtest_rebalancing(
        make_df(spark, PAIR_HISTORY, rows), pairs, block_rows=block_rows
    )
    assert (
        collect_sorted_tuples(positions, "pair_id", "position_no", "opened_at", "polls")
        == expected
    )
