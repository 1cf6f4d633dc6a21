"""Tests for the sketch-based estimates, checked against exact results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from poolscope.reports import queries
from poolscope.reports.sketches import (
    PERCENTILES,
    find_frequent_tokens,
    hourly_summaries,
    estimate_distinct_counts_by_period,
)
from poolscope.schemas import PAIR_HISTORY, PAIRS
from poolscope.sql_text import load_sql
from tests.support import make_df, make_pair, poll, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    periods_sql = (
        "unnest([strftime(hour, '%Y-%m-%dT%H'), strftime(hour, '%Y-%m-%d'), 'all'])"
    )
    exact_counts_sql = f"""
        SELECT period, count(*) // 2 AS rows, count(DISTINCT pair_id) AS pairs, count(DISTINCT token) AS tokens
        FROM (SELECT pair_id, {periods_sql} AS period FROM ({load_sql("history_utc")}))
        JOIN (SELECT id AS pair_id, unnest([mint_x_id, mint_y_id]) AS token FROM pairs) USING (pair_id)
        GROUP BY ALL
    """
    estimates = collect_sorted_tuples(queries.approx_listed_pairs(spark, data_dir))
    for estimate, expected in zip(
        estimates,
        collect_sorted_tuples(run_sql(data_dir, exact_counts_sql)),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_unknown_pair_is_counted_but_adds_no_tokens(spark):
    history = make_df(spark, PAIR_HISTORY, [poll(0, 1), poll(0, 1), poll(3600, 2)])
    summaries = hourly_summaries(history, make_df(spark, PAIRS, [make_pair(1, 7, 7)]))
    assert collect_sorted_tuples(estimate_distinct_counts_by_period(summaries)) == [
        ("2024-01-01", 3, 2, 1),
        ("2024-01-01T00", 2, 1, 1),
        ("2024-01-01T01", 1, 1, 0),
        ("all", 3, 2, 1),
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    liquidity_sql = f"SELECT created_at::DATE, bin_step, liquidity FROM ({load_sql('history_utc')}) JOIN pairs ON id = pair_id"
    for day, bin_step, liquidity in collect_sorted_tuples(
        run_sql(data_dir, liquidity_sql)
    ):
        groups[day, bin_step].append(liquidity)
    for day, bin_step, count, *estimates in collect_sorted_tuples(
        queries.approx_liquidity_quantiles(spark, data_dir)
    ):
        values = groups.pop((day, bin_step))
        assert count == len(values)
        for percentile, estimate in zip(PERCENTILES, estimates):
            min_rank = values.index(estimate)
            assert (
                min_rank / count - 0.005
                <= percentile / 100
                <= (min_rank + values.count(estimate)) / count + 0.005
            )
    assert not groups


def test_finds_frequent_tokens_in_high_cardinality_input(spark):
    records = spark.range(110_000).selectExpr(
        "struct(double(id < 100000) AS hour_24) AS volume",
        "CASE WHEN id % 200 < 3 THEN 'just enough' WHEN id % 200 = 3 THEN 'too few' ELSE string(id) END AS mint_x",
        "if(id % 2 = 0, 'hub', NULL) AS mint_y",
    )
    mints, counts, totals = zip(*collect_sorted_tuples(find_frequent_tokens(records)))
    assert (mints, totals) == (("hub", "just enough"), (150_000, 150_000))
    assert counts == (50_000, 1_500)
