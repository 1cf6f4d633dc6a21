"""Tests for the token graph analyses, checked against brute-force results."""

from __future__ import annotations

import random
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pytest

from poolscope.network import hub_prices
from poolscope.network.centrality import token_centrality
from poolscope.network.components import token_components
from poolscope.network.lookalikes import lookalike_symbols
from poolscope.network.triangles import find_triangles
from poolscope.operators import joins
from poolscope.schemas import PAIR_HISTORY, PAIRS, TOKENS
from tests.support import make_df, make_pair, poll, collect_sorted_tuples


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request, monkeypatch):
    """Run a test twice: with the default broadcast limit, and with a zero limit to force shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def make_token_graph(spark, token_count: int, edges: list[tuple[int, int]]):
    tokens = make_df(spark, TOKENS, [(n, f"mint{n}", None) for n in range(token_count)])
    return tokens, make_df(
        spark, PAIRS, [make_pair(n, x, y) for n, (x, y) in enumerate(edges)]
    )


def test_each_long_chain_forms_one_connected_component(spark):
    shuffled_ids = random.Random(3).sample(range(100, 200), 100)
    components = token_components(
        *make_token_graph(
            spark,
            201,
            [*pairwise(range(100)), *pairwise(shuffled_ids), (5, 5), (1, 999)],
        )
    )
    assert collect_sorted_tuples(components) == [
        *((n, 0, 100, 100) for n in range(100)),
        *((n, 100, 100, 99) for n in range(100, 200)),
        (200, 200, 1, 0),
    ]


@pytest.mark.usefixtures("any_join")
def test_hub_prices_use_most_liquid_pool_on_shortest_path(spark):
    quotes = {(1, 0): (2, 5), (0, 1): (4, 9), (0, 6): (1, 1), (0, 7): (1, 1)}
    quotes |= {(2, 1): (8, 1), (2, 3): (4, 1), (4, 3): (3, 1), (5, 0): (1, 0)}
    history = [
        poll(0, n, price, liquidity)
        for n, (price, liquidity) in enumerate(quotes.values())
    ]
    prices = hub_prices.hub_prices(
        *make_token_graph(spark, 8, list(quotes)), make_df(spark, PAIR_HISTORY, history)
    )
    assert collect_sorted_tuples(prices)[:6] == [
        (0, 0, None, 1),
        (1, 1, 1, 0.25),
        (2, 2, 4, 2),
        (3, 3, 5, 0.5),
        (4, 4, 6, 1.5),
        (5, None, None, None),
    ]


@pytest.mark.usefixtures("any_join")
def test_centrality_is_within_one_percent_of_the_exact_solution(spark):
    rng = random.Random(4)
    edges = [(0, n) for n in range(1, 200)] + [
        *pairwise(range(199, 230)),
        (230, 231),
        (231, 230),
        (3, 3),
    ]
    weights = [10 ** rng.uniform(-6, 9) for _ in edges]
    _, pairs = make_token_graph(spark, 0, [*edges, (0, 500)])
    history = [
        poll(60, n, liquidity=weight) for n, weight in enumerate([*weights, 0.0])
    ] + [poll(0, len(edges))]

    adjacency = np.zeros((232, 232))
    for (x, y), weight in zip(edges, weights):
        adjacency[[x, y], [y, x]] += weight * (x != y)
    exact_scores = np.linalg.solve(
        np.eye(232) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(232, 0.15 / 232)
    )
    ids, degrees, liquidity, scores = zip(
        *collect_sorted_tuples(
            token_centrality(pairs, make_df(spark, PAIR_HISTORY, history))
        )
    )
    assert (list(ids), list(degrees)) == (
        list(range(232)),
        list((adjacency > 0).sum(axis=0)),
    )
    assert liquidity == pytest.approx(adjacency.sum(axis=0))
    assert scores == pytest.approx(exact_scores, rel=0.01)


def test_each_triangle_is_found_once(spark):
    rng = random.Random(5)
    markets = {
        (a, b)
        for a, b in combinations(range(25), 2)
        if 12 in (a, b) or rng.random() < 0.2
    }
    expected = [
        vertices
        for vertices in combinations(range(25), 3)
        if markets.issuperset(combinations(vertices, 2))
    ]
    assert (
        collect_sorted_tuples(
            find_triangles(make_df(spark, "token_a bigint, token_b bigint", markets))
        )
        == expected
    )


def test_symbol_matching_ignores_case_width_and_punctuation_but_not_accents_or_scripts(
    spark,
):
    symbols = [
        "COIN1",
        "ｃｏｉｎ①",
        " $co​in-1",
        "CÓIN1",
        "CÓIN1",
        "СOIN1",
        "$",
        "!",
        None,
        None,
    ]
    tokens = make_df(
        spark, TOKENS, [(n, f"mint{n}", symbol) for n, symbol in enumerate(symbols)]
    )
    groups = lookalike_symbols(
        tokens,
        make_df(
            spark, PAIRS, [make_pair(1, 1, 1), make_pair(2, 1, 5), make_pair(3, 0, 0)]
        ),
    )
    assert collect_sorted_tuples(
        groups, "token_id", "folded", "group_size", "pools", "main_token_id"
    ) == [
        (0, "coin1", 3, 1, 1),
        (1, "coin1", 3, 2, 1),
        (2, "coin1", 3, 0, 1),
        (3, "cóin1", 2, 0, 3),
        (4, "cóin1", 2, 0, 3),
    ]


def test_chains_and_cycles_are_priced_in_far_fewer_iterations_than_hops(spark):
    cycle = pairwise([*range(41), 0])
    chain = pairwise([0, *range(41, 160)])
    disconnected_cycle = pairwise([*range(160, 170), 160])
    edges = [*cycle, *chain, *disconnected_cycle]
    tokens = make_df(spark, TOKENS, [(n, str(n), None) for n in range(170)])
    pairs = make_df(
        spark, PAIRS, [make_pair(n, x, y) for n, (x, y) in enumerate(edges)]
    )
    history = make_df(
        spark, PAIR_HISTORY, [poll(0, n, price=0.5) for n in range(len(edges))]
    )
    with mock.patch.object(hub_prices, "stage", wraps=hub_prices.stage) as stage_spy:
        prices = collect_sorted_tuples(
            hub_prices.hub_prices(tokens, pairs, history),
            "token_id",
            "hops",
            "hub_price",
        )
    signed_hops = [*range(21), *range(-20, 0), *range(1, 120)]
    assert prices[:160] == [
        (n, abs(hops), 2.0**hops) for n, hops in enumerate(signed_hops)
    ]
    assert prices[160:] == [(n, None, None) for n in range(160, 170)]
    assert stage_spy.call_count < 25
