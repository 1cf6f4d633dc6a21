"""Tests for each audit on small inputs with hand-computed results. Malformed pages and lines are synthetic."""

from __future__ import annotations

import datetime

from poolscope.plans.attributes import build_attribute_versions
from poolscope.plans.ingest import parse_and_materialise_pages, compute_poll_counts
from poolscope.quality import drift, polls, records, store
from poolscope.schemas import (
    ARCHIVE_LINES,
    LISTING_PAGES,
    LISTING_RECORDS,
    PAIR_HISTORY,
    PAIRS,
    SOURCE_RESPONSES,
    TOKENS,
)
from poolscope.sources.fetching import PagingPolicy
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    body,
    make_df,
    make_listing_row,
    make_pair,
    poll,
    make_api_record,
    collect_sorted_tuples,
)


def make_page_body(**volumes: float | None) -> str:
    return body(
        *(make_api_record(address, volume) for address, volume in volumes.items())
    )


def make_landed_pages(spark, bodies: dict[int, dict[int, str]]):
    """Build a pages DataFrame from bodies keyed by poll ID and page number, duplicating every row."""
    rows = [
        (poll_id, n, START_EPOCH_SECONDS + n, text)
        for poll_id, pages in bodies.items()
        for n, text in pages.items()
    ]
    return make_df(spark, LISTING_PAGES, rows * 2)


def test_page_cutoff(spark):
    pages = {
        1: {
            0: make_page_body(a=5, b=0),
            1: make_page_body(c=4),
            2: make_page_body(d=3, e=0),
            3: "<html>",
            4: make_page_body(f=2, g=1),
        },
        2: {0: make_page_body(a=None), 2: make_page_body(b=-1), 4: make_page_body(c=1)},
        3: {0: make_page_body(), 1: make_page_body(a=1), 5: make_page_body(b=0)},
    }
    cutoffs = polls.compute_page_cutoff(
        make_landed_pages(spark, pages), PagingPolicy(wave_size=2)
    )
    assert collect_sorted_tuples(cutoffs) == [
        (1, 1, 4, 1, 3, 2),
        (2, None, 3, 0, 1, 0),
        (3, 0, 2, 1, 1, 0),
    ]


def test_poll_counts(spark):
    pages = {
        1: {
            0: make_page_body(a=5, b=0),
            1: body(
                make_api_record("a"), make_api_record(None), make_api_record(None), None
            ),
            7: "{",
        },
        2: {0: "[]"},
    }
    counts = compute_poll_counts(
        parse_and_materialise_pages(make_landed_pages(spark, pages))
    )
    assert collect_sorted_tuples(counts) == [
        (1, at(7), 3, 1, 6, 4, 2),
        (2, at(0), 1, 1, 0, 0, 0),
    ]


def test_listing_order(spark):
    pages = {
        1: {
            0: make_page_body(a=5, b=5, c=None),
            1: "",
            3: make_page_body(a=6, d=1),
            4: make_page_body(e=None, f=2),
        },
        2: {1: "<html>"},
    }
    assert collect_sorted_tuples(
        polls.audit_listing_order(make_landed_pages(spark, pages))
    ) == [(1, 2, 2, 3, 6, 1, 2), (2, 2, None, None, 0, 0, 0)]


def test_retry_report(spark):
    statuses = {
        (1, 0): {1: 429, 2: None, 3: 204, 4: 429},
        (1, 1): {1: 302, 11: 200},
        (2, 0): {11: 200},
    }
    rows = [
        (*key, n, START_EPOCH_SECONDS, 10 * n, status, None)
        for key, attempts in statuses.items()
        for n, status in attempts.items()
    ]
    assert collect_sorted_tuples(
        polls.build_retry_report(make_df(spark, SOURCE_RESPONSES, rows * 2))
    ) == [(1, 2, 4, 1, 1, 1, 1, 1560)]


def test_schema_drift(spark):
    pages = {
        "00": '[{"apr": 1, "new": null}, null]',
        "07": '[{"apr": 2, "apr": "2"}, {"APR": []}]',
        "61": "[{}]",
    }
    lines = [
        f'{{"timestamp": "2024_01_01T00_{n}:00", "data": {{"pairs": {text}}}}}'
        for n, text in pages.items()
    ]
    report = drift.detect_schema_drift(
        make_df(
            spark,
            ARCHIVE_LINES,
            [("file", *row) for row in enumerate([*lines, lines[0]])],
        )
    )
    day = datetime.date(2024, 1, 1)
    assert collect_sorted_tuples(
        report.where("lower(field) IN ('apr', 'new', 'name')")
    ) == [
        (day, "APR", "array", 1, at(420), at(420), False),
        (day, "apr", "missing", 1, at(420), at(420), True),
        (day, "apr", "number", 2, at(0), at(0), True),
        (day, "apr", "string", 1, at(420), at(420), True),
        (day, "name", "missing", 4, at(0), at(420), True),
        (day, "new", "null", 2, at(0), at(0), False),
    ]


def test_load_log(spark):
    incoming = [
        make_listing_row(1, START_EPOCH_SECONDS),
        make_listing_row(
            1,
            START_EPOCH_SECONDS,
            pos=1,
            address="broken",
            mint_x="never",
            liquidity="n/a",
        ),
        make_listing_row(2, START_EPOCH_SECONDS, address="new", mint_x="m", mint_y="m"),
        make_listing_row(3, START_EPOCH_SECONDS, address="new", mint_x="m"),
        make_listing_row(3, START_EPOCH_SECONDS, pos=1),
        make_listing_row(4, START_EPOCH_SECONDS, daily_volume=0.0),
    ]
    log = records.build_load_log(
        make_df(spark, LISTING_RECORDS, incoming * 2),
        make_df(spark, TOKENS, [(1, "mint1", "T1")]),
        make_df(spark, PAIRS, [make_pair(1, 1, 2)]),
        make_df(spark, PAIR_HISTORY, [poll(0, snapshot_id=1)] * 2),
    )
    expected = {
        "pair_history": [(0, 2), (1, 3), (2, 5), (0, 5)],
        "pairs": [(0, 1), (1, 2), (0, 2), (0, 2)],
        "tokens": [(1, 2), (1, 3), (0, 3), (0, 3)],
    }
    assert collect_sorted_tuples(log) == [
        (n + 1, table, *counts[n])
        for n in range(4)
        for table, counts in expected.items()
    ]


def test_symbol_conflicts(spark):
    names = [
        ("A-B", "a", "b"),
        ("a-B", "a", "b"),
        ("A-", "a", "c"),
        ("none", "b", "b"),
        ("D-x-E", "d", None),
    ]
    incoming = [
        make_listing_row(n, START_EPOCH_SECONDS, name=name, mint_x=x, mint_y=y)
        for n, (name, x, y) in enumerate(names)
    ]
    tokens = make_df(spark, TOKENS, [(1, "b", "B"), (2, "c", None), (3, "d", "D")])
    assert collect_sorted_tuples(
        records.find_symbol_conflicts(
            make_df(spark, LISTING_RECORDS, incoming * 2), tokens
        )
    ) == [
        ("a", "A", 2, 0, 2, None),
        ("a", "a", 1, 1, 2, None),
        ("c", "", 1, 2, 1, None),
        ("d", "D-x", 1, 4, 1, "D"),
    ]


def test_fee_reconciliation(spark):
    counters = {-9000: 1, -8000: 2, -7000: None, 0: 7, 30: None, 61: 99}
    history = make_df(
        spark,
        PAIR_HISTORY,
        [poll(second, fees=fees) for second, fees in counters.items()] * 2,
    )
    incoming = [
        make_listing_row(1, START_EPOCH_SECONDS),
        make_listing_row(2, START_EPOCH_SECONDS + 60),
        make_listing_row(2, START_EPOCH_SECONDS, pos=1, address="pool2"),
    ]
    incoming.append(make_listing_row(3, START_EPOCH_SECONDS, address="not stored"))
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 2), make_pair(2, 1, 2)])
    assert collect_sorted_tuples(
        records.reconcile_fees(
            make_df(spark, LISTING_RECORDS, incoming), pairs, history
        )
    ) == [
        (1, 1, at(0), 1, 5, 5, 0),
        (2, 1, at(60), 1, 5, 5, 60),
        (2, 2, at(0), 1, None, None, None),
    ]


def test_integrity_audit(spark):
    audit = store.audit_integrity(
        make_df(spark, TOKENS, [(1, "a", None), (1, "b", None), (2, "b", None)]),
        make_df(
            spark, PAIRS, [make_pair(1, 1, 1), make_pair(2, 9, 1, pair_address="pool1")]
        ),
        make_df(
            spark,
            PAIR_HISTORY,
            [poll(0), poll(0), poll(30), poll(600, snapshot_id=0), poll(0, pair_id=7)],
        ),
    )
    assert set(collect_sorted_tuples(audit, "table_name", "checked_rows")) == {
        ("tokens", 3),
        ("pairs", 2),
        ("pair_history", 5),
    }
    assert collect_sorted_tuples(audit, "table_name", "rule", "violations") == [
        ("pair_history", "foreign_key:pair_id", 1),
        ("pair_history", "unique:minute", 2),
        ("pair_history", "unique:poll", 2),
        ("pairs", "foreign_key:mint_x_id", 1),
        ("pairs", "foreign_key:mint_y_id", 0),
        ("pairs", "no_history", 1),
        ("pairs", "same_token", 1),
        ("pairs", "unique:id", 0),
        ("pairs", "unique:pair_address", 1),
        ("tokens", "unique:id", 1),
        ("tokens", "unique:mint", 1),
        ("tokens", "unused", 1),
    ]


def test_history_gaps(spark):
    rows = [
        poll(0),
        poll(119, trades=9),
        poll(180, trades=4),
        poll(200, trades=5),
        poll(600, trades=8),
        poll(300, 2),
    ]
    gaps = store.find_history_gaps(make_df(spark, PAIR_HISTORY, rows * 2))
    assert collect_sorted_tuples(gaps) == [
        (1, at(120), at(120), 1, -5),
        (1, at(240), at(540), 6, 3),
    ]


def test_attribute_versions(spark):
    changes = [{}, {"base_fee_percentage": "15e-1"}, {"hide": None}, {"hide": True}, {}]
    incoming = [
        make_listing_row(9 - n, START_EPOCH_SECONDS + n, **change)
        for n, change in enumerate(changes)
    ]
    assert collect_sorted_tuples(
        build_attribute_versions(make_df(spark, LISTING_RECORDS, incoming * 2))
    ) == [
        ("pool1", 1, "T1-T2", 1.5, False, False, at(0), at(3), 2),
        ("pool1", 2, "T1-T2", 1.5, True, False, at(3), at(4), 1),
        ("pool1", 3, "T1-T2", 1.5, False, False, at(4), None, 1),
    ]
