"""Tests for the options and side outputs of the data quality audits."""

from __future__ import annotations

import pytest

from poolscope.functions.times import timestamp_literal
from poolscope.operators.constraints import ConstraintError
from poolscope.quality.records import audit_constraints
from poolscope.quality.store import compute_freshness
from poolscope.schemas import LISTING_RECORDS, PAIRS, TOKENS
from poolscope.sources.quarantine import CONSTRAINT_VIOLATION_RECORDS, Quarantine
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    make_df,
    make_listing_row,
    make_pair,
    collect_sorted_tuples,
)


def run_audit(spark, quarantine: Quarantine, records: list[dict]):
    tokens = make_df(spark, TOKENS, [(1, "mint1", "A"), (2, "mint2", "B")])
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 2)])
    return audit_constraints(
        make_df(spark, LISTING_RECORDS, records), tokens, pairs, quarantine, strict=True
    )


def test_strict_audit_accepts_valid_records(spark, tmp_path):
    report = run_audit(
        spark,
        Quarantine(spark, str(tmp_path)),
        [make_listing_row(1, START_EPOCH_SECONDS)] * 2,
    )
    assert collect_sorted_tuples(report, "violations") == [(0,)] * 16


def test_strict_audit_raises_after_quarantining_invalid_records(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    records = [
        make_listing_row(1, START_EPOCH_SECONDS),
        make_listing_row(
            1,
            START_EPOCH_SECONDS,
            pos=1,
            address="new",
            mint_x="m",
            mint_y="m",
            liquidity="n/a",
        ),
    ]
    with pytest.raises(ConstraintError, match=r"unique:mint \(1\)"):
        run_audit(spark, quarantine, records)
    violated_rules = [
        "unique:mint",
        "foreign_key:mint_x",
        "foreign_key:mint_y",
        "not_null:liquidity",
        "foreign_key:address",
    ]
    assert collect_sorted_tuples(
        quarantine.read(CONSTRAINT_VIOLATION_RECORDS), "pos", "reasons"
    ) == [(1, violated_rules)]


def test_dataset_is_stale_when_older_than_one_minute_or_empty(spark):
    timestamps = {"fresh": [at(0), at(40)], "stale": [at(39)], "void": []}
    datasets = {
        name: make_df(spark, "time timestamp", zip(values))
        for name, values in timestamps.items()
    }
    assert collect_sorted_tuples(
        compute_freshness(datasets, timestamp_literal(START_EPOCH_SECONDS + 100))
    ) == [
        ("fresh", 2, at(40), 60, False),
        ("stale", 1, at(39), 61, True),
        ("void", 0, None, None, True),
    ]
