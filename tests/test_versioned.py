"""Tests for VersionedTable replace and upsert, and the tables maintained with them."""

from __future__ import annotations

from unittest import mock

import pytest

from poolscope.functions.times import DAY
from poolscope.plans.attributes import CurrentAttributes
from poolscope.plans.daily_summary import DailySummary
from poolscope.plans.ingest import build_snapshot_from_records
from poolscope.schemas import LISTING_RECORDS, PAIR_HISTORY, PAIRS
from poolscope.sources import versioned
from poolscope.sources.versioned import VersionedTable
from tests.support import (
    START_EPOCH_SECONDS,
    make_df,
    make_listing_row,
    make_pair,
    poll,
    collect_sorted_tuples,
)


def rows(spark, *values):
    return make_df(spark, "key int, value string", values)


def test_upsert_keeps_latest_rows_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_CHECK", 3)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step in range(7):
        changes = {
            key: [(key, f"{step}.{n}") for n in range(1 + step % 2)]
            for key in (step % 3, step + 10)
        }
        expected |= changes
        table.upsert(rows(spark, *sum(changes.values(), [])))
        assert collect_sorted_tuples(table.read()) == sorted(sum(expected.values(), []))
    assert collect_sorted_tuples(
        VersionedTable(spark, str(tmp_path), ["key"]).read()
    ) == collect_sorted_tuples(table.read())
    assert len(list(tmp_path.iterdir())) == 5


def test_upsert_skips_existing_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"]).upsert(
        rows(spark, (1, "first")), version=4
    )
    assert collect_sorted_tuples(
        table.upsert(rows(spark, (1, "again")), version=4).read()
    ) == [(1, "first")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(rows(spark, (1, "kept")))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr(
                "int(id) AS key", "if(id < 8, 'new', raise_error('lost')) AS value"
            )
        )
    assert collect_sorted_tuples(table.read()) == [(1, "kept")]
    assert collect_sorted_tuples(table.replace(rows(spark, (2, "retried"))).read()) == [
        (2, "retried")
    ]


def test_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    previous_run_folder = (
        VersionedTable(spark, str(tmp_path))
        .replace(rows(spark, (0, "old")))
        .full_version_folder()
    )
    table = VersionedTable(spark, str(tmp_path))
    for step in range(3):
        table.replace(rows(spark, (step, "new")))
    assert table.superseded()[0] == previous_run_folder
    assert len(table.superseded()) == 2
    assert (tmp_path / "notes.txt").exists()


def test_late_poll_reallocates_daily_volume_exactly_once_after_failure(spark, tmp_path):
    history = make_df(
        spark,
        PAIR_HISTORY,
        [poll(0, trades=10, fees=1), poll(2 * DAY, trades=40, fees=7)],
    )
    late_record = make_listing_row(
        5,
        START_EPOCH_SECONDS + DAY,
        cumulative_trade_volume="15",
        cumulative_fee_volume=None,
    )
    snapshot = build_snapshot_from_records(
        make_df(spark, LISTING_RECORDS, [late_record])
    )
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 2)])
    summary = DailySummary(spark, str(tmp_path)).build(history)
    with mock.patch.object(
        VersionedTable, "upsert", side_effect=OSError
    ), pytest.raises(OSError):
        summary.merge(snapshot, pairs, history)
    for _ in range(2):
        daily_rows = (
            DailySummary(spark, str(tmp_path)).merge(snapshot, pairs, history).read()
        )
        metrics = [
            row[1:]
            for row in collect_sorted_tuples(
                daily_rows, "day", "polls", "new_polls", "trade_volume", "fee_volume"
            )
        ]
        assert metrics == [(1, 0, 0, 0), (1, 1, 5, 0), (1, 0, 25, 6)]


def test_late_poll_does_not_revert_blacklist_flag(spark, tmp_path):
    current_attributes = CurrentAttributes(spark, str(tmp_path)).begin(
        make_df(spark, PAIRS, [make_pair(1, 1, 2)])
    )
    blacklisted_record = make_listing_row(
        2, START_EPOCH_SECONDS + 60, is_blacklisted=True
    )
    for row in (
        blacklisted_record,
        make_listing_row(9, START_EPOCH_SECONDS),
        blacklisted_record,
    ):
        current_attributes.merge(make_df(spark, LISTING_RECORDS, [row]))
        assert collect_sorted_tuples(
            current_attributes.read(), "pair_id", "is_blacklisted", "action"
        ) == [(1, True, "updated")]
