"""Tests for creating, loading and maintaining the store."""

from __future__ import annotations

from unittest import mock

import pytest

from poolscope import files
from poolscope.functions.times import DAY
from poolscope.operators.constraints import ConstraintError, find_insert_violations
from poolscope.plans import load, maintenance
from poolscope.plans.analysis import analyse
from poolscope.plans.ingest import (
    parse_and_materialise_pages,
    build_snapshot_from_pages,
)
from poolscope.plans.refresh import load_pages, refresh
from poolscope.plans.steps import load_preview
from poolscope.schemas import LISTING_PAGES, PAIR_HISTORY, PAIRS, TOKENS
from poolscope.sources.quarantine import (
    INCOMPLETE_HISTORY,
    INCOMPLETE_RECORDS,
    UNREADABLE_PAGES,
)
from poolscope.sources.store import ANALYSIS, Store, create_scratch_store
from poolscope.sources.tables import read_table
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    THREE_POLLS,
    collect_store_tables,
    make_df,
    make_pair,
    poll,
    collect_sorted_tuples,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store's folder")).create()


def test_create_is_idempotent_and_flags_default_to_false(spark, store):
    store.insert(TOKENS, make_df(spark, TOKENS, [(1, "mint1", None)]))
    store.insert(
        PAIRS,
        make_df(spark, PAIRS, [make_pair(1, 1, 1)]).drop("hide", "is_blacklisted"),
    )
    spark.sql(
        f"INSERT INTO {store.qualified('pairs')} VALUES (2, 'pool2', 'A-A', 1, 1, 5, 1, DEFAULT, DEFAULT)"
    )
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, [poll(0, 1), poll(DAY, 2)]))
    for reopened in (
        store.create(),
        Store(spark, store.folder, database="after_a_restart").create(),
    ):
        flags = collect_sorted_tuples(
            reopened.view(), "pair_address", "hide", "is_blacklisted"
        )
        assert flags == [("pool1", False, False), ("pool2", False, False)]


def test_first_occurrence_determines_ids_and_values(loaded_store):
    assert collect_sorted_tuples(loaded_store.read(TOKENS)) == [
        (1, "a", "A"),
        (2, "b", "B2"),
        (3, "c", "C"),
        (4, "d", None),
    ]
    pairs = loaded_store.read(PAIRS)
    assert collect_sorted_tuples(
        pairs, "id", "pair_address", "name", "mint_x_id", "mint_y_id", "is_blacklisted"
    ) == [
        (1, "ab", "A-B1", 1, 2, False),
        (2, "bc", "B2-C", 2, 3, False),
        (3, "da", "DA", 4, 1, False),
    ]
    assert collect_sorted_tuples(
        loaded_store.read(PAIR_HISTORY), "snapshot_id", "pair_id"
    ) == [(1, 1), (1, 2), (2, 1), (2, 3), (3, 1)]


def test_invalid_input_is_quarantined_with_reasons(loaded_store):
    incomplete = loaded_store.quarantine.read(INCOMPLETE_RECORDS)
    assert collect_sorted_tuples(incomplete, "address", "reasons") == [
        ("broken", ["not_null:bin_step", "not_null:liquidity"])
    ]
    assert collect_sorted_tuples(
        loaded_store.quarantine.read(UNREADABLE_PAGES), "body", "reasons"
    ) == [("<html>", ["unreadable"])]


def test_incremental_load_matches_full_load(spark, store, loaded_store):
    pages = make_df(spark, LISTING_PAGES, THREE_POLLS)
    load_pages(store, pages.where("snapshot_id = 1"))
    reports = load.report_load(store, load_pages(store, pages))
    assert collect_store_tables(store) == collect_store_tables(loaded_store)
    assert [
        (r.table_name, r.new_rows, r.total_rows, len(r.sample)) for r in reports
    ] == [
        ("tokens", 1, 4, 4),
        ("pairs", 1, 3, 3),
        ("pair_history", 3, 5, 3),
    ]


def test_load_preview_matches_load_report_samples(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    store = create_scratch_store(spark, data_dir)
    previews = load_preview(spark, data_dir).collect()
    for report in load.report_load(
        store, load_pages(store, read_table(spark, data_dir, LISTING_PAGES))
    ):
        expected = [row.asDict() for row in report.sample]
        actual = [
            {name: row[name] for name in expected[0]}
            for row in previews
            if row.table_name == report.table_name
        ]
        assert actual == expected and len(actual) == load.SAMPLE_ROWS


@pytest.mark.parametrize("failing", [PAIRS, PAIR_HISTORY], ids=lambda table: table.name)
def test_rerun_completes_load_interrupted_between_tables(
    spark, store, loaded_store, failing
):
    pages = make_df(spark, LISTING_PAGES, THREE_POLLS)
    original_insert = store.insert

    def insert_or_fail(table, rows):
        if table is failing:
            raise OSError("lost the cluster")
        original_insert(table, rows)

    with mock.patch.object(store, "insert", insert_or_fail), pytest.raises(OSError):
        load_pages(store, pages)
    load_pages(store, pages)
    assert collect_store_tables(store) == collect_store_tables(loaded_store)


def test_refresh_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    pages = make_df(spark, LISTING_PAGES, THREE_POLLS)
    first_result = collect_sorted_tuples(refresh(store, pages)), collect_store_tables(
        store
    )
    assert len(first_result[0]) == 2
    assert (
        collect_sorted_tuples(refresh(store, pages)),
        collect_store_tables(store),
    ) == first_result
    assert (
        collect_sorted_tuples(spark.table(store.qualified(ANALYSIS))) == first_result[0]
    )


def test_strict_load_writes_nothing_on_constraint_violation(spark, store):
    with pytest.raises(ConstraintError) as exc_info:
        load_pages(store, make_df(spark, LISTING_PAGES, THREE_POLLS), strict=True)
    rules = ["not_null:bin_step", "not_null:liquidity", "hyphen:name", "unique:mint"]
    assert exc_info.value.violations == dict.fromkeys(rules, 1)
    assert collect_store_tables(store) == [[], [], []]


def test_find_insert_violations_detects_each_constraint_type(spark):
    schema = "id int, key string, parent int"
    existing_rows = make_df(
        spark, schema, [(1, "old", 1), (2, "twice", 1), (3, "twice", 1)]
    )
    new_rows = make_df(
        spark, schema, [(4, "old", 1), (5, "new", 9), (5, "other", None)]
    )
    violations = find_insert_violations(
        new_rows, existing_rows, ["parent"], ["id", "key"], {"parent": existing_rows}
    )
    assert collect_sorted_tuples(violations) == [
        ("foreign_key:parent",),
        ("not_null:parent",),
        ("unique:id",),
        ("unique:key",),
    ]


def test_append_history_quarantines_unknown_addresses(spark, store):
    store.insert(PAIRS, make_df(spark, PAIRS, [make_pair(7, 1, 2, pair_address="ab")]))
    load.append_history(
        store,
        build_snapshot_from_pages(
            parse_and_materialise_pages(make_df(spark, LISTING_PAGES, THREE_POLLS))
        ),
    )
    assert collect_sorted_tuples(
        store.read(PAIR_HISTORY), "snapshot_id", "pair_id"
    ) == [(1, 7), (2, 7), (3, 7)]
    assert collect_sorted_tuples(
        store.quarantine.read(INCOMPLETE_HISTORY), "address", "reasons"
    ) == [
        ("bc", ["unknown_address"]),
        ("broken", ["unknown_address", "not_null:liquidity"]),
        ("da", ["unknown_address"]),
    ]


@pytest.mark.parametrize("poll_count", [0, 2, load.MAX_POLL_IDS_IN_FILTER + 1])
def test_filter_by_polls_handles_small_and_large_id_sets(spark, poll_count):
    history = make_df(
        spark,
        PAIR_HISTORY,
        [poll(second) for second in (1, 1, load.MAX_POLL_IDS_IN_FILTER, 99_999)],
    )
    selected = load.filter_by_polls(
        history, spark.range(poll_count).toDF("snapshot_id")
    )
    assert collect_sorted_tuples(selected) == collect_sorted_tuples(
        history.where(f"snapshot_id < {poll_count}")
    )


def test_compaction_and_downsampling_replace_history_in_place(spark, store):
    known_fees = {0: 1.0, 2 * DAY: 3.0}
    rows = [
        poll(second, trades=second, fees=known_fees.get(second))
        for second in range(0, 2 * DAY + 1, 1200)
    ]
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, rows + rows[:9]))
    maintenance.compact_store(store)
    assert collect_sorted_tuples(read_table(spark, store.folder, PAIR_HISTORY)) == rows

    analysis_before = collect_sorted_tuples(analyse(store.read(PAIR_HISTORY), [5]))
    maintenance.downsample_store(store)
    assert (
        collect_sorted_tuples(analyse(store.read(PAIR_HISTORY), [5])) == analysis_before
    )
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, [poll(3 * DAY)]))
    assert (
        Store(spark, store.folder, database="after_thinning")
        .create()
        .read(PAIR_HISTORY)
        .count()
        == 24 + 73 + 1
    )


def test_create_syncs_catalog_after_external_rewrite(spark, store):
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, [poll(0), poll(0)]))
    other_store = Store(spark, store.folder, database="another_catalog").create()
    maintenance.compact_store(other_store)
    assert store.create().read(PAIR_HISTORY).count() == 1
    assert spark.read.parquet(*store.history.superseded()).count() == 2


def test_compaction_skips_already_compacted_partitions(spark, store):
    store.insert(
        PAIR_HISTORY, make_df(spark, PAIR_HISTORY, [poll(0), poll(0), poll(DAY)])
    )
    first_day, _ = maintenance.compact_store(store)
    assert maintenance.compact_store(store) == []
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, [poll(0), poll(60)]))
    assert maintenance.compact_store(store) == [first_day]
    assert (store.count(PAIR_HISTORY), len(store.history.superseded())) == (3, 3)


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_create_completes_interrupted_rewrite(spark, store, renames):
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, [poll(0), poll(DAY)] * 2))
    side_effects = [*[mock.DEFAULT] * renames, OSError("lost the cluster")]
    with mock.patch.object(
        files, "publish", wraps=files.publish, side_effect=side_effects
    ), pytest.raises(OSError):
        maintenance.compact_store(store)
    assert collect_sorted_tuples(store.create().read(PAIR_HISTORY).drop("day")) == [
        poll(0),
        poll(DAY),
    ]
