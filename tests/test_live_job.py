"""Tests for the per-minute job: run logging, pending batch tracking, strict loads and pruning of old partitions."""

from __future__ import annotations

import logging
import random
from pathlib import Path
from unittest import mock

import pytest

from poolscope import files
from poolscope.catalogue import QUERIES
from poolscope.functions.times import DAY, HOUR
from poolscope.plans import maintenance
from poolscope.plans.analysis import analyse
from poolscope.plans.ingest import build_snapshot_from_records
from poolscope.plans.refresh import load_pages, poll_and_refresh, refresh_landed
from poolscope.plans.run_log import RunLog
from poolscope.plans.strict import load_valid_polls
from poolscope.schemas import (
    LISTING_PAGES,
    LISTING_RECORDS,
    PAIR_HISTORY,
    PAIRS,
    SOURCE_RESPONSES,
    TOKENS,
)
from poolscope.sources.fetching import RecordedSource
from poolscope.sources.listing import LandingZone, Listing
from poolscope.sources.quarantine import REJECTED_POLLS
from poolscope.sources.store import Store
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    body,
    collect_store_tables,
    make_df,
    make_listing_row,
    make_pair,
    poll,
    make_api_record,
    collect_sorted_tuples,
)

RECENT_QUERIES = (
    "pair_history_analysis",
    "single_precision_analysis",
    "trailing_horizon",
    "pool_ranking",
    "best_pools_per_market",
    "pool_net_returns",
    "minute_grid",
)
# An hourly poll from 2 December until the end of 1 January.
MONTH_OF_POLLS = [
    poll(second, trades=second, fees=second) for second in range(-30 * DAY, DAY, HOUR)
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path)).create()


def land(store: Store, *pages: tuple) -> LandingZone:
    landing = LandingZone(store.spark, store.folder)
    landing.land(Listing.of_pages(make_df(store.spark, LISTING_PAGES, pages)))
    return landing


def corrupt_old_partitions(table_dir: Path) -> None:
    """Overwrite Parquet files from before 31 December with invalid bytes so that any job reading them fails."""
    old_files = [
        path
        for path in table_dir.glob("day=2023-12-*/**/*.parquet")
        if "day=2023-12-31" not in path.parts
    ]
    assert len(old_files) >= 29
    for path in old_files:
        path.write_bytes(b"not Parquet")


def test_refresh_logs_polls_as_sequential_loads_and_is_idempotent(spark, store, caplog):
    responses_by_poll = {
        1: (
            200,
            body(
                make_api_record("a"),
                make_api_record("bad", bin_step=None),
                make_api_record("idle", 0.0),
            ),
        ),
        2: (503, None),
        3: (200, body(make_api_record("a"), make_api_record("b", mint_y="mint3"))),
    }
    responses = make_df(
        spark,
        SOURCE_RESPONSES,
        [
            (n, 0, 1, START_EPOCH_SECONDS + n, 5, *response)
            for n, response in responses_by_poll.items()
        ],
    )
    expected = [
        (1, False, at(1), 1, 2, 1, 2, 1, 1, 2, 1, 1),
        (2, True, None, 0, 0, 0, 0, 0, 0, 2, 1, 1),
        (3, False, at(3), 1, 2, 0, 1, 1, 2, 3, 2, 3),
    ]
    with caplog.at_level(logging.INFO, "poolscope"):
        assert (
            collect_sorted_tuples(
                poll_and_refresh(store, responses, RecordedSource(responses))
            )
            == expected
        )
    assert "Read 2 polls: 2 pages, 4 pairs with volume" in caplog.text
    assert "pairs: 2 new rows, 2 in all; sample: [Row(id=1" in caplog.text
    tables = collect_store_tables(store)
    assert (
        collect_sorted_tuples(
            poll_and_refresh(store, responses, RecordedSource(responses))
        )
        == expected
    )
    assert collect_store_tables(store) == tables


def test_next_refresh_recovers_from_failure_at_final_step(store):
    landing = land(store, (1, 0, START_EPOCH_SECONDS, body(make_api_record())))
    with mock.patch.object(
        LandingZone, "mark_loaded", side_effect=OSError
    ), pytest.raises(OSError):
        refresh_landed(store, landing)
    refresh_landed(store, landing)
    assert landing.pending() == []
    assert collect_sorted_tuples(
        RunLog(store).read(), "new_history", "total_history"
    ) == [(1, 1)]


def test_partially_landed_batch_is_not_pending(spark, store):
    with mock.patch.object(files, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        land(store, (1, 0, START_EPOCH_SECONDS, body(make_api_record())))
    assert LandingZone(spark, store.folder).pending() == []


def test_refresh_does_not_restore_rows_removed_by_downsampling(store):
    refresh_landed(
        store,
        land(
            store,
            *(
                (n, 0, START_EPOCH_SECONDS + n, body(make_api_record()))
                for n in (0, 1, 2, 3, 3 * DAY)
            ),
        ),
    )
    maintenance.downsample_store(store)
    refresh_landed(
        store,
        land(
            store, (4 * DAY, 0, START_EPOCH_SECONDS + 4 * DAY, body(make_api_record()))
        ),
    )
    assert collect_sorted_tuples(store.read(PAIR_HISTORY), "snapshot_id") == [
        (3,),
        (3 * DAY,),
        (4 * DAY,),
    ]
    assert store.count(PAIR_HISTORY) == 3


def test_refresh_and_recent_queries_prune_old_partitions(spark, store, tmp_path):
    store.insert(PAIRS, make_df(spark, PAIRS, [make_pair(1, 1, 2)]))
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, MONTH_OF_POLLS[:-1]))
    store.insert(PAIR_HISTORY, make_df(spark, PAIR_HISTORY, MONTH_OF_POLLS[-1:]))
    corrupt_old_partitions(tmp_path / "pair_history.parquet")
    page = body(
        make_api_record(cumulative_fee_volume=str(DAY)),
        make_api_record("new", cumulative_fee_volume=None),
    )
    refresh_landed(store, land(store, (DAY, 0, START_EPOCH_SECONDS + DAY, page)))
    assert collect_sorted_tuples(
        RunLog(store).read(), "new_history", "total_history"
    ) == [(2, len(MONTH_OF_POLLS) + 2)]
    assert store.analysis.read().count() == 24
    for name in RECENT_QUERIES:
        assert QUERIES[name](spark, store.folder).toArrow().num_rows, name


def test_forward_fill_scans_only_required_partitions(spark, store, tmp_path):
    sparse_history = [
        poll(-12 * HOUR, 2, fees=3),
        poll(HOUR, 2, fees=None),
        poll(2 * HOUR, 2, fees=8),
    ]
    store.insert(
        PAIR_HISTORY,
        make_df(
            spark, PAIR_HISTORY, [*MONTH_OF_POLLS, *sparse_history, poll(DAY + HOUR)]
        ),
    )
    corrupt_old_partitions(tmp_path / "pair_history.parquet")
    assert collect_sorted_tuples(
        analyse(store.history, [2]).where("pair_id = 2"), "fee_volume"
    ) == [(5,)]


def test_forward_fill_lookback_is_unbounded(spark, store):
    sparse_history = [
        poll(-29 * DAY, 2, fees=1),
        poll(-28 * DAY, 2, fees=3),
        poll(-9 * DAY, 2, fees=None),
    ]
    store.insert(
        PAIR_HISTORY, make_df(spark, PAIR_HISTORY, [*MONTH_OF_POLLS, *sparse_history])
    )
    store.insert(
        PAIR_HISTORY,
        make_df(spark, PAIR_HISTORY, [poll(0, 2, fees=None), poll(60, 2, fees=8)]),
    )
    assert collect_sorted_tuples(
        analyse(store.history, [2]).where("pair_id = 2"), "fee_volume"
    ) == [(5,)]


def test_load_deduplicates_polls_across_partitions_regardless_of_timestamp(
    spark, store
):
    for snapshot_id, second in (
        (5, -9 * DAY),
        (9, 0),
        (5, 60),
        (4, -9 * DAY),
        (10, 120),
        (4, 180),
    ):
        load_pages(
            store,
            make_df(
                spark,
                LISTING_PAGES,
                [
                    (
                        snapshot_id,
                        0,
                        START_EPOCH_SECONDS + second,
                        body(make_api_record()),
                    )
                ],
            ),
        )
    assert collect_sorted_tuples(store.read(PAIR_HISTORY), "snapshot_id") == [
        (4,),
        (5,),
        (9,),
        (10,),
    ]
    assert store.count(PAIR_HISTORY) == 4


def test_strict_batch_load_matches_sequential_loads(spark, store):
    rng, rows, expected, stored_mints = random.Random(9), [], [], set()
    for poll_id in range(60):
        mint_symbols = [
            (f"m{rng.randrange(poll_id // 2, poll_id // 2 + 4)}", rng.choice("AAB"))
            for _ in range(4)
        ]
        liquidity, name = rng.choice(
            [("1", "A-A")] * 8 + [("n/a", "A-A"), ("1", "AA"), (None, "AA")]
        )
        rows.append(
            make_listing_row(
                poll_id,
                START_EPOCH_SECONDS,
                address="fixed",
                liquidity=liquidity,
                name=name,
            )
        )
        for pos, ((mint_x, symbol_x), (mint_y, symbol_y)) in enumerate(
            [mint_symbols[:2], mint_symbols[2:]], 1
        ):
            rows.append(
                make_listing_row(
                    poll_id,
                    START_EPOCH_SECONDS,
                    pos,
                    address=f"pool{pos}",
                    name=f"{symbol_x}-{symbol_y}",
                    mint_x=mint_x,
                    mint_y=mint_y,
                )
            )
        mints = {mint for mint, _ in mint_symbols} | {"mint1", "mint2"}
        conflict_count = sum(
            {(mint, "A"), (mint, "B")} <= set(mint_symbols)
            for mint in mints - stored_mints
        )
        violations = liquidity != "1", name == "AA", conflict_count
        insert_counts = (
            (0, 0, 0)
            if any(violations)
            else (len(mints - stored_mints), 0 if stored_mints else 3, 3)
        )
        expected.append((poll_id, 3, *violations, not any(violations), *insert_counts))
        stored_mints |= set() if any(violations) else mints
    records = make_df(
        spark,
        LISTING_RECORDS,
        [*rows, *rows, make_listing_row(99, START_EPOCH_SECONDS, daily_volume=0.0)],
    )
    report = load_valid_polls(store, build_snapshot_from_records(records), records)
    assert collect_sorted_tuples(report) == [*expected, (99, 0, 0, 0, 0, True, 0, 0, 0)]
    assert {
        mint for mint, in collect_sorted_tuples(store.read(TOKENS), "mint")
    } == stored_mints
    assert store.quarantine.read(REJECTED_POLLS).count() + store.count(
        PAIR_HISTORY
    ) == len(rows)
