"""Tests for writing and reading the archive and rebuilding a store from it."""

from __future__ import annotations

import datetime
import gzip
import json
from pathlib import Path

import pytest

from poolscope.functions.times import DAY, HOUR
from poolscope.plans.archiving import (
    archive_pages,
    summarise_archive_lines,
    repair_history_gaps,
    replay_archive,
)
from poolscope.plans.maintenance import downsample_store
from poolscope.plans.queries import archive_replay
from poolscope.plans.refresh import load_pages
from poolscope.schemas import LISTING_PAGES, PAIR_HISTORY
from poolscope.sources.archive import Archive
from poolscope.sources.quarantine import UNREADABLE_LINES, UNREADABLE_PAGES
from poolscope.sources.store import Store
from poolscope.sources.tables import open_archive
from tests.support import (
    START_EPOCH_SECONDS,
    THREE_POLLS,
    at,
    body,
    collect_store_tables,
    make_df,
    make_api_record,
    collect_sorted_tuples,
)

NEW_YEAR = datetime.date(2024, 1, 1)


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "the archive"))


@pytest.fixture
def day_files(archive) -> Archive:
    """Create daily files in the single-machine collector format (no poll IDs), with one deliberately truncated line."""

    def make_line(timestamp: str, address: str) -> str:
        return f'{{"timestamp": "{timestamp}", "data": {body(make_api_record(address))}}}\n'

    files = {
        "2023_12_31": make_line("2023_12_31T23_59:00", "old"),
        "2024_01_01": make_line("2024_01_01T00_01:00", "b")
        + '\n{"times\n'
        + make_line("2024_01_01T00_00:00", "a"),
    }
    Path(archive.folder, "poller").mkdir(parents=True)
    for day, text in files.items():
        Path(archive.folder, "poller", f"archive_{day}.jsonl.gz").write_bytes(
            gzip.compress(text.encode())
        )
    return archive


def read_archive_lines(archive: Archive) -> list[tuple[str, dict]]:
    lines = [
        (path.parts[-2], json.loads(line))
        for path in Path(archive.folder).glob("day=*/*.gz")
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    return sorted(
        lines, key=lambda entry: (entry[1]["poll"]["id"], entry[1]["poll"]["page"])
    )


def test_archive_writes_one_json_line_per_readable_page_partitioned_by_poll_day(
    spark, archive
):
    archive_pages(archive, make_df(spark, LISTING_PAGES, THREE_POLLS * 2))
    lines = read_archive_lines(archive)
    assert [day for day, _ in lines] == ["day=2023-12-31"] * 2 + ["day=2024-01-01"] * 4
    assert [line["timestamp"] for _, line in lines] == ["2023_12_31T23_59:00"] * 2 + [
        "2024_01_01T00_00:00"
    ] * 4
    assert [line["data"] for _, line in lines] == [
        json.loads(text) for *_, text in THREE_POLLS if text != "<html>"
    ]
    assert lines[2][1]["poll"] == {
        "id": 2,
        "ended_at": START_EPOCH_SECONDS + 5,
        "page": 0,
    }
    assert collect_sorted_tuples(archive.quarantine.read(UNREADABLE_PAGES), "body") == [
        ("<html>",)
    ]
    assert archive.entries([NEW_YEAR]).count() == 4


def test_repeated_writes_append_only_missing_pages(spark, archive):
    for pages in (THREE_POLLS[1:2], THREE_POLLS[:6], THREE_POLLS, THREE_POLLS):
        archive_pages(archive, make_df(spark, LISTING_PAGES, pages))
    assert spark.read.parquet(f"{archive.folder}/_index/day=*").count() == 6
    assert [line["poll"]["id"] for _, line in read_archive_lines(archive)] == [
        1,
        1,
        2,
        2,
        2,
        3,
    ]


def test_exact_replay_rebuilds_identical_store(spark, tmp_path, archive, loaded_store):
    archive_pages(archive, make_df(spark, LISTING_PAGES, THREE_POLLS))
    rebuilt = Store(spark, str(tmp_path / "store"))
    replay_archive(rebuilt, archive.lines(), exact_polls=True)
    assert collect_store_tables(rebuilt) == collect_store_tables(loaded_store)


def test_archive_replay_identifies_polls_by_file_and_timestamp(spark, tmp_path):
    archive_pages(
        open_archive(spark, str(tmp_path)),
        make_df(spark, LISTING_PAGES, THREE_POLLS[:6]),
    )
    replayed = collect_sorted_tuples(
        archive_replay(spark, str(tmp_path)), "created_at", "pair_address", "file_name"
    )
    assert [
        (time, address, file.partition("/")[0]) for time, address, file in replayed
    ] == [
        (at(-60), "ab", "day=2023-12-31"),
        (at(-60), "bc", "day=2023-12-31"),
        (at(0), "ab", "day=2024-01-01"),
        (at(0), "da", "day=2024-01-01"),
    ]


def test_repair_backfills_only_missing_minutes(spark, tmp_path, day_files):
    store = Store(spark, str(tmp_path / "store")).create()
    existing_pages = [
        (1, 0, START_EPOCH_SECONDS - 5, body(make_api_record("old"))),
        (2, 0, START_EPOCH_SECONDS + 9, body(make_api_record("a", liquidity="7"))),
    ]
    load_pages(store, make_df(spark, LISTING_PAGES, existing_pages))
    columns = "pair_address", "time", "action", "stored_polls", "liquidity"
    assert collect_sorted_tuples(
        repair_history_gaps(store, day_files.lines()), *columns
    ) == [
        ("a", at(0), "differs", 1, 1.5),
        ("b", at(60), "added", 0, 1.5),
        ("old", at(-60), "confirmed", 1, 1.5),
    ]
    assert collect_sorted_tuples(
        repair_history_gaps(store, day_files.lines()), "action"
    ) == [("confirmed",), ("confirmed",), ("differs",)]
    assert collect_sorted_tuples(store.view(), "pair_address", "liquidity") == [
        ("a", 7),
        ("b", 1.5),
        ("old", 1.5),
    ]


def test_backfills_old_gaps_without_restoring_downsampled_minutes(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store")).create()
    archive = Archive(spark, str(tmp_path / "archive"))
    pages = [
        (second, 0, START_EPOCH_SECONDS + second, body(make_api_record()))
        for second in (0, 60, 3 * DAY, 120, HOUR)
    ]
    archive_pages(archive, make_df(spark, LISTING_PAGES, pages))
    load_pages(store, make_df(spark, LISTING_PAGES, pages[:3]))
    downsample_store(store)
    assert collect_sorted_tuples(
        repair_history_gaps(store, archive.lines()), "time", "action"
    ) == [
        (at(0), "thinned"),
        (at(60), "confirmed"),
        (at(120), "added"),
        (at(HOUR), "added"),
        (at(3 * DAY), "confirmed"),
    ]
    replay_archive(store, archive.lines([NEW_YEAR]), exact_polls=True)
    assert collect_sorted_tuples(store.view(), "created_at") == [
        (at(second),) for second in (60, 120, HOUR, 3 * DAY)
    ]


def test_daily_files_are_filtered_by_day_and_read_with_line_numbers(day_files):
    summary = summarise_archive_lines(day_files.lines([NEW_YEAR]))
    assert set(collect_sorted_tuples(summary, "file_name", "day")) == {
        ("poller/archive_2024_01_01.jsonl.gz", NEW_YEAR)
    }
    assert collect_sorted_tuples(
        summary, "line_no", "archived_at", "first_address"
    ) == [
        (1, at(60), "b"),
        (2, None, None),
        (3, None, None),
        (4, at(0), "a"),
    ]


def test_repeated_replay_of_daily_files_adds_only_new_rows(spark, tmp_path, day_files):
    store = Store(spark, str(tmp_path / "store"))
    replay_archive(store, day_files.lines([NEW_YEAR]))
    replay_archive(store, day_files.lines())
    assert collect_sorted_tuples(
        store.read(PAIR_HISTORY), "snapshot_id", "created_at"
    ) == [(1, at(0)), (2, at(60)), (3, at(-60))]
    assert collect_sorted_tuples(store.quarantine.read(UNREADABLE_LINES), "line") == [
        ("",),
        ('{"times',),
    ]
