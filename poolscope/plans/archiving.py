"""Archive raw pages, inspect the archive, and rebuild or repair a store from it."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, when, xxhash64

from poolscope import files
from poolscope.functions.times import MINUTE, floor_time, utc_day
from poolscope.operators.constraints import split_by_rules
from poolscope.operators.joins import broadcast_if_small
from poolscope.operators.keys import look_up_id, with_surrogate_ids
from poolscope.operators.ranking import first_per_key
from poolscope.plans.history import MEASURES
from poolscope.plans.ingest import (
    LOAD_COLUMNS,
    PAGE_KEY,
    RECORD_KEY,
    SNAPSHOT_FIELDS,
    clean_records,
    parse_and_materialise_pages,
    get_poll_timestamps,
    filter_unreadable_pages,
    without_page_copies,
)
from poolscope.plans.load import POLL_KEY, RECORD_RULES, load_snapshot, stored_rows_of
from poolscope.plans.maintenance import with_downsampled_flag
from poolscope.schemas import PAIR_HISTORY, PAIRS
from poolscope.session import checkpoint, checkpoint_and_count, run_concurrently, stage
from poolscope.sources.archive import (
    Archive,
    extract_file_day,
    filter_by_days,
    parse_lines,
)
from poolscope.sources.quarantine import (
    INCOMPLETE_RECORDS,
    UNREADABLE_LINES,
    UNREADABLE_PAGES,
)
from poolscope.sources.records import DAILY_VOLUME, explode_records
from poolscope.sources.store import Store

_REPLAYED_POLLS_SCHEMA = "id bigint, archived_at timestamp, file_name string"
_ARCHIVE_POLL_KEY = ["archived_at", "file_name"]


def archive_pages(
    archive: Archive, pages: DataFrame, parsed: DataFrame | None = None
) -> None:
    """Deduplicate and archive readable pages under their poll timestamp, and quarantine unreadable pages.

    Pass ``parsed`` to reuse the result of ``parse_and_materialise_pages``. Poll timestamps and unreadable page keys
    are broadcast when small, so the joins do not shuffle the page bodies.
    """
    parsed = (
        parse_and_materialise_pages(pages, [DAILY_VOLUME]) if parsed is None else parsed
    )
    unreadable_df = filter_unreadable_pages(parsed)
    join_key = struct(*PAGE_KEY, xxhash64("body").alias("hash"))
    deduplicated_df, poll_timestamps, unreadable_keys, _ = run_concurrently(
        archive.spark,
        partial(without_page_copies, pages),
        partial(checkpoint_and_count, get_poll_timestamps(parsed)),
        partial(checkpoint_and_count, unreadable_df.select(join_key.alias("_page"))),
        partial(archive.quarantine.add, UNREADABLE_PAGES, unreadable_df.distinct()),
    )
    readable_df = deduplicated_df.join(
        broadcast_if_small(*unreadable_keys), join_key == col("_page"), "left_anti"
    )
    archive.append(
        readable_df.join(broadcast_if_small(*poll_timestamps), "snapshot_id")
    )


def summarise_archive_lines(
    lines: DataFrame, days: Sequence[datetime.date] | None = None
) -> DataFrame:
    """Return one summary row per archive line for the given days, flagging whether its page is readable."""
    parsed = parse_lines(filter_by_days(lines, days), ["address"]).withColumn(
        "day", extract_file_day("file_name")
    )
    return parsed.selectExpr(
        "file_name",
        "line_no",
        "day",
        "is_readable",
        "archived_at",
        "array_size(records) AS records",
        "total",
        "try_element_at(records, 1).address AS first_address",
        "try_element_at(records, -1).address AS last_address",
    )


def replay_archive(
    store: Store, lines: DataFrame, exact_polls: bool = False
) -> DataFrame:
    """Load archive lines into ``store``. Replays are idempotent, even after downsampling.

    Lines with the same file and timestamp form one poll at that time. Polls are assigned ids in time order and
    returned as ``id``, ``archived_at`` and ``file_name``. With ``exact_polls``, a line with poll metadata keeps its
    original poll id and timestamp to the second instead, which reproduces the original store exactly.
    """
    snapshot_df, polls_df = _build_snapshot_from_archive(
        store.create(), lines, exact_polls
    )
    load_snapshot(
        store,
        with_downsampled_flag(store, snapshot_df)
        .where("NOT is_thinned")
        .drop("is_thinned"),
    )
    return polls_df


def repair_history_gaps(store: Store, lines: DataFrame) -> DataFrame:
    """Backfill an existing store from the archive for each pair and minute that has no stored row.

    Returns each archived pair and minute with its ``action``: ``added``, ``confirmed`` by a stored row with the
    same measures, ``differs``, or ``thinned`` if that minute was removed by downsampling. Existing rows are never
    modified, and the repair is idempotent.
    """
    snapshot_df, polls_df = _build_snapshot_from_archive(
        store, lines, exact_polls=False
    )
    complete_df, incomplete_df = split_by_rules(checkpoint(snapshot_df), RECORD_RULES)
    store.quarantine.add(INCOMPLETE_RECORDS, incomplete_df)
    with_file_df = complete_df.join(
        polls_df.selectExpr("id AS snapshot_id", "file_name"), "snapshot_id"
    )
    records_df = first_per_key(
        with_file_df, ["address", "created_at"], ["file_name"]
    ).withColumn("price", col("current_price"))
    compared_df = stage(
        with_downsampled_flag(
            store, _with_stored_poll_counts(store, stage(records_df, "archived"))
        ),
        "compared",
    )

    is_missing = expr("stored_polls = 0 AND NOT is_thinned")
    missing_df = compared_df.where(is_missing).select(*snapshot_df.columns)
    load_snapshot(store, missing_df)
    keys_df = look_up_id(
        missing_df.select("snapshot_id", "address"),
        "address",
        store.read(PAIRS),
        "pair_address",
        "pair_id",
    )
    added_df = stored_rows_of(store, missing_df).join(keys_df, list(POLL_KEY))
    output_columns = [
        "address AS pair_address",
        "created_at AS time",
        "action",
        "stored_polls",
        *MEASURES,
    ]
    return (
        compared_df.where(~is_missing)
        .fillna("thinned", ["action"])
        .selectExpr(*output_columns)
        .union(
            added_df.selectExpr(
                "*", "'added' AS action", "0L AS stored_polls"
            ).selectExpr(*output_columns)
        )
    )


def _with_stored_poll_counts(store: Store, records_df: DataFrame) -> DataFrame:
    """Add the ``stored_polls`` count for each record's pair and minute, and an ``action`` where it is non-zero."""
    days = {
        day for day, in records_df.select(utc_day("created_at")).distinct().collect()
    }
    history_df = store.history.read(days.intersection(store.history.days())).distinct()
    join_key = ["address", "created_at"]
    measures = struct(*MEASURES)
    stored_df = history_df.join(
        store.read(PAIRS).selectExpr("id AS pair_id", "pair_address AS address"),
        "pair_id",
    ).select(
        "address",
        floor_time("created_at", MINUTE).alias("created_at"),
        measures.alias("stored"),
    )
    comparison_df = (
        stored_df.join(records_df, join_key)
        .groupBy(*join_key)
        .agg(
            count("*").alias("stored_polls"),
            when(bool_or(col("stored") == measures), "confirmed")
            .otherwise("differs")
            .alias("action"),
        )
    )
    return records_df.join(comparison_df, join_key, "left").fillna(0, ["stored_polls"])


def _build_snapshot_from_archive(
    store: Store, lines: DataFrame, exact_polls: bool
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned records from readable lines and the polls with assigned ids. Quarantine unreadable lines."""
    parsed = parse_lines(lines, LOAD_COLUMNS).withColumns(
        {
            "line": expr("if(is_readable, NULL, line)"),
            "poll": when(lit(exact_polls), col("poll")),
        }
    )
    parsed = checkpoint(parsed)
    readable_df = parsed.where("is_readable")
    unreadable_df = parsed.where("NOT is_readable").select(*lines.columns)
    polls_df, _ = run_concurrently(
        store.spark,
        partial(_assign_poll_ids, store, readable_df),
        partial(store.quarantine.add, UNREADABLE_LINES, unreadable_df),
    )
    pages = readable_df.join(polls_df, _ARCHIVE_POLL_KEY, "left").selectExpr(
        "coalesce(poll.id, id) AS snapshot_id",
        "coalesce(poll.page, line_no) AS page",
        "coalesce(timestamp_seconds(poll.ended_at), archived_at) AS created_at",
        "records",
    )
    records_df = clean_records(explode_records(pages, [*PAGE_KEY, "created_at"]))
    return records_df.select(*RECORD_KEY, "created_at", *SNAPSHOT_FIELDS), polls_df


def _assign_poll_ids(store: Store, readable_lines: DataFrame) -> DataFrame:
    """Assign surrogate ids to polls without one, and persist them in the store so later replays reuse them."""
    folder = files.make_folder(store.spark, f"{store.folder}/replayed_polls")
    read_polls = partial(
        store.spark.read.schema(_REPLAYED_POLLS_SCHEMA).parquet, folder
    )
    without_id_df = (
        readable_lines.where("poll.id IS NULL").select(*_ARCHIVE_POLL_KEY).distinct()
    )
    stored_ids = store.read(PAIR_HISTORY).select("snapshot_id")
    used_ids = (
        read_polls()
        .select("id")
        .union(readable_lines.select("poll.id"))
        .union(stored_ids)
    )
    new_polls_df = with_surrogate_ids(
        without_id_df.join(read_polls(), _ARCHIVE_POLL_KEY, "left_anti"),
        used_ids,
        _ARCHIVE_POLL_KEY,
    )
    files.write_parquet(new_polls_df, folder, append=True)
    return read_polls()
