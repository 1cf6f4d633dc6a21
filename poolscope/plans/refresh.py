"""Refresh job: load landed pages into the store and rebuild the analysis."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from poolscope.plans.analysis import WINDOWS, analyse
from poolscope.plans.archiving import archive_pages
from poolscope.plans.ingest import (
    parse_and_materialise_pages,
    compute_poll_counts,
    build_snapshot_from_pages,
    filter_unreadable_pages,
)
from poolscope.plans.load import Insertion, load_snapshot, report_load
from poolscope.plans.run_log import RunLog
from poolscope.plans.strict import validate_snapshot
from poolscope.session import run_concurrently
from poolscope.sources.archive import Archive
from poolscope.sources.fetching import PageSource, PagingPolicy
from poolscope.sources.listing import LandingZone, read_listing
from poolscope.sources.quarantine import UNREADABLE_PAGES
from poolscope.sources.store import Store

logger = logging.getLogger(__name__)


def load_pages(store: Store, pages: DataFrame, strict: bool = False) -> list[Insertion]:
    """Load complete polls of raw pages into an existing store.

    The load is idempotent: polls already stored insert nothing, and a rerun completes a load interrupted between
    table writes. With ``strict``, a single invalid poll fails the load before anything is written.
    """
    return _load_and_archive(store, pages, None, strict)[1]


def rebuild_analysis(store: Store, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Recompute the analysis from the store's current history, overwrite the analysis table and return it."""
    return store.replace_analysis(analyse(store.history, windows))


def refresh(
    store: Store, pages: DataFrame, archive: Archive | None = None, strict: bool = False
) -> DataFrame:
    """Create the store if needed, load and optionally archive ``pages``, and return the rebuilt analysis."""
    _, insertions = _load_and_archive(store.create(), pages, archive, strict)
    analysis, _ = run_concurrently(
        store.spark,
        partial(rebuild_analysis, store),
        partial(report_load, store, insertions),
    )
    return analysis


def refresh_landed(
    store: Store,
    landing: LandingZone,
    archive: Archive | None = None,
    strict: bool = False,
) -> None:
    """Refresh an existing store from any pending landing batches, and record their polls in the run log.

    Batches are marked as loaded only after all other steps succeed, so the next run completes an interrupted one.
    """
    pending = landing.pending()
    if not pending:
        return
    parsed, insertions = _load_and_archive(
        store, landing.pages(pending), archive, strict
    )

    def write_run_log() -> None:
        RunLog(store).add(
            landing.outcomes(pending),
            parsed,
            insertions,
            report_load(store, insertions),
        )

    run_concurrently(store.spark, partial(rebuild_analysis, store), write_run_log)
    landing.mark_loaded(pending)


def poll_and_refresh(
    store: Store,
    polls: DataFrame,
    source: PageSource,
    policy: PagingPolicy = PagingPolicy(),
    archive: Archive | None = None,
) -> DataFrame:
    """Fetch the ``polls`` not yet attempted into the store's landing zone, refresh, and return the run log."""
    landing = LandingZone(store.spark, store.folder)
    new_polls = (
        polls.select("snapshot_id")
        .distinct()
        .join(landing.outcomes(), "snapshot_id", "left_anti")
    )
    if not new_polls.isEmpty():
        landing.land(read_listing(new_polls, source, policy))
    refresh_landed(store, landing, archive)
    return RunLog(store).read()


def _load_and_archive(
    store: Store, pages: DataFrame, archive: Archive | None, strict: bool
) -> tuple[DataFrame, list[Insertion]]:
    """Load and optionally archive ``pages`` concurrently, and return the parsed pages and the insertions."""
    parsed = parse_and_materialise_pages(pages)

    def load() -> list[Insertion]:
        if strict:
            validate_snapshot(store, build_snapshot_from_pages(parsed))
        insertions, *_ = run_concurrently(
            store.spark,
            partial(load_snapshot, store, build_snapshot_from_pages(parsed)),
            partial(
                store.quarantine.add, UNREADABLE_PAGES, filter_unreadable_pages(parsed)
            ),
            partial(_log_read_counts, parsed),
        )
        return insertions

    archive_tasks = (
        [] if archive is None else [partial(archive_pages, archive, pages, parsed)]
    )
    return parsed, run_concurrently(store.spark, load, *archive_tasks)[0]


def _log_read_counts(parsed: DataFrame) -> None:
    if logger.isEnabledFor(logging.INFO):
        sum_exprs = (
            f"coalesce(sum({name}), 0)"
            for name in ("num_pages_read", "num_pairs_with_volume")
        )
        counts = compute_poll_counts(parsed).selectExpr("count(*)", *sum_exprs).first()
        logger.info("Read %d polls: %d pages, %d pairs with volume", *counts)
