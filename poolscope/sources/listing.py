"""Fetch the paginated listing until trading volume reaches zero, and write the raw pages to the landing zone.

The listing is sorted by daily volume, descending, and its length is unknown. Pages are therefore fetched in batches
(waves), and a poll stops at the first wave that reaches the inactive pools. Multiple polls are processed together.
"""

from __future__ import annotations

import itertools
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from poolscope import files
from poolscope.operators.joins import broadcast_if_small
from poolscope.operators.ranking import first_per_key
from poolscope.schemas import LISTING_PAGES, SOURCE_RESPONSES, Table
from poolscope.session import checkpoint, run_concurrently, stage
from poolscope.sources.fetching import PageSource, PagingPolicy
from poolscope.sources.records import DAILY_VOLUME, parse_pages
from poolscope.sources.tables import get_table_path

logger = logging.getLogger(__name__)

# Landing zone tables. Attempts omit response bodies, but can otherwise be read as recorded source responses.
PAGES = Table(
    LISTING_PAGES.name,
    {"snapshot_id": "bigint", "page": "int", "attempt": "int"} | LISTING_PAGES.columns,
)
OUTCOMES = Table(
    "poll_outcomes",
    {
        "snapshot_id": "bigint",
        "waves": "int",
        "failed_pages": "bigint",
        "poll_failed": "boolean",
    },
)
ATTEMPTS = Table(
    SOURCE_RESPONSES.name,
    {
        name: sql_type
        for name, sql_type in SOURCE_RESPONSES.columns.items()
        if name != "body"
    }
    | {"outcome": "string", "wait_ms": "bigint", "poll_failed": "boolean"},
)


class Listing(NamedTuple):
    """Pages from successful polls, the outcome of each poll, and a log of all request attempts."""

    pages: DataFrame
    outcomes: DataFrame
    attempts: DataFrame

    @classmethod
    def of_pages(cls, pages: DataFrame) -> Listing:
        """Build a listing from complete, externally fetched polls, with an empty attempt log."""
        outcomes = (
            pages.selectExpr("snapshot_id", "int(NULL)", "0L", "false")
            .distinct()
            .toDF(*OUTCOMES.columns)
        )
        attempts = pages.sparkSession.read.schema(ATTEMPTS.ddl).parquet()
        return cls(pages.dropDuplicates(["snapshot_id", "page"]), outcomes, attempts)


def with_page_stats(pages: DataFrame, wave_size: int) -> DataFrame:
    """Add the page statistics used by the stop condition. Counts are null for unreadable pages."""
    return parse_pages(pages, [DAILY_VOLUME]).selectExpr(
        "* EXCEPT (records, total)",
        f"int(page div {wave_size}) AS wave",
        "array_size(records) AS record_count",
        f"array_size(filter(records, record -> record.{DAILY_VOLUME} > 0)) AS active_count",
        f"try_element_at(records, -1).{DAILY_VOLUME} AS last_volume",
    )


def summarise_waves(page_stats: DataFrame) -> DataFrame:
    """Aggregate by poll and wave. ``runs_out`` is true if a page is empty or the wave's last record has zero volume."""
    return page_stats.groupBy("snapshot_id", "wave").agg(
        expr("count(*) AS pages"),
        expr("count_if(record_count IS NULL) AS unreadable_pages"),
        expr("coalesce(sum(active_count), 0) AS active_records"),
        expr(
            "count_if(record_count = 0) > 0 OR max_by(last_volume, if(record_count > 0, page, NULL)) <=> 0"
        ).alias("runs_out"),
    )


def read_listing(
    polls: DataFrame, source: PageSource, policy: PagingPolicy = PagingPolicy()
) -> Listing:
    """Fetch the listing once for each ``snapshot_id`` in ``polls``.

    All pages of a poll's final wave are kept. A poll fails and returns no pages if any page up to and including that
    wave cannot be fetched or parsed, or if it has not finished within the policy's ``max_waves``.
    """
    polls = stage(polls.select("snapshot_id").distinct(), "polls")
    active_polls = polls
    page_dfs = []
    terminal_wave_dfs = []
    for wave in itertools.count():
        # Materialise before use: recomputing would call the live source again and could return different data.
        pages = stage(
            with_page_stats(source.fetch(active_polls, wave, policy), policy.wave_size),
            "wave",
        )
        requested_waves = active_polls.withColumn("wave", lit(wave))
        if source.reads_ahead:
            requested_waves = requested_waves.union(
                pages.selectExpr("snapshot_id", "wave + 1").distinct()
            )
        progress = checkpoint(
            _find_terminal_wave(requested_waves, summarise_waves(pages), policy)
        )
        page_dfs.append(pages)
        terminal_wave_dfs.append(progress.where("ends"))
        active_polls = progress.where("NOT ends").select("snapshot_id")
        if source.reads_ahead or active_polls.isEmpty():
            break
    outcomes = (
        reduce(DataFrame.union, terminal_wave_dfs)
        .withColumn("waves", col("wave") + 1)
        .select(*OUTCOMES.columns)
    )
    pages = reduce(DataFrame.union, page_dfs).join(
        broadcast_if_small(outcomes, polls.count()), "snapshot_id"
    )
    in_range = pages.where("wave < waves")
    return Listing(
        in_range.where("NOT poll_failed").select(*PAGES.columns),
        outcomes,
        _build_attempt_log(in_range, policy),
    )


def _build_attempt_log(pages: DataFrame, policy: PagingPolicy) -> DataFrame:
    """Return one row per request attempt, with its ``outcome`` and the backoff before any retry."""
    is_failed = "status IS NULL OR status NOT BETWEEN 200 AND 299"
    outcome_sql = f"""CASE
        WHEN status IS NULL THEN 'unanswered'
        WHEN status = 429 THEN 'throttled'
        WHEN {is_failed} THEN 'http_error'
        ELSE nvl2(record_count, 'ok', 'unreadable')
    END AS outcome"""
    backoff_sql = f"bigint({1000 * policy.first_wait_seconds}D * pow(2, attempt - 1))"
    wait_sql = f"if(({is_failed}) AND attempt < {policy.max_attempts}, {backoff_sql}, NULL) AS wait_ms"
    attempts = pages.selectExpr(
        "snapshot_id", "page", "record_count", "poll_failed", "inline(attempts)"
    )
    return attempts.selectExpr("*", outcome_sql, wait_sql).select(*ATTEMPTS.columns)


def _find_terminal_wave(
    requested_waves: DataFrame, wave_stats: DataFrame, policy: PagingPolicy
) -> DataFrame:
    """Return each poll's first requested wave where ``ends`` is true, or a non-terminal wave if there is none."""
    at_wave_limit = (
        "false" if policy.max_waves is None else f"wave + 1 >= {policy.max_waves}"
    )
    should_stop = f"coalesce(runs_out OR unreadable_pages > 0 OR pages < {policy.wave_size}, true)"
    wave_status = requested_waves.join(
        wave_stats, ["snapshot_id", "wave"], "left"
    ).selectExpr(
        "snapshot_id",
        "wave",
        "coalesce(unreadable_pages, 0) AS failed_pages",
        f"{should_stop} OR {at_wave_limit} AS ends",
        f"coalesce(unreadable_pages, 0) > 0 OR NOT {should_stop} AS poll_failed",
    )
    return first_per_key(wave_status, ["snapshot_id"], [~col("ends"), "wave"])


@dataclass(frozen=True)
class LandingZone:
    """The data folder that holds raw pages for loading and archiving.

    Pages are published by renaming a fully written folder, so publishing a poll is atomic on any file system with
    atomic renames. Each landing has a marker file, which moves from ``pending`` to ``loaded`` once the landing is
    loaded into the folder's store. The cost of finding new landings therefore does not grow as old ones accumulate.
    """

    spark: SparkSession
    folder: str

    def land(self, listing: Listing) -> None:
        """Publish a listing as a single landing, pages last, and log a warning if any polls failed."""
        landing_id = uuid.uuid4().hex
        table_dfs = {
            ATTEMPTS: listing.attempts,
            OUTCOMES: listing.outcomes,
            PAGES: listing.pages,
        }
        staging_paths = {
            table: f"{self.folder}/staging/{landing_id}-{table.name}"
            for table in table_dfs
        }
        writes = (
            partial(files.write_parquet, df, staging_paths[table])
            for table, df in table_dfs.items()
        )
        failed_count, *_ = run_concurrently(
            self.spark, listing.outcomes.where("poll_failed").count, *writes
        )
        files.create_marker_file(
            self.spark, f"{self.folder}/tickets/pending/{landing_id}"
        )
        for table, staging_path in staging_paths.items():
            files.publish(
                self.spark,
                staging_path,
                f"{self._location(table)}/landing={landing_id}",
            )
        if failed_count:
            logger.warning(
                "%d polls failed and were not landed; see %s",
                failed_count,
                self._location(ATTEMPTS),
            )

    def pending(self) -> list[str]:
        """Return the ids of landings that are complete but not yet loaded."""
        landing_ids = (
            path.rpartition("/")[2]
            for path in files.glob(self.spark, f"{self.folder}/tickets/pending/*")
        )
        pages_path = self._location(PAGES)
        return [
            landing_id
            for landing_id in landing_ids
            if files.exists(self.spark, f"{pages_path}/landing={landing_id}")
        ]

    def mark_loaded(self, landing_ids: Sequence[str]) -> None:
        """Mark landings as loaded, so that rows deleted from the store by maintenance are not ingested again."""
        for landing_id in landing_ids:
            files.publish(
                self.spark,
                f"{self.folder}/tickets/pending/{landing_id}",
                f"{self.folder}/tickets/loaded/{landing_id}",
            )

    def pages(self, landing_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the pages of the given landings, or of all landings by default."""
        return self._read(PAGES, landing_ids)

    def outcomes(self, landing_ids: Sequence[str] | None = None) -> DataFrame:
        """Read each poll's ``waves`` and ``failed_pages`` counts. Polls with ``poll_failed`` have no landed pages."""
        return self._read(OUTCOMES, landing_ids)

    def attempts(self) -> DataFrame:
        """Read all request attempts, including those of failed polls."""
        return self._read(ATTEMPTS, None)

    def stream(self) -> DataFrame:
        """Stream landed pages. Each micro-batch reads all new files, so it never contains a partial poll."""
        return self.spark.readStream.schema(PAGES.ddl).parquet(
            self._location(PAGES), recursiveFileLookup=True
        )

    def _read(self, table: Table, landing_ids: Sequence[str] | None) -> DataFrame:
        location = self._location(table)
        paths = (
            [location]
            if landing_ids is None
            else [f"{location}/landing={landing_id}" for landing_id in landing_ids]
        )
        return self.spark.read.schema(table.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _location(self, table: Table) -> str:
        return files.make_folder(self.spark, get_table_path(self.folder, table))
