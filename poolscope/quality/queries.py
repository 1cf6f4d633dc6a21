"""Entry points that run the data quality audits on a data directory."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from poolscope.functions.times import timestamp_literal
from poolscope.plans.ingest import compute_poll_counts
from poolscope.plans.refresh import refresh_landed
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
from poolscope.session import new_scratch_path, stage
from poolscope.sources.archive import parse_lines
from poolscope.sources.listing import LandingZone, Listing
from poolscope.sources.quarantine import Quarantine
from poolscope.sources.records import DAILY_VOLUME, parse_pages
from poolscope.sources.store import create_scratch_store
from poolscope.sources.tables import open_archive, read_table, read_tables


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed poll's zero-volume cutoff and the number of active records it would drop."""
    return polls.compute_page_cutoff(read_table(spark, data_dir, LISTING_PAGES))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages read, records read and remaining pairs with volume per poll."""
    return compute_poll_counts(
        parse_pages(
            read_table(spark, data_dir, LISTING_PAGES), ["address", DAILY_VOLUME]
        )
    )


def listing_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each poll's listing is complete and sorted by volume, as the zero-volume cutoff assumes."""
    return polls.audit_listing_order(read_table(spark, data_dir, LISTING_PAGES))


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throttling, failures and latency per poll under the retry policy."""
    return polls.build_retry_report(read_table(spark, data_dir, SOURCE_RESPONSES))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the load log for the listing records, with inserted and total row counts per poll."""
    return records.build_load_log(
        *read_tables(spark, data_dir, LISTING_RECORDS, TOKENS, PAIRS, PAIR_HISTORY)
    )


def constraint_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the listing records that would violate each table constraint."""
    listing_records, tokens, pairs = read_tables(
        spark, data_dir, LISTING_RECORDS, TOKENS, PAIRS
    )
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return records.audit_constraints(listing_records, tokens, pairs, quarantine, strict)


def token_symbol_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that have more than one symbol in the source."""
    return records.find_symbol_conflicts(
        *read_tables(spark, data_dir, LISTING_RECORDS, TOKENS)
    )


def reported_fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source's reported fees for the last hour against fees derived from the stored counter."""
    return records.reconcile_fees(
        *read_tables(spark, data_dir, LISTING_RECORDS, PAIRS, PAIR_HISTORY)
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored tables for key violations, orphaned rows and duplicate loads."""
    return store.audit_integrity(
        *read_tables(spark, data_dir, TOKENS, PAIRS, PAIR_HISTORY)
    )


def freshness_report(
    spark: SparkSession, data_dir: str, as_of: datetime.datetime | None = None
) -> DataFrame:
    """Report each timestamped dataset's lag behind ``as_of``, which defaults to the latest timestamp across them."""
    pages, listing_records, history = read_tables(
        spark, data_dir, LISTING_PAGES, LISTING_RECORDS, PAIR_HISTORY
    )
    lines = read_table(spark, data_dir, ARCHIVE_LINES)
    timestamps_by_dataset = {
        LISTING_PAGES.name: pages.select(timestamp_seconds("fetched_at")),
        LISTING_RECORDS.name: listing_records.select(timestamp_seconds("fetched_at")),
        ARCHIVE_LINES.name: parse_lines(lines, [DAILY_VOLUME]).select("archived_at"),
        PAIR_HISTORY.name: history.select("created_at"),
    }
    return store.compute_freshness(
        timestamps_by_dataset, None if as_of is None else lit(as_of)
    ).drop("row_count")


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far a store's pages, archive, history and analysis lag the latest page, before and after a refresh."""
    scratch_store = create_scratch_store(spark, data_dir)
    pages = read_table(spark, data_dir, LISTING_PAGES)
    landing = LandingZone(spark, scratch_store.folder)
    as_of = timestamp_literal(pages.agg(F.max("fetched_at")).first()[0])
    landing.land(Listing.of_pages(pages))

    def build_report(stage_name: str) -> DataFrame:
        return store.compute_store_freshness(scratch_store, as_of).select(
            lit(stage_name).alias("stage"), "*"
        )

    before_refresh = stage(build_report("before"), "freshness")
    refresh_landed(scratch_store, landing, open_archive(spark, scratch_store.folder))
    return before_refresh.union(build_report("after"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing minutes in each pair's history, which silently widen the time span of row-based windows."""
    return store.find_history_gaps(read_table(spark, data_dir, PAIR_HISTORY))


def counter_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose counters decrease, are null, or are large enough to lose trades at 32-bit precision."""
    return store.counter_health(read_table(spark, data_dir, PAIR_HISTORY))


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types of archived records by day."""
    return drift.detect_schema_drift(read_table(spark, data_dir, ARCHIVE_LINES))
