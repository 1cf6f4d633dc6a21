"""Transform raw pages or records into clean snapshots: one timestamped row per poll and actively traded pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from poolscope.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from poolscope.operators.ranking import first_per_key
from poolscope.session import checkpoint, checkpoint_and_count
from poolscope.sources.records import (
    DAILY_VOLUME,
    explode_records,
    parse_pages,
    cast_records,
)

# Record fields persisted in the store.
TOKEN_FIELDS = ("address", "name", "mint_x", "mint_y")
PAIR_FIELDS = (
    *TOKEN_FIELDS,
    "bin_step",
    "base_fee_percentage",
    "hide",
    "is_blacklisted",
)
MEASURE_FIELDS = (
    "current_price",
    "liquidity",
    "cumulative_trade_volume",
    "cumulative_fee_volume",
)
SNAPSHOT_FIELDS = (*PAIR_FIELDS, *MEASURE_FIELDS)
LOAD_COLUMNS = (*SNAPSHOT_FIELDS, DAILY_VOLUME)

PAGE_KEY = ("snapshot_id", "page")
RECORD_KEY = (*PAGE_KEY, "pos")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one row per poll and page number. Rows sharing that key are duplicates, so any one can be kept."""
    return pages.dropDuplicates(list(PAGE_KEY))


def without_page_copies(pages: DataFrame) -> DataFrame:
    """Like ``deduplicate_pages``, for stored pages. Finds duplicate keys first to avoid shuffling unique pages' bodies."""
    key_hash = xxhash64(*PAGE_KEY)
    duplicate_keys, key_count = checkpoint_and_count(
        pages.groupBy(key_hash.alias("_key")).count().where("count > 1").drop("count")
    )
    if key_count > MAX_BROADCAST_ROWS:
        return deduplicate_pages(pages)
    unique_pages, duplicate_pages = (
        pages.join(broadcast(duplicate_keys), key_hash == col("_key"), how)
        for how in ("anti", "semi")
    )
    return (
        unique_pages.union(deduplicate_pages(duplicate_pages)) if key_count else pages
    )


def parse_and_materialise_pages(
    pages: DataFrame, columns: Sequence[str] = LOAD_COLUMNS
) -> DataFrame:
    """Parse and checkpoint pages for a job with multiple outputs. Only unreadable pages keep their ``body``."""
    parsed = parse_pages(pages, columns)
    return checkpoint(
        parsed.selectExpr(
            *PAGE_KEY, "fetched_at", "records", "nvl2(records, NULL, body) AS body"
        )
    )


def filter_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return pages that did not parse into an array of records, with their raw body."""
    unreadable = parsed_pages.where("records IS NULL")
    return unreadable.selectExpr(
        *PAGE_KEY, "fetched_at", "body", "array('unreadable') AS reasons"
    )


def filter_active_records(records: DataFrame) -> DataFrame:
    """Return records with trade volume in the last 24 hours, including hidden and blacklisted ones."""
    return records.where(f"{DAILY_VOLUME} > 0")


def deduplicate_by_address(records: DataFrame) -> DataFrame:
    """Keep the first record per poll and address. The listing shifts during pagination, so pools can repeat."""
    return first_per_key(records, ["snapshot_id", "address"], ["page", "pos"])


def clean_records(records: DataFrame) -> DataFrame:
    """Keep the first active record per poll and address, even if an inactive record precedes it."""
    return deduplicate_by_address(filter_active_records(records).drop(DAILY_VOLUME))


def get_poll_timestamps(fetched_rows: DataFrame) -> DataFrame:
    """Return each poll's latest fetch time as ``created_at``. Unlike wall-clock time, this is stable across replays."""
    return fetched_rows.groupBy("snapshot_id").agg(
        expr("timestamp_seconds(max(fetched_at)) AS created_at")
    )


def with_poll_timestamp(rows: DataFrame, fetched_rows: DataFrame) -> DataFrame:
    """Add the poll's ``created_at``, derived from all of its pages or records in ``fetched_rows``."""
    return lookup_join(rows, get_poll_timestamps(fetched_rows), ["snapshot_id"])


def build_snapshot_from_pages(parsed_pages: DataFrame) -> DataFrame:
    """Build clean snapshots from pages parsed with at least ``LOAD_COLUMNS``."""
    records = clean_records(explode_records(parsed_pages, PAGE_KEY))
    return with_poll_timestamp(records, parsed_pages).select(
        *RECORD_KEY, "created_at", *SNAPSHOT_FIELDS
    )


def build_snapshot_from_records(
    listing_records: DataFrame, fields: Sequence[str] = SNAPSHOT_FIELDS
) -> DataFrame:
    """Build clean snapshots from stored listing records, selecting ``fields``, which must include ``address``."""
    records = clean_listing_records(listing_records, fields)
    return with_poll_timestamp(records, listing_records).select(
        *RECORD_KEY, "created_at", *fields
    )


def clean_listing_records(
    listing_records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Like ``build_snapshot_from_records``, but keep each record's ``fetched_at`` instead of the poll timestamp."""
    return clean_records(cast_records(listing_records, [*fields, DAILY_VOLUME]))


def compute_poll_counts(parsed_pages: DataFrame) -> DataFrame:
    """Count the pages, records and distinct pairs with volume in each poll."""
    pages = deduplicate_pages(
        parsed_pages.selectExpr(
            *PAGE_KEY,
            "fetched_at",
            "array_size(records) AS record_count",
            f"filter(records, record -> record.{DAILY_VOLUME} > 0).address AS active_addresses",
        )
    )
    # Count page-level metrics only on each page's first exploded row, so one aggregation covers pages and records.
    rows = pages.selectExpr(
        "*", "posexplode_outer(active_addresses) AS (index, address)"
    ).selectExpr("*", "coalesce(index, 0) = 0 AS opens_page")
    return rows.groupBy("snapshot_id").agg(
        expr("timestamp_seconds(max(fetched_at)) AS created_at"),
        expr("count_if(opens_page) AS num_pages_read"),
        expr("count_if(record_count IS NULL) AS num_unreadable_pages"),
        expr("coalesce(sum(if(opens_page, record_count, 0)), 0) AS num_records"),
        expr("count(index) AS num_active_records"),
        expr(
            "count(DISTINCT address) + int(any(index IS NOT NULL AND address IS NULL))"
        ).alias("num_pairs_with_volume"),
    )
