"""Entry points for the core jobs. Each reads a data directory without modifying it and writes to a new scratch directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from poolscope.operators.joins import with_hash_join_hint
from poolscope.operators.keys import with_membership_flag
from poolscope.plans import (
    analysis,
    archiving,
    attributes,
    history,
    ingest,
    load,
    maintenance,
    refresh,
    strict,
    validation,
)
from poolscope.plans.daily_summary import DailySummary
from poolscope.schemas import (
    ARCHIVE_LINES,
    LISTING_PAGES,
    LISTING_RECORDS,
    PAIR_HISTORY,
    PAIRS,
    SOURCE_RESPONSES,
    TOKENS,
)
from poolscope.session import new_scratch_path, run_concurrently, stage
from poolscope.sources import listing, records
from poolscope.sources.archive import Archive
from poolscope.sources.day_folders import DayPartitionedTable
from poolscope.sources.fetching import PageSource, RecordedSource, SimulatedSource
from poolscope.sources.quarantine import UNREADABLE_PAGES, Quarantine
from poolscope.sources.store import (
    HISTORY_VIEW,
    TABLES,
    Store,
    build_history_view,
    create_scratch_store,
)
from poolscope.sources.tables import open_archive, open_history, read_table, read_tables
from poolscope.sources.versioned import VersionedTable

_HISTORY_FIELDS = ("address", *ingest.MEASURE_FIELDS)


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each recorded poll in page batches up to the zero-volume cutoff, and return the landed pages."""
    return _poll_recorded_source(spark, data_dir, RecordedSource).pages()


def fetch_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request attempt with its failure reason and backoff delay, including those of failed polls."""
    return _poll_recorded_source(spark, data_dir, RecordedSource).attempts()


def live_listing_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live poller, with its timeout and retries, against recorded responses and return one row per poll."""
    landing = _poll_recorded_source(spark, data_dir, SimulatedSource)
    page_stats = (
        landing.pages()
        .groupBy("snapshot_id")
        .agg(
            expr("count(*) AS landed_pages"),
            expr("count_if(attempt > 1) AS retried_pages"),
            expr("timestamp_seconds(max(fetched_at)) AS created_at"),
        )
    )
    return (
        landing.outcomes()
        .join(page_stats, "snapshot_id", "left")
        .fillna(0, ["landed_pages", "retried_pages"])
    )


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse readable pages into one typed row per record, and quarantine unreadable pages."""
    pages = ingest.deduplicate_pages(read_table(spark, data_dir, LISTING_PAGES))
    parsed = ingest.parse_and_materialise_pages(pages, records.ALL_COLUMNS)
    Quarantine(spark, new_scratch_path(spark, "quarantine")).add(
        UNREADABLE_PAGES, ingest.filter_unreadable_pages(parsed)
    )
    exploded = records.explode_records(parsed, [*ingest.PAGE_KEY, "fetched_at"])
    return exploded.selectExpr(*ingest.RECORD_KEY, "fetched_at", *records.ALL_COLUMNS)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every page and record against the declared schema, and return the results with rejection reasons."""
    validated = validation.validate_pages(read_table(spark, data_dir, LISTING_PAGES))
    results = validation.write_validation_results(
        validated, new_scratch_path(spark, "verdicts")
    )
    return results.rows.selectExpr(
        *ingest.RECORD_KEY, "size(reasons) = 0 AS is_valid", "reasons"
    )


def build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timestamped row per poll and active pair; also quarantine unreadable pages and write poll counts."""
    parsed = ingest.parse_and_materialise_pages(
        read_table(spark, data_dir, LISTING_PAGES)
    )
    output_dir = new_scratch_path(spark, "snapshot")
    run_concurrently(
        spark,
        partial(
            Quarantine(spark, output_dir).add,
            UNREADABLE_PAGES,
            ingest.filter_unreadable_pages(parsed),
        ),
        partial(
            ingest.compute_poll_counts(parsed).write.parquet,
            f"{output_dir}/poll_counts",
        ),
    )
    return ingest.build_snapshot_from_pages(parsed)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a store, reopen it to simulate a restart, and return row and null counts per column."""
    store = create_scratch_store(spark, data_dir).create()
    datasets = {
        table.name: store.read(table).select(*table.columns) for table in TABLES
    }
    datasets[HISTORY_VIEW] = store.view()
    return reduce(
        DataFrame.union, (_profile_columns(name, df) for name, df in datasets.items())
    )


def load_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tokens from the listing records and return the token table; ``is_new`` flags inserted rows."""
    store = create_scratch_store(spark, data_dir, [TOKENS])
    listing_records = read_table(spark, data_dir, LISTING_RECORDS)
    insertions = load.load_tokens(
        store, ingest.clean_listing_records(listing_records, ingest.TOKEN_FIELDS)
    )
    load.report_load(store, insertions)
    return with_membership_flag(
        store.read(TOKENS), insertions[-1].rows, ["id"], "is_new"
    )


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pairs from the listing records and return the pair table; ``is_new`` flags inserted rows."""
    store = create_scratch_store(spark, data_dir, [TOKENS, PAIRS])
    listing_records = read_table(spark, data_dir, LISTING_RECORDS)
    insertions = load.load_pairs(
        store, ingest.clean_listing_records(listing_records, ingest.PAIR_FIELDS)
    )
    load.report_load(store, insertions)
    return with_membership_flag(
        store.read(PAIRS), insertions[-1].rows, ["id"], "is_new"
    )


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the listing records to history without checks, and return all stored rows for their polls."""
    store = create_scratch_store(spark, data_dir, [PAIRS, PAIR_HISTORY])
    listing_records = read_table(spark, data_dir, LISTING_RECORDS)
    load.report_load(
        store,
        load.append_history(
            store, ingest.build_snapshot_from_records(listing_records, _HISTORY_FIELDS)
        ),
    )
    poll_history = load.stored_rows_of(store, listing_records)
    return poll_history.select(
        "snapshot_id", "created_at", "pair_id", *history.MEASURES
    )


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed pages and return their polls' history with pairs and symbols; ``is_new`` flags inserted rows."""
    store = create_scratch_store(spark, data_dir)
    insertions = refresh.load_pages(store, read_table(spark, data_dir, LISTING_PAGES))
    load.report_load(store, insertions)
    poll_history = load.stored_rows_of(
        store, read_table(spark, data_dir, LISTING_PAGES)
    ).distinct()
    return (
        with_membership_flag(poll_history, insertions[-1].rows, load.POLL_KEY, "is_new")
        .join(_get_enriched_pairs(store), "pair_id", "left")
        .selectExpr(
            *load.POLL_KEY,
            "created_at",
            "pair_address",
            "name",
            "mint_x_id",
            "symbol_x",
            "mint_y_id",
            "symbol_y",
            *history.MEASURES,
            "is_new",
        )
    )


def refresh_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh end to end: load and archive the landed pages, then rebuild the analysis."""
    store = create_scratch_store(spark, data_dir)
    metrics = refresh.refresh(
        store,
        read_table(spark, data_dir, LISTING_PAGES),
        open_archive(spark, store.folder),
    )
    # The store retains every pair ever seen, so filter first: a lookup too large to broadcast would shuffle the wide analysis.
    pairs = store.read(PAIRS).selectExpr("id AS pair_id", "pair_address")
    addresses = with_hash_join_hint(
        stage(
            pairs.join(metrics.select("pair_id").distinct(), "pair_id", "left_semi"),
            "addresses",
        )
    )
    return metrics.join(addresses, "pair_id", "left").selectExpr(
        "pair_address", "* EXCEPT (pair_address)"
    )


def poll_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline (poll, land, load, archive, analyse) on recorded responses, and return the run log."""
    store = create_scratch_store(spark, data_dir)
    responses = read_table(spark, data_dir, SOURCE_RESPONSES)
    archive = open_archive(spark, store.folder)
    return refresh.poll_and_refresh(
        store, responses, RecordedSource(responses), archive=archive
    )


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each poll of the listing records all-or-nothing, and return its violation and insert counts."""
    listing_records = read_table(spark, data_dir, LISTING_RECORDS)
    return strict.load_valid_polls(
        create_scratch_store(spark, data_dir),
        ingest.build_snapshot_from_records(listing_records),
        listing_records,
    )


def pair_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history with ids resolved to names, and register it as the temporary view ``v_pair_history``."""
    build_history_view(*read_tables(spark, data_dir, *TABLES)).createOrReplaceTempView(
        HISTORY_VIEW
    )
    return spark.table(HISTORY_VIEW)


def pair_history_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, liquidity, fees and fee yield over seven rolling windows for the last 24 hours."""
    table = VersionedTable(spark, new_scratch_path(spark, "analysis"))
    return table.replace(analysis.analyse(open_history(spark, data_dir))).read()


def single_precision_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis on measures cast to 32-bit floats, for comparison with a single-precision store."""
    return analysis.analyse(
        open_history(spark, data_dir).transform(history.in_single_precision)
    )


def analysis_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the analysis metrics over the full history, partitioned by day."""
    metrics = analysis.backfill_metrics(
        read_table(spark, data_dir, PAIR_HISTORY), new_scratch_path(spark, "backfill")
    )
    return metrics.drop("day")


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both cumulative counters to per-poll deltas over the full history."""
    return history.compute_counter_deltas(read_table(spark, data_dir, PAIR_HISTORY))


def archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed pages, and return each written line's day, timestamp and page."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archiving.archive_pages(archive, read_table(spark, data_dir, LISTING_PAGES))
    return archive.entries()


def archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive line's timestamp and page summary, flagging corrupt lines."""
    return archiving.summarise_archive_lines(read_table(spark, data_dir, ARCHIVE_LINES))


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from the archive alone, and return its history with pairs, tokens and source files."""
    store = Store(spark, new_scratch_path(spark, "store"))
    polls = archiving.replay_archive(store, read_table(spark, data_dir, ARCHIVE_LINES))
    return (
        store.read(PAIR_HISTORY)
        .join(polls.selectExpr("id AS snapshot_id", "file_name"), "snapshot_id")
        .join(_get_enriched_pairs(store), "pair_id")
        .selectExpr("file_name", *store.view().columns)
    )


def archive_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store's missing minutes from the archive, and reconcile the archive against history."""
    return archiving.repair_history_gaps(
        create_scratch_store(spark, data_dir),
        read_table(spark, data_dir, ARCHIVE_LINES),
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact history into day partitions, and return row counts before and after."""
    pair_history = read_table(spark, data_dir, PAIR_HISTORY)
    return maintenance.build_compaction_report(
        pair_history, _round_trip_by_day(maintenance.compact_rows(pair_history))
    )


def thin_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample history to one row per pair and hour, keeping the last day at full resolution."""
    return _round_trip_by_day(
        maintenance.downsample_history(read_table(spark, data_dir, PAIR_HISTORY))
    ).drop("day")


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate history per pair and day, then upsert new and late-arriving polls from the listing records."""
    pair_history, listing_records, pairs = read_tables(
        spark, data_dir, PAIR_HISTORY, LISTING_RECORDS, PAIRS
    )
    summary = DailySummary(spark, new_scratch_path(spark, "daily-summary")).build(
        pair_history
    )
    return summary.merge(
        ingest.build_snapshot_from_records(listing_records, _HISTORY_FIELDS),
        pairs,
        pair_history,
    ).read()


def pair_attribute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each address's current name, fee and flags from the listing records, and report whether they changed."""
    listing_records, pairs = read_tables(spark, data_dir, LISTING_RECORDS, PAIRS)
    current_attributes = attributes.CurrentAttributes(
        spark, new_scratch_path(spark, "attributes")
    )
    return current_attributes.begin(pairs).merge(listing_records).read()


def pair_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each pool's name, base fee and flags, with validity intervals."""
    return attributes.build_attribute_versions(
        read_table(spark, data_dir, LISTING_RECORDS)
    )


def _poll_recorded_source(
    spark: SparkSession, data_dir: str, source: Callable[[DataFrame], PageSource]
) -> listing.LandingZone:
    responses = read_table(spark, data_dir, SOURCE_RESPONSES)
    landing = listing.LandingZone(spark, new_scratch_path(spark, "landing"))
    landing.land(listing.read_listing(responses, source(responses)))
    return landing


def _round_trip_by_day(df: DataFrame) -> DataFrame:
    table = DayPartitionedTable(
        df.sparkSession,
        new_scratch_path(df.sparkSession, "history"),
        df.drop("day").schema.toDDL(),
    )
    table.replace_days(df)
    return table.read()


def _get_enriched_pairs(store: Store) -> DataFrame:
    """Return all stored pairs keyed by ``pair_id``, left-joined to their tokens' mints and symbols."""
    enriched_pairs = store.read(PAIRS).withColumnRenamed("id", "pair_id")
    for side in "xy":
        tokens = store.read(TOKENS).toDF(
            f"mint_{side}_id", f"mint_{side}", f"symbol_{side}"
        )
        enriched_pairs = enriched_pairs.join(tokens, f"mint_{side}_id", "left")
    return enriched_pairs


def _profile_columns(name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its row and null counts, computed in a single pass."""
    null_counts_sql = ", ".join(
        f"'{column}', count(*) - count({column})" for column in df.columns
    )
    counts = df.selectExpr("count(*) AS row_count", f"map({null_counts_sql}) AS nulls")
    column_stats = counts.selectExpr(
        "row_count", "explode(nulls) AS (column_name, null_count)"
    )
    return column_stats.select(
        lit(name).alias("object_name"), "column_name", "row_count", "null_count"
    )
