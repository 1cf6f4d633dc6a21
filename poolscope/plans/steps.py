"""Entry points that run individual load and analysis steps on a data directory, for tracing row and metric lineage."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from poolscope.functions import names
from poolscope.functions.times import MINUTE, floor_time
from poolscope.operators import keys
from poolscope.operators.ranking import first_per_key
from poolscope.plans import history, ingest, load, refresh
from poolscope.plans.horizon import Horizon
from poolscope.schemas import (
    LISTING_PAGES,
    LISTING_RECORDS,
    NUMERIC_STRING_FIELDS,
    PAIR_HISTORY,
    PAIRS,
    TOKENS,
)
from poolscope.sources.records import cast_records
from poolscope.sources.store import create_scratch_store
from poolscope.sources.tables import open_history, read_table, read_tables


def numeric_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the listing records' numeric strings to doubles; unparseable or non-finite values become null."""
    return cast_records(
        read_table(spark, data_dir, LISTING_RECORDS), NUMERIC_STRING_FIELDS
    )


def active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing records with trading volume in the last 24 hours."""
    return ingest.filter_active_records(
        cast_records(read_table(spark, data_dir, LISTING_RECORDS), ingest.LOAD_COLUMNS)
    )


def first_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate active records by poll and address, keeping the first."""
    return ingest.clean_listing_records(
        read_table(spark, data_dir, LISTING_RECORDS), ingest.SNAPSHOT_FIELDS
    )


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records with their poll's timestamp, converted from epoch seconds."""
    return ingest.build_snapshot_from_records(
        read_table(spark, data_dir, LISTING_RECORDS)
    )


def split_pair_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing record's name into its two token symbols."""
    symbol_x, symbol_y = names.split_pair_name("name")
    listing_records = read_table(spark, data_dir, LISTING_RECORDS)
    return listing_records.select(
        *ingest.RECORD_KEY,
        "name",
        symbol_x.alias("symbol_x"),
        symbol_y.alias("symbol_y"),
    )


def stack_token_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each cleaned record into one mint and symbol row per side."""
    return load.extract_token_occurrences(first_per_address(spark, data_dir))


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each mint and symbol combination."""
    return first_per_key(
        stack_token_sides(spark, data_dir), ["mint", "symbol"], load.OCCURRENCE_ORDER
    )


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token occurrences whose mint is not yet in the token table."""
    return keys.filter_new_keys(
        stack_token_sides(spark, data_dir), read_table(spark, data_dir, TOKENS), "mint"
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that a load would insert, with their surrogate keys."""
    return load.new_tokens(
        first_per_address(spark, data_dir), read_table(spark, data_dir, TOKENS)
    )


def pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cleaned records to the pair table schema; an unmatched mint gets a null id."""
    pairs = load.with_token_ids(
        first_per_address(spark, data_dir), read_table(spark, data_dir, TOKENS)
    )
    return pairs.withColumnRenamed("address", "pair_address").select(
        "snapshot_id", *list(PAIRS.columns)[1:]
    )


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cleaned records to the history schema; an unmatched address gets a null ``pair_id``."""
    listing_records, pairs = read_tables(spark, data_dir, LISTING_RECORDS, PAIRS)
    return load.build_history_rows(
        ingest.build_snapshot_from_records(listing_records), pairs
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read history from a store, including its day partition column."""
    return create_scratch_store(spark, data_dir, [PAIR_HISTORY]).read(PAIR_HISTORY)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed pages and union the report's five sample rows per table; other tables' columns are null."""
    store = create_scratch_store(spark, data_dir)
    insertions = refresh.load_pages(store, read_table(spark, data_dir, LISTING_PAGES))
    samples = (
        load.preview_insertion(store, insertion).select(
            lit(insertion.table.name).alias("table_name"), "*"
        )
        for insertion in insertions
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), samples)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null fee counters in history with each pair's last non-null value."""
    return (
        history.build_pair_series(read_table(spark, data_dir, PAIR_HISTORY))
        .forward_fill(history.FEE_COUNTER)
        .rows()
    )


def trailing_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows in the analysis horizon, with ``created_at`` truncated to the minute as ``time``."""
    recent_history = Horizon.of(open_history(spark, data_dir)).rows()
    return recent_history.withColumn("time", floor_time("created_at", MINUTE))
