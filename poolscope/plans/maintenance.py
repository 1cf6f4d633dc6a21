"""Compact and downsample history to limit its size."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from poolscope import files
from poolscope.functions.times import DAY, HOUR, epoch_date, time_bucket_index, utc_day
from poolscope.operators.joins import lookup_join
from poolscope.plans.history import FEE_COUNTER, SERIES_ORDER, TRADE_COUNTER, last_known
from poolscope.plans.horizon import get_latest_minute, is_at_or_after
from poolscope.schemas import PAIR_HISTORY, PAIRS
from poolscope.sources.store import Store

# Store subfolder with one empty marker file per downsampling run, named after its cutoff in epoch seconds.
_DOWNSAMPLING_CUTOFFS = "thinned_before"


def compact_store(store: Store) -> list[datetime.date]:
    """Compact the day partitions that have gained files since their last compaction, and return their dates."""

    def get_marker_path(day: datetime.date) -> str:
        folder = store.history.location(day)
        return f"{folder}/_compacted_to_{len(files.glob(store.spark, f'{folder}/*.parquet'))}_files"

    fragmented_days = [
        day
        for day in store.history.days()
        if not files.exists(store.spark, get_marker_path(day))
    ]
    if fragmented_days:
        store.replace_history(
            compact_rows(store.history.read(fragmented_days)), fragmented_days
        )
    for day in fragmented_days:
        files.create_marker_file(store.spark, get_marker_path(day))
    return fragmented_days


def downsample_store(store: Store, horizon_seconds: int = DAY) -> None:
    """Overwrite day partitions that start before the last ``horizon_seconds`` with ``downsample_history`` output."""
    cutoff = get_latest_minute(store.history) - horizon_seconds
    store.replace_history(
        downsample_history(store.history.read(), horizon_seconds),
        _list_days_until(store, cutoff),
    )
    files.create_marker_file(
        store.spark, f"{store.folder}/{_DOWNSAMPLING_CUTOFFS}/{cutoff}"
    )


def with_downsampled_flag(store: Store, records: DataFrame) -> DataFrame:
    """Add ``is_thinned``: whether a downsampled row already covers the record's pair and timestamp.

    Coverage extends to the last stored row in the record's hour. An hour with no rows is a real gap, regardless of age.
    """
    marker_paths = files.glob(store.spark, f"{store.folder}/{_DOWNSAMPLING_CUTOFFS}/*")
    if not marker_paths:
        return records.withColumn("is_thinned", lit(False))
    cutoff = max(int(path.rpartition("/")[2]) for path in marker_paths)
    hour = time_bucket_index("created_at", HOUR)
    hourly_close_times = (
        store.history.read(_list_days_until(store, cutoff))
        .where(~is_at_or_after(cutoff))
        .join(
            store.read(PAIRS).selectExpr("id AS pair_id", "pair_address AS address"),
            "pair_id",
        )
        .groupBy("address", hour.alias("hour"))
        .agg(F.max("created_at").alias("closed_at"))
    )
    joined = lookup_join(
        records.withColumn("hour", hour),
        hourly_close_times,
        ["address", "hour"],
        "left",
    )
    return joined.selectExpr(
        *records.columns, "(created_at <= closed_at) IS TRUE AS is_thinned"
    )


def compact_rows(history: DataFrame) -> DataFrame:
    """Deduplicate history rows and add the ``day`` partition column.

    Range partitioning by time produces a few large files per day that time filters can skip.
    Duplicates land in the same partition, so deduplication needs no additional shuffle.
    """
    rows = (
        history.select(*PAIR_HISTORY.columns)
        .repartitionByRange(*SERIES_ORDER, "pair_id")
        .distinct()
    )
    return rows.withColumn("day", utc_day("created_at")).sortWithinPartitions(
        "day", *SERIES_ORDER
    )


def build_compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report row counts before and after compaction, and the time range covered, per day and pair."""
    tagged = [
        rows.select(
            utc_day("created_at").alias("day"),
            "pair_id",
            "created_at",
            lit(is_after).alias("is_after"),
        )
        for rows, is_after in ((before, False), (after, True))
    ]
    return (
        DataFrame.union(*tagged)
        .groupBy("day", "pair_id")
        .agg(
            expr("count_if(NOT is_after) AS rows_before"),
            expr("count_if(is_after) AS rows_after"),
            expr("min(created_at) FILTER (WHERE is_after) AS first_at"),
            expr("max(created_at) FILTER (WHERE is_after) AS last_at"),
        )
    )


def downsample_history(history: DataFrame, horizon_seconds: int = DAY) -> DataFrame:
    """Keep the last ``horizon_seconds`` at full resolution and reduce older history to each pair's last row per hour.

    The fee counter is forward-filled in downsampled rows, so an analysis over the same horizon is unaffected.
    ``source_rows`` is the number of input rows that each output row represents.
    """
    is_recent = is_at_or_after(get_latest_minute(history) - horizon_seconds)
    last_row = F.max(struct(*SERIES_ORDER, "price", "liquidity", TRADE_COUNTER))
    hourly_rows = (
        history.where(~is_recent)
        .groupBy("pair_id", time_bucket_index("created_at", HOUR).alias("hour"))
        .agg(
            last_row.alias("closing"),
            last_known(FEE_COUNTER).alias("fees"),
            count("*").alias("source_rows"),
        )
    )
    # Each window partition has one row per hour, regardless of polling frequency.
    downsampled_rows = hourly_rows.selectExpr(
        "pair_id",
        "closing.*",
        f"last(fees) IGNORE NULLS OVER (PARTITION BY pair_id ORDER BY hour) AS {FEE_COUNTER}",
        "source_rows",
    )
    recent_rows = history.where(is_recent).selectExpr(
        *PAIR_HISTORY.columns, "1L AS source_rows"
    )
    # Recent rows need no shuffle: the scan already combines their small files into well-sized partitions.
    day = utc_day("created_at")
    return recent_rows.withColumn("day", day).unionByName(
        downsampled_rows.withColumn("day", day).hint("rebalance", "day")
    )


def _list_days_until(store: Store, epoch_seconds: int) -> list[datetime.date]:
    return [day for day in store.history.days() if day <= epoch_date(epoch_seconds)]
