"""Aggregations across pools by token, fee tier, cohort, launchpad and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from poolscope.functions.times import HOUR, MINUTE, time_bucket_start, utc_day
from poolscope.operators.ranking import last_per_key
from poolscope.plans.history import (
    get_last_rows_per_interval,
    aggregate_daily_boundaries,
    compute_poll_deltas,
    with_daily_volumes,
)
from poolscope.plans.horizon import get_latest_minute
from poolscope.reports.bars import (
    PAIR_HOUR_WINDOW,
    PAIR_MINUTE_WINDOW,
    aggregate_by_pair_hour,
)
from poolscope.sources.records import DAILY_VOLUME, cast_records


def aggregate_by_token_day(
    tokens: DataFrame, pairs: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate the daily pool count, closing liquidity, volume and fees across the pools containing each token."""
    daily_stats = aggregate_daily_boundaries(
        history, gauges=["liquidity"], mergeable=False
    ).selectExpr("*", "last_poll.liquidity")
    pair_tokens = pairs.selectExpr(
        "id AS pair_id",
        "explode(array_distinct(array(mint_x_id, mint_y_id))) AS token_id",
    )
    totals = (
        with_daily_volumes(daily_stats)
        .join(pair_tokens, "pair_id")
        .groupBy("token_id", "day")
        .agg(
            expr("count(*) AS pools"),
            expr("sum(liquidity) AS liquidity"),
            expr("sum(trade_volume) AS trade_volume"),
            expr("sum(fee_volume) AS fee_volume"),
            expr("min_by(pair_id, struct(-liquidity, pair_id)) AS deepest_pair_id"),
        )
    )
    enriched_totals = totals.join(
        tokens.withColumnRenamed("id", "token_id"), "token_id"
    )
    return enriched_totals.select(
        "token_id", "day", "mint", "symbol", *totals.columns[2:]
    )


def aggregate_by_fee_tier(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate volume, fees and the effective fee rate by day, bin step and base fee, with all cube subtotals."""
    daily_stats = (
        compute_poll_deltas(history)
        .rows()
        .groupBy("pair_id", utc_day("created_at").alias("day"))
        .agg(
            expr("count(*) AS polls"),
            expr("sum(trade_delta) AS trade_volume"),
            expr("sum(fee_delta) AS fee_volume"),
        )
    )
    tiers = pairs.selectExpr("id AS pair_id", "bin_step", "base_fee_percentage")
    totals = (
        daily_stats.join(tiers, "pair_id")
        .cube("day", "bin_step", "base_fee_percentage")
        .agg(
            count_distinct("pair_id").alias("pools"),
            *(
                F.sum(name).alias(name)
                for name in ("polls", "trade_volume", "fee_volume")
            ),
        )
    )
    return totals.selectExpr(
        "*",
        "if(trade_volume > 0, 100 * fee_volume / trade_volume, NULL) AS effective_fee_percentage",
    )


def build_pair_cohorts(history: DataFrame) -> DataFrame:
    """Group pools into cohorts by first-seen hour and compute metrics by cohort age in hours."""
    cohort_stats = (
        aggregate_by_pair_hour(history)
        .selectExpr("*", f"min(hour) {PAIR_HOUR_WINDOW} AS cohort")
        .groupBy(
            time_bucket_start("cohort", HOUR).alias("cohort_hour"),
            expr("int(hour - cohort) AS age_hours"),
        )
        .agg(
            expr("count(*) AS listed_pairs"),
            expr("count_if(trading_polls > 0) AS trading_pairs"),
            expr("sum(close_liquidity) AS liquidity"),
            expr("sum(fee_volume) AS fee_volume"),
        )
    )
    cohort_size_sql = "first(listed_pairs) OVER (PARTITION BY cohort_hour ORDER BY age_hours) AS cohort_pairs"
    return cohort_stats.selectExpr(
        *cohort_stats.columns[:2], cohort_size_sql, *cohort_stats.columns[2:]
    )


def build_liquidity_timeline(history: DataFrame, live_minutes: int = 5) -> DataFrame:
    """Compute total value locked per minute, forward-filling each reading to cover at most ``live_minutes``."""
    latest_minute = get_latest_minute(history) // MINUTE
    fill_end_sql = f"least(minute + {live_minutes - 1}, lead(minute) {PAIR_MINUTE_WINDOW} - 1, {latest_minute})"
    return (
        get_last_rows_per_interval(history, MINUTE, "minute", ["liquidity"])
        .selectExpr("minute", "liquidity", f"{fill_end_sql} AS last_live")
        .selectExpr(
            "minute", "liquidity", "explode(sequence(minute, last_live)) AS live"
        )
        .groupBy(time_bucket_start("live", MINUTE).alias("time"))
        .agg(
            expr("count(*) AS live_pairs"),
            expr("count_if(live = minute) AS polled_pairs"),
            expr("sum(liquidity) AS total_liquidity"),
            expr(
                "if(sum(liquidity) > 0, max(liquidity) / sum(liquidity), NULL) AS largest_share"
            ),
        )
    )


def aggregate_by_launchpad_tag(listing_records: DataFrame) -> DataFrame:
    """Aggregate each pool's latest record by launchpad and tag, ignoring case and surrounding spaces."""
    columns = [
        "address",
        "launchpad",
        "tags",
        "is_blacklisted",
        "liquidity",
        "fees_24h",
        DAILY_VOLUME,
    ]
    records = cast_records(listing_records, columns).where("address IS NOT NULL")
    latest_records = last_per_key(
        records, ["address"], ["snapshot_id", -col("page"), -col("pos")]
    )
    normalized_tags_sql = "array_distinct(filter(transform(tags, tag -> lower(trim(tag))), tag -> tag != ''))"
    return (
        latest_records.selectExpr("*", f"explode_outer({normalized_tags_sql}) AS tag")
        .groupBy(
            expr("coalesce(lower(trim(launchpad)), '') AS launchpad"),
            expr("coalesce(tag, '') AS tag"),
        )
        .agg(
            expr("count(*) AS pools"),
            expr(f"count_if({DAILY_VOLUME} > 0) AS active_pools"),
            expr("count_if(is_blacklisted) AS blacklisted_pools"),
            expr("coalesce(sum(liquidity), 0D) AS liquidity"),
            expr("coalesce(sum(fees_24h), 0D) AS fees_24h"),
        )
    )
