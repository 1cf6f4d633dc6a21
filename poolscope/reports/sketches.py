"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union,
    lit,
    percentile_approx,
)

from poolscope.functions.times import HOUR, floor_time, format_utc, utc_day
from poolscope.session import stage

# 2**14 buckets give a standard error below 1%, in 8 KB per sketch.
HLL_LOG_BUCKETS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 50, 90, 99)


def hourly_summaries(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute hourly row counts and mergeable HyperLogLog sketches of distinct pairs and tokens."""
    pair_counts = history.groupBy(
        floor_time("created_at", HOUR).alias("hour_start"), "pair_id"
    ).count()
    mint_sketches = [
        hll_sketch_agg(mint_col, HLL_LOG_BUCKETS)
        for mint_col in ("mint_x_id", "mint_y_id")
    ]
    return (
        pair_counts.join(pairs.withColumnRenamed("id", "pair_id"), "pair_id", "left")
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("row_count"),
            hll_sketch_agg("pair_id", HLL_LOG_BUCKETS).alias("pair_sketch"),
            hll_union(*mint_sketches).alias("token_sketch"),
        )
    )


def estimate_distinct_counts_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up hourly sketches to estimate distinct pairs and tokens per hour, per day and overall (``all``)."""
    periods = summaries.withColumns(
        {
            "day": format_utc("hour_start", "yyyy-MM-dd"),
            "hour": format_utc("hour_start", "yyyy-MM-dd'T'HH"),
        }
    )
    totals = periods.rollup("day", "hour").agg(
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(pair_sketch)) AS pair_estimate"),
        expr("hll_sketch_estimate(hll_union_agg(token_sketch)) AS token_estimate"),
    )
    return totals.selectExpr(
        "coalesce(hour, day, 'all') AS period", "* EXCEPT (day, hour)"
    )


def estimate_liquidity_quantiles(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute history row counts and approximate liquidity percentiles per day and bin step."""
    quantiles = percentile_approx(
        "liquidity", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        history.join(pairs.selectExpr("id AS pair_id", "bin_step"), "pair_id")
        .groupBy(utc_day("created_at").alias("day"), "bin_step")
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)),
        )
    )


def find_frequent_tokens(
    listing_records: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return each mint that accounts for at least ``min_share`` of mentions in active records, with its count.

    Mint cardinality is low relative to mentions, and partial aggregation shuffles one count per mint per task.
    Exact counts therefore cost no more than sketches and avoid a single-task merge.
    """
    mentions = listing_records.where("volume.hour_24 > 0").selectExpr(
        "explode(array(mint_x, mint_y)) AS mint"
    )
    counts = stage(
        mentions.dropna().groupBy("mint").agg(count("*").alias("mentions")), "mentions"
    )
    total = lit(counts.agg(F.sum("mentions")).first()[0]).cast("bigint")
    return counts.withColumn("total_mentions", total).where(
        col("mentions") / total >= min_share
    )
