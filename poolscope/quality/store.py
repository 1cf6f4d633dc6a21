"""Data quality checks on stored tables: key integrity, freshness, gaps and counters."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    timestamp_seconds,
)

from poolscope.functions.times import MINUTE, time_bucket_index, time_bucket_start
from poolscope.operators.keys import with_membership_flag
from poolscope.operators.series import last_non_null
from poolscope.plans.history import (
    FEE_COUNTER,
    TRADE_COUNTER,
    build_pair_series,
    with_deltas,
)
from poolscope.schemas import PAIR_HISTORY
from poolscope.sources.archive import with_envelope
from poolscope.sources.listing import LandingZone
from poolscope.sources.store import Store
from poolscope.sources.tables import open_archive

# The freshness target: no dataset lags by more than one polling interval.
MAX_LAG_SECONDS = MINUTE


def audit_integrity(
    tokens: DataFrame, pairs: DataFrame, history: DataFrame
) -> DataFrame:
    """Count key violations, orphaned rows, unused rows and duplicate loads, which file storage does not prevent."""
    poll_counts = history.groupBy("pair_id").agg(
        count("*").alias("rows"), count_distinct("snapshot_id").alias("polls")
    )
    minute_counts = history.groupBy("pair_id").agg(
        count_distinct(time_bucket_index("created_at", MINUTE)).alias("minutes")
    )
    pair_stats = with_membership_flag(
        poll_counts.join(minute_counts, "pair_id"),
        pairs.selectExpr("id AS pair_id"),
        ["pair_id"],
        "known",
    )
    used_token_ids = pairs.selectExpr("explode(array(mint_x_id, mint_y_id)) AS id")
    flagged_pairs = with_membership_flag(
        pairs, history.selectExpr("pair_id AS id"), ["id"], "has_history"
    )
    for column in ("mint_x_id", "mint_y_id"):
        flagged_pairs = with_membership_flag(
            flagged_pairs,
            tokens.selectExpr(f"id AS {column}"),
            [column],
            f"known_{column}",
        )

    token_rules = {
        "unique:id": "count(*) - count(DISTINCT id)",
        "unique:mint": "count(*) - count(DISTINCT mint)",
        "unused": "count_if(NOT used)",
    }
    pair_rules = {
        "unique:id": "count(*) - count(DISTINCT id)",
        "unique:pair_address": "count(*) - count(DISTINCT pair_address)",
        "foreign_key:mint_x_id": "count_if(NOT known_mint_x_id)",
        "foreign_key:mint_y_id": "count_if(NOT known_mint_y_id)",
        "same_token": "count_if(mint_x_id = mint_y_id)",
        "no_history": "count_if(NOT has_history)",
    }
    history_rules = {
        "foreign_key:pair_id": "sum(if(known, 0, rows))",
        "unique:poll": "sum(rows - polls)",
        "unique:minute": "sum(rows - minutes)",
    }
    return (
        _count_rule_violations(
            "tokens",
            with_membership_flag(tokens, used_token_ids, ["id"], "used"),
            "count(*)",
            token_rules,
        )
        .union(_count_rule_violations("pairs", flagged_pairs, "count(*)", pair_rules))
        .union(
            _count_rule_violations(
                "pair_history", pair_stats, "sum(rows)", history_rules
            )
        )
    )


def compute_freshness(
    datasets: Mapping[str, DataFrame], as_of: Column | None = None
) -> DataFrame:
    """Return the row count and lag behind ``as_of`` of each dataset, given as a single timestamp column.

    ``as_of`` is a constant and defaults to the latest timestamp in any dataset. A dataset with no timestamps is stale.
    """

    def summarise_dataset(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            struct(lit(name), count("*"), F.max(df[0]))
            .cast(summary_type)
            .alias("summary")
        )

    summary_type = "struct<dataset: string, row_count: bigint, latest: timestamp>"
    summaries = reduce(
        DataFrame.union, (summarise_dataset(name, df) for name, df in datasets.items())
    )
    reference_time = F.max("summary.latest") if as_of is None else as_of
    combined = summaries.agg(
        reference_time.alias("now"), collect_list("summary").alias("summaries")
    )
    lags = combined.selectExpr("now", "inline(summaries)").selectExpr(
        "* EXCEPT (now)", "unix_seconds(now) - unix_seconds(latest) AS lag_seconds"
    )
    return lags.selectExpr(
        "*", f"coalesce(lag_seconds > {MAX_LAG_SECONDS}, true) AS is_stale"
    )


def compute_store_freshness(store: Store, as_of: Column | None = None) -> DataFrame:
    """The ``freshness`` of what the jobs have written to a store's folder. What they have not written is empty."""
    history = store.read(PAIR_HISTORY).select("created_at")
    datasets = {
        "pages": LandingZone(store.spark, store.folder)
        .pages()
        .select(timestamp_seconds("fetched_at")),
        "archive": with_envelope(open_archive(store.spark, store.folder).scan()).select(
            "archived_at"
        ),
        PAIR_HISTORY.name: history,
        "analysis": (
            store.analysis.read().select("time")
            if store.analysis.exists()
            else history.limit(0)
        ),
    }
    return compute_freshness(datasets, as_of)


def find_history_gaps(history: DataFrame) -> DataFrame:
    """Return each run of missing minutes between consecutive polls of a pair, with the volume traded over the gap."""
    with_minute = history.withColumn("minute", time_bucket_index("created_at", MINUTE))
    return (
        build_pair_series(with_minute, ["minute", TRADE_COUNTER])
        .distinct(
            previous_minute=last_non_null("minute"),
            previous_trade=last_non_null(TRADE_COUNTER),
        )
        .where("minute - previous_minute > 1")
        .rows()
        .select(
            "pair_id",
            time_bucket_start("previous_minute + 1", MINUTE).alias("gap_start"),
            time_bucket_start("minute - 1", MINUTE).alias("gap_end"),
            expr("minute - previous_minute - 1 AS missing_minutes"),
            expr(f"{TRADE_COUNTER} - previous_trade AS trade_volume"),
        )
    )


def counter_health(history: DataFrame) -> DataFrame:
    """Count each pair's counter decreases, nulls and increases that would be lost at float32 precision."""
    # Identify each run of null fee counters by the last preceding poll with a non-null counter.
    last_known_poll = last_non_null(f"nvl2({FEE_COUNTER}, snapshot_id, NULL)")
    polls = with_deltas(
        build_pair_series(history, [TRADE_COUNTER, FEE_COUNTER]),
        last_known_poll=last_known_poll,
    )
    count_conditions = {
        "polls": "true",
        "trade_rises": "trade_delta > 0",
        "trade_falls": "trade_delta < 0",
        "rises_lost_in_32_bits": f"trade_delta > 0 AND float({TRADE_COUNTER}) = float(previous_trade)",
        "fee_falls": "fee_delta < 0",
        "null_fees": f"{FEE_COUNTER} IS NULL",
    }
    run_stats = (
        polls.rows()
        .groupBy("pair_id", expr(f"nvl2({FEE_COUNTER}, NULL, last_known_poll)"))
        .agg(
            expr("max(-trade_delta) FILTER (WHERE trade_delta < 0) AS fall"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_conditions]
    return run_stats.groupBy("pair_id").agg(
        *sum_exprs[:3],
        F.max("fall").alias("largest_trade_fall"),
        *sum_exprs[3:],
        F.max("null_fees").alias("longest_null_run"),
    )


def _count_rule_violations(
    table_name: str, df: DataFrame, row_count_expr: str, rules: Mapping[str, str]
) -> DataFrame:
    """Evaluate the rules' SQL aggregates in a single pass and return one row per rule."""
    counts_sql = ", ".join(
        f"'{rule}', coalesce({count_expr}, 0)" for rule, count_expr in rules.items()
    )
    totals = df.selectExpr(
        f"coalesce({row_count_expr}, 0) AS checked_rows", f"map({counts_sql}) AS counts"
    )
    per_rule = totals.selectExpr(
        "checked_rows", "explode(counts) AS (rule, violations)"
    )
    return per_rule.select(
        lit(table_name).alias("table_name"), "rule", "checked_rows", "violations"
    )
