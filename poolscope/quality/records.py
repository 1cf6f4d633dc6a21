"""Data quality checks that compare incoming records with the store before loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, inline, lit, min_by

from poolscope.functions.times import HOUR
from poolscope.operators.asof import latest_reading
from poolscope.operators.constraints import (
    ConstraintError,
    not_null_rules,
    split_by_rules,
)
from poolscope.operators.joins import broadcast_if_small, lookup_join
from poolscope.operators.keys import look_up_id, filter_new_keys, with_membership_flag
from poolscope.operators.ranking import last_per_key
from poolscope.operators.series import Series, total
from poolscope.plans.history import FEE_COUNTER, SERIES_ORDER, TRADE_COUNTER
from poolscope.plans.ingest import (
    LOAD_COLUMNS,
    SNAPSHOT_FIELDS,
    TOKEN_FIELDS,
    filter_active_records,
    clean_listing_records,
)
from poolscope.plans.load import (
    RECORD_RULES,
    exclude_existing_rows,
    filter_by_polls,
    extract_token_occurrences,
)
from poolscope.session import checkpoint, checkpoint_and_count
from poolscope.sources.quarantine import CONSTRAINT_VIOLATION_RECORDS, Quarantine
from poolscope.sources.records import cast_records

# Table name -> rule name -> SQL predicate that is true when a record violates the rule.
LOAD_RULES = {
    "tokens": {
        **not_null_rules(["mint_x", "mint_y"]),
        "unique:mint": "disputed_x OR disputed_y",
    },
    "pairs": {
        **not_null_rules(
            [
                "address",
                "name",
                "bin_step",
                "base_fee_percentage",
                "hide",
                "is_blacklisted",
            ]
        ),
        "unique:address": "repeated_address",
        "foreign_key:mint_x": "mint_x IS NOT NULL AND NOT known_x",
        "foreign_key:mint_y": "mint_y IS NOT NULL AND NOT known_y",
    },
    "pair_history": {
        **not_null_rules(["current_price", "liquidity", TRADE_COUNTER]),
        "foreign_key:address": "address IS NOT NULL AND NOT known_address",
    },
}


def audit_constraints(
    listing_records: DataFrame,
    tokens: DataFrame,
    pairs: DataFrame,
    quarantine: Quarantine,
    strict: bool = False,
) -> DataFrame:
    """Count the active records that violate each rule in ``LOAD_RULES`` and quarantine them.

    The two uniqueness rules count conflicting keys rather than records: new mints with multiple symbols in
    one poll, and addresses duplicated within a poll. With ``strict``, any violation raises ``ConstraintError``.
    """
    records = checkpoint(
        filter_active_records(cast_records(listing_records, LOAD_COLUMNS)).distinct()
    )
    duplicate_addresses = (
        records.dropna(subset="address")
        .groupBy("snapshot_id", "address")
        .count()
        .where("count > 1")
    )
    mint_groups = extract_token_occurrences(records).groupBy("snapshot_id", "mint")
    symbol_conflicts = filter_new_keys(
        mint_groups.agg(expr("min(symbol) != max(symbol) AS differ")).where("differ"),
        tokens,
        "mint",
    )

    flagged = with_membership_flag(
        records, duplicate_addresses, ["snapshot_id", "address"], "repeated_address"
    )
    flagged = with_membership_flag(
        flagged,
        pairs.selectExpr("pair_address AS address"),
        ["address"],
        "known_address",
    )
    for side in "xy":
        mint_col = f"mint_{side}"
        flagged = with_membership_flag(
            flagged,
            tokens.withColumnRenamed("mint", mint_col),
            [mint_col],
            f"known_{side}",
        )
        side_conflicts = symbol_conflicts.withColumnRenamed("mint", mint_col)
        flagged = with_membership_flag(
            flagged, side_conflicts, ["snapshot_id", mint_col], f"disputed_{side}"
        )
    conditions = {
        rule: condition
        for rules in LOAD_RULES.values()
        for rule, condition in rules.items()
    }
    invalid_records = checkpoint(split_by_rules(flagged, conditions)[1])
    quarantine.add(
        CONSTRAINT_VIOLATION_RECORDS,
        invalid_records.select(*records.columns, "reasons"),
    )

    report = _count_violations(invalid_records)
    if strict and (
        violation_counts := dict(
            report.where("violations > 0").select("rule", "violations").collect()
        )
    ):
        raise ConstraintError("incoming records", violation_counts)
    return report


def build_load_log(
    listing_records: DataFrame, tokens: DataFrame, pairs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return new and cumulative row counts per poll and table, assuming the polls are loaded in order."""
    valid_records, _ = split_by_rules(
        clean_listing_records(listing_records, SNAPSHOT_FIELDS), RECORD_RULES
    )
    incoming = checkpoint(
        valid_records.selectExpr(
            "snapshot_id", "address AS pair_address", "mint_x", "mint_y"
        )
    )
    mints = incoming.selectExpr("snapshot_id", "explode(array(mint_x, mint_y)) AS mint")
    with_ids = look_up_id(incoming, "pair_address", pairs, "pair_address", "pair_id")

    def get_first_poll_per_new_key(
        df: DataFrame, existing: DataFrame, key: str
    ) -> DataFrame:
        return filter_new_keys(
            df.groupBy(key).agg(F.min("snapshot_id").alias("snapshot_id")),
            existing,
            key,
        )

    new_rows_by_table = {
        "tokens": get_first_poll_per_new_key(mints, tokens, "mint"),
        "pairs": get_first_poll_per_new_key(incoming, pairs, "pair_address"),
        "pair_history": exclude_existing_rows(
            with_ids, filter_by_polls(history, incoming)
        ),
    }
    new_counts = checkpoint(
        _count_per_poll(
            new_rows_by_table, listing_records.select("snapshot_id").distinct()
        )
    )
    running_totals = Series.of(
        new_counts, ["table_name"], ["snapshot_id"], has_copies=False
    ).scan(earlier=total("new_rows"))
    existing_counts = [
        existing.selectExpr(f"'{name}' AS table_name", "count(*) AS stored")
        for name, existing in zip(new_rows_by_table, (tokens, pairs, history))
    ]
    return (
        running_totals.rows()
        .join(reduce(DataFrame.union, existing_counts), "table_name")
        .selectExpr(
            "snapshot_id",
            "table_name",
            "new_rows",
            "stored + earlier + new_rows AS total_rows",
        )
    )


def find_symbol_conflicts(listing_records: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return every observed symbol of mints that have multiple symbols or one that differs from ``tokens``."""
    records = clean_listing_records(listing_records, TOKEN_FIELDS)
    observed_symbols = checkpoint(
        extract_token_occurrences(records)
        .dropna(subset=["mint", "symbol"])
        .groupBy("mint", "symbol")
        .agg(
            count("*").alias("sightings"),
            F.min("snapshot_id").alias("first_snapshot_id"),
        )
    )
    stored_symbols = tokens.groupBy("mint").agg(
        F.min("id").alias("id"), min_by("symbol", "id").alias("stored_symbol")
    )
    conflicts = (
        observed_symbols.groupBy("mint")
        .agg(count("*").alias("symbols"), F.min("symbol").alias("sighted"))
        .join(stored_symbols, "mint", "left")
        .where("symbols > 1 OR (id IS NOT NULL AND NOT sighted <=> stored_symbol)")
    )
    return lookup_join(
        observed_symbols, conflicts.select("mint", "symbols", "stored_symbol"), ["mint"]
    )


def reconcile_fees(
    listing_records: DataFrame, pairs: DataFrame, history: DataFrame
) -> DataFrame:
    """Compare each record's reported fees for the last hour with the stored fee counter's delta over that hour."""
    records = clean_listing_records(listing_records, ["address", "fees_hour_1"])
    matched_records = look_up_id(
        records, "address", pairs, "pair_address", "pair_id"
    ).where("pair_id IS NOT NULL")
    asof_lookups = checkpoint(
        matched_records.select("snapshot_id", "pair_id", "fetched_at", "fees_hour_1")
    ).selectExpr("*", f"explode(array(0, {HOUR})) AS seconds_back")
    asof_lookups = asof_lookups.withColumn(
        "created_at", expr("timestamp_seconds(fetched_at - seconds_back)")
    )
    boundary_counters = (
        latest_reading(
            asof_lookups,
            _get_fee_counters_in_range(history, asof_lookups),
            "pair_id",
            "created_at",
            ["snapshot_id"],
        )
        .groupBy("snapshot_id", "pair_id", "fetched_at", "fees_hour_1")
        .agg(
            expr(
                f"max(reading.{FEE_COUNTER}) FILTER (WHERE seconds_back = 0) AS closing"
            ),
            expr(
                f"max(reading.{FEE_COUNTER}) FILTER (WHERE seconds_back > 0) AS opening"
            ),
            expr("max(reading.created_at) AS read_at"),
        )
    )
    return boundary_counters.selectExpr(
        "snapshot_id",
        "pair_id",
        "timestamp_seconds(fetched_at) AS checked_at",
        "fees_hour_1 AS reported_fees",
        "closing - opening AS stored_fees",
        "try_divide(closing - opening, fees_hour_1) AS fee_ratio",
        "fetched_at - unix_seconds(read_at) AS reading_age_seconds",
    )


def _get_fee_counters_in_range(
    history: DataFrame, asof_lookups: DataFrame
) -> DataFrame:
    """Return each pair's fee counters within its lookup time range, plus the latest one before that range."""
    time_ranges = asof_lookups.groupBy("pair_id").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    time_ranges = broadcast_if_small(*checkpoint_and_count(time_ranges))
    readings = (
        history.select("pair_id", *SERIES_ORDER, FEE_COUNTER)
        .dropna()
        .join(time_ranges, "pair_id")
    )
    prior_readings = last_per_key(
        readings.where("created_at < first").drop("first", "last"),
        ["pair_id"],
        SERIES_ORDER,
    )
    return (
        readings.where("created_at BETWEEN first AND last")
        .drop("first", "last")
        .union(checkpoint(prior_readings))
    )


def _count_per_poll(
    new_rows_by_table: dict[str, DataFrame], polls: DataFrame
) -> DataFrame:
    """Count each table's new rows for every poll in ``polls``, including zero counts."""
    zeros = polls.select("snapshot_id", explode(lit(list(new_rows_by_table))), lit(0))
    increments = (
        df.select("snapshot_id", lit(name), lit(1))
        for name, df in new_rows_by_table.items()
    )
    combined = reduce(DataFrame.union, increments, zeros).toDF(
        "snapshot_id", "table_name", "added"
    )
    return combined.groupBy("snapshot_id", "table_name").agg(
        F.sum("added").alias("new_rows")
    )


def _count_violations(invalid_records: DataFrame) -> DataFrame:
    """Return one row per rule with its violation count, including zero counts."""
    record_violations = invalid_records.select(explode("reasons").alias("rule")).where(
        "rule NOT LIKE 'unique:%'"
    )
    duplicate_addresses = (
        invalid_records.where("repeated_address")
        .select("snapshot_id", "address")
        .distinct()
    )
    conflicting_mints_expr = (
        "explode(array(if(disputed_x, mint_x, NULL), if(disputed_y, mint_y, NULL)))"
    )
    conflicting_mints = (
        invalid_records.selectExpr(conflicting_mints_expr).dropna().distinct()
    )
    violations = record_violations.union(
        duplicate_addresses.select(lit("unique:address"))
    ).union(conflicting_mints.select(lit("unique:mint")))
    counts_sql = ", ".join(
        f"struct('{table}' AS table_name, '{rule}' AS rule, count_if(rule = '{rule}') AS violations)"
        for table, rules in LOAD_RULES.items()
        for rule in rules
    )
    return violations.selectExpr(f"array({counts_sql}) AS counts").select(
        inline("counts")
    )
