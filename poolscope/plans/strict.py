"""Strict, all-or-nothing loading of polls.

A poll is invalid if a record is missing a required value, a name has no hyphen, or a new mint has conflicting
symbols within the poll. A non-strict load quarantines incomplete records and handles the other two heuristically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from poolscope.operators.constraints import raise_on_violations, split_by_rules
from poolscope.operators.joins import lookup_join
from poolscope.operators.keys import filter_new_keys
from poolscope.plans.load import (
    INSERT_COUNT_COLUMNS,
    RECORD_RULES,
    count_inserts_per_poll,
    load_snapshot,
    extract_token_occurrences,
)
from poolscope.schemas import TOKENS
from poolscope.session import checkpoint, checkpoint_and_count
from poolscope.sources.quarantine import REJECTED_POLLS
from poolscope.sources.store import Store

BAD_NAME = "hyphen:name"
DISPUTED_MINT = "unique:mint"


def validate_snapshot(store: Store, snapshot: DataFrame) -> None:
    """Raise ``ConstraintError`` if any poll in the cleaned snapshot is invalid."""
    violations = _find_violations(snapshot, store.read(TOKENS))
    raise_on_violations(
        "incoming records", violations.select(explode("reasons").alias("rule"))
    )


def load_valid_polls(store: Store, snapshot: DataFrame, polls: DataFrame) -> DataFrame:
    """Load valid polls, quarantine invalid polls in full, and return one row of counts per poll in ``polls``."""
    snapshot = checkpoint(snapshot)
    violation_conditions = {
        "incomplete": "exists(reasons, reason -> reason LIKE 'not_null:%')",
        "bad_names": f"array_contains(reasons, '{BAD_NAME}')",
        "conflicting_mints": f"array_contains(reasons, '{DISPUTED_MINT}')",
    }
    rejected_polls = checkpoint(
        _find_violations(snapshot, store.read(TOKENS))
        .groupBy("snapshot_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in violation_conditions.items()
            ),
            expr(
                "sort_array(array_distinct(flatten(collect_set(reasons)))) AS reasons"
            ),
        )
    )
    store.quarantine.add(
        REJECTED_POLLS,
        lookup_join(
            snapshot, rejected_polls.select("snapshot_id", "reasons"), ["snapshot_id"]
        ),
    )
    accepted_records = lookup_join(
        snapshot, rejected_polls, ["snapshot_id"], "left_anti"
    )
    insert_counts = count_inserts_per_poll(
        accepted_records, load_snapshot(store, accepted_records)
    )
    report = polls.select("snapshot_id").distinct()
    for counts in (
        snapshot.groupBy("snapshot_id").agg(F.count("*").alias("records")),
        rejected_polls,
        insert_counts,
    ):
        report = report.join(counts, "snapshot_id", "left")
    return report.fillna(0).selectExpr(
        "snapshot_id",
        "records",
        *violation_conditions,
        "reasons IS NULL AS accepted",
        *INSERT_COUNT_COLUMNS,
    )


def _find_violations(snapshot: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return ``snapshot_id`` and ``reasons`` for each invalid record and each mint with conflicting symbols."""
    _, invalid_records = split_by_rules(
        snapshot, RECORD_RULES | {BAD_NAME: "NOT contains(name, '-')"}
    )
    conflicts = _find_symbol_conflicts(snapshot, invalid_records, tokens).select(
        "snapshot_id", array(lit(DISPUTED_MINT))
    )
    return invalid_records.select("snapshot_id", "reasons").union(conflicts)


def _find_symbol_conflicts(
    snapshot: DataFrame, invalid_records: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Find new mints with multiple symbols in a poll, excluding mints inserted by an earlier accepted poll.

    Resolving a poll's conflicts can make it valid, which can in turn resolve conflicts in later polls. Iterating
    to a fixed point gives the same result as loading the polls sequentially.
    """
    mint_groups = extract_token_occurrences(snapshot).groupBy("snapshot_id", "mint")
    new_mints = checkpoint(
        filter_new_keys(
            mint_groups.agg(expr("min(symbol) != max(symbol) AS differ")),
            tokens,
            "mint",
        )
    )
    candidate_mints = lookup_join(
        new_mints,
        invalid_records.select("snapshot_id").distinct(),
        ["snapshot_id"],
        "left_anti",
    )
    (conflicts, count), previous_count = (
        checkpoint_and_count(new_mints.where("differ")),
        None,
    )
    while count not in (0, previous_count):
        accepted_mints = lookup_join(
            candidate_mints,
            conflicts.select("snapshot_id").distinct(),
            ["snapshot_id"],
            "left_anti",
        )
        first_poll_by_mint = accepted_mints.groupBy("mint").agg(
            F.min("snapshot_id").alias("stored_by")
        )
        unresolved = lookup_join(conflicts, first_poll_by_mint, ["mint"], "left").where(
            "stored_by IS NULL OR stored_by > snapshot_id"
        )
        (conflicts, count), previous_count = (
            checkpoint_and_count(unresolved.drop("stored_by")),
            count,
        )
    return conflicts
