"""Normalise clean snapshots into the tokens, pairs and history tables.

Tokens and pairs are insert-only: they keep the values of their first occurrence and are assigned ids in that
order. Loading a backlog in one batch therefore produces the same tables as loading it poll by poll.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, struct

from poolscope.functions.names import split_pair_name
from poolscope.operators.constraints import (
    find_insert_violations,
    not_null_rules,
    raise_on_violations,
    split_by_rules,
)
from poolscope.operators.joins import lookup_join
from poolscope.operators.keys import look_up_id, filter_new_keys, with_surrogate_ids
from poolscope.operators.ranking import first_per_key
from poolscope.plans.history import FEE_COUNTER, TRADE_COUNTER
from poolscope.plans.ingest import PAIR_FIELDS, RECORD_KEY, SNAPSHOT_FIELDS
from poolscope.schemas import PAIR_HISTORY, PAIRS, TOKENS, StoredTable
from poolscope.session import checkpoint, run_concurrently
from poolscope.sources.quarantine import (
    INCOMPLETE_HISTORY,
    INCOMPLETE_PAIRS,
    INCOMPLETE_RECORDS,
)
from poolscope.sources.store import Store

logger = logging.getLogger(__name__)

POLL_KEY = ("snapshot_id", "pair_id")
# Within a poll, all X-side tokens sort before any Y-side token.
OCCURRENCE_ORDER = ("snapshot_id", "side", "page", "pos")
RECORD_RULES = not_null_rules(
    field for field in SNAPSHOT_FIELDS if field != FEE_COUNTER
)
HISTORY_RULES = {
    "unknown_address": "pair_id IS NULL",
    **not_null_rules(["price", "liquidity", TRADE_COUNTER]),
}
INSERT_COUNT_COLUMNS = ("new_tokens", "new_pairs", "new_history")
SAMPLE_ROWS = 5
# Filter history with an IN predicate for up to this many polls, and with a semi join above that.
MAX_POLL_IDS_IN_FILTER = 2_000


class Insertion(NamedTuple):
    """The rows that a load inserted into one table."""

    table: StoredTable
    rows: DataFrame


class LoadReport(NamedTuple):
    """Load summary for one table: inserted row count, resulting total row count and sample rows."""

    table_name: str
    new_rows: int
    total_rows: int
    sample: list[Row]


def extract_token_occurrences(records: DataFrame) -> DataFrame:
    """Explode each record into ``mint`` and ``symbol`` rows for ``side`` 0 (X) and 1 (Y), in a single scan."""
    sides = [
        struct(col(mint).alias("mint"), symbol.alias("symbol"))
        for mint, symbol in zip(("mint_x", "mint_y"), split_pair_name("name"))
    ]
    exploded = records.select(
        *RECORD_KEY, posexplode(array(*sides)).alias("side", "token")
    )
    return exploded.select(*OCCURRENCE_ORDER, "token.*")


def new_tokens(records: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the rows to insert into ``tokens``: each new mint with the symbol from its first occurrence."""
    first_occurrences = first_per_key(
        extract_token_occurrences(records), ["mint"], OCCURRENCE_ORDER
    )
    new_rows = filter_new_keys(first_occurrences, tokens, "mint")
    return with_surrogate_ids(new_rows, tokens, OCCURRENCE_ORDER).select(
        *TOKENS.columns
    )


def with_token_ids(records: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``mint_x_id`` and ``mint_y_id``, which are null for mints missing from ``tokens``."""
    with_x_id = look_up_id(records, "mint_x", tokens, "mint", "mint_x_id")
    return look_up_id(with_x_id, "mint_y", tokens, "mint", "mint_y_id")


def new_pairs(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the first record of each address missing from ``pairs``, with a new surrogate ``id`` and both mints."""
    attributes = records.select(*RECORD_KEY, *PAIR_FIELDS).withColumnRenamed(
        "address", "pair_address"
    )
    new_rows = filter_new_keys(
        first_per_key(attributes, ["pair_address"], RECORD_KEY), pairs, "pair_address"
    )
    return with_surrogate_ids(new_rows, pairs, RECORD_KEY)


def build_history_rows(snapshot: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build a history row for each record, keeping its ``address``. ``pair_id`` is null if the pair is not stored."""
    measures = snapshot.withColumnRenamed("current_price", "price")
    return look_up_id(measures, "address", pairs, "pair_address", "pair_id").select(
        *PAIR_HISTORY.columns, "address"
    )


def filter_by_polls(history: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the history rows whose ``snapshot_id`` occurs in ``polls``.

    A typical load has few polls, so pushing down an IN predicate lets the scan skip almost all of history.
    """
    ids = polls.select("snapshot_id").distinct()
    id_literals = [
        f"{row.snapshot_id}L"
        for row in ids.orderBy("snapshot_id").take(MAX_POLL_IDS_IN_FILTER + 1)
    ]
    if len(id_literals) > MAX_POLL_IDS_IN_FILTER:
        return lookup_join(history, ids, ["snapshot_id"], "left_semi").select(
            *history.columns
        )
    return history.where(
        f"snapshot_id IN ({', '.join(id_literals)})" if id_literals else "false"
    )


def stored_rows_of(store: Store, polls: DataFrame) -> DataFrame:
    """Apply ``filter_by_polls`` to stored history, reading only the day partitions that may contain the polls."""
    return filter_by_polls(store.history.near_polls(polls), polls)


def exclude_existing_rows(rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Anti-join history ``rows`` to ``existing_rows`` on poll and pair. Prefilter the latter with ``filter_by_polls``."""
    return rows.join(
        existing_rows.select(*POLL_KEY).distinct(), list(POLL_KEY), "left_anti"
    )


def load_tokens(store: Store, records: DataFrame) -> list[Insertion]:
    """Insert new tokens from clean records."""
    return _validate_and_insert(
        store, {TOKENS: new_tokens(records, store.read(TOKENS))}
    )


def load_pairs(store: Store, records: DataFrame) -> list[Insertion]:
    """Insert new tokens and pairs from clean records. Records with a null attribute do not create a pair."""
    records = checkpoint(records)
    complete, incomplete = split_by_rules(records, not_null_rules(PAIR_FIELDS))
    pending_inserts, _ = run_concurrently(
        store.spark,
        partial(_build_new_dimension_rows, store, records, complete),
        partial(store.quarantine.add, INCOMPLETE_PAIRS, incomplete),
    )
    return _validate_and_insert(store, pending_inserts)


def append_history(store: Store, snapshot: DataFrame) -> list[Insertion]:
    """Append the measures of stored pairs without checking for previously loaded polls."""
    complete, incomplete = split_by_rules(
        checkpoint(build_history_rows(snapshot, store.read(PAIRS))), HISTORY_RULES
    )
    run_concurrently(
        store.spark,
        partial(store.insert, PAIR_HISTORY, complete),
        partial(store.quarantine.add, INCOMPLETE_HISTORY, incomplete),
    )
    return [Insertion(PAIR_HISTORY, complete.drop("address"))]


def load_snapshot(store: Store, snapshot: DataFrame) -> list[Insertion]:
    """Load tokens, then pairs, then history. Each step inserts only missing rows, so the load is idempotent.

    A null in any field other than the fee counter quarantines the entire record.
    """
    complete, incomplete = split_by_rules(checkpoint(snapshot), RECORD_RULES)
    # Replays use archive line numbers as page numbers, so the quarantine stores them as bigint.
    incomplete = incomplete.withColumn("page", col("page").cast("bigint"))
    pending_inserts, existing_rows, _ = run_concurrently(
        store.spark,
        partial(_build_new_dimension_rows, store, complete, complete),
        partial(stored_rows_of, store, complete),
        partial(store.quarantine.add, INCOMPLETE_RECORDS, incomplete),
    )
    rows = build_history_rows(complete, store.read(PAIRS).union(pending_inserts[PAIRS]))
    return _validate_and_insert(
        store,
        pending_inserts | {PAIR_HISTORY: exclude_existing_rows(rows, existing_rows)},
    )


def count_inserts_per_poll(
    records: DataFrame, insertions: list[Insertion]
) -> DataFrame:
    """Compute ``INSERT_COUNT_COLUMNS`` for a batch of complete ``records``, as if each poll were loaded separately."""

    def find_first_polls(
        inserted_rows: DataFrame, key: str, key_expr: str
    ) -> DataFrame:
        occurrences = records.selectExpr("snapshot_id", f"{key_expr} AS {key}")
        return (
            occurrences.groupBy(key)
            .agg(F.min("snapshot_id").alias("snapshot_id"))
            .join(inserted_rows, key, "left_semi")
        )

    tokens, pairs, history = (insertion.rows for insertion in insertions)
    dimension_inserts = find_first_polls(
        tokens, "mint", "explode(array(mint_x, mint_y))"
    ), find_first_polls(pairs, "pair_address", "address")
    tagged = (
        rows.select("snapshot_id", lit(name).alias("kind"))
        for name, rows in zip(INSERT_COUNT_COLUMNS, (*dimension_inserts, history))
    )
    counts = (
        count_if(col("kind") == name).alias(name) for name in INSERT_COUNT_COLUMNS
    )
    return reduce(DataFrame.union, tagged).groupBy("snapshot_id").agg(*counts)


def preview_insertion(store: Store, insertion: Insertion) -> DataFrame:
    """Return sample rows from the full dimension table or the new history, sorted by all columns for determinism."""
    table = insertion.table
    rows = insertion.rows if table is PAIR_HISTORY else store.read(table)
    return rows.select(*table.columns).orderBy(*table.columns).limit(SAMPLE_ROWS)


def report_load(store: Store, insertions: list[Insertion]) -> list[LoadReport]:
    """Log and return row counts and a ``preview_insertion`` sample for each loaded table."""

    def build_report(insertion: Insertion) -> LoadReport:
        actions = (
            insertion.rows.count,
            partial(store.count, insertion.table),
            preview_insertion(store, insertion).collect,
        )
        return LoadReport(
            insertion.table.name, *run_concurrently(store.spark, *actions)
        )

    reports = run_concurrently(
        store.spark, *(partial(build_report, insertion) for insertion in insertions)
    )
    for report in reports:
        logger.info("%s: %d new rows, %d in all; sample: %s", *report)
    return reports


def _build_new_dimension_rows(
    store: Store, token_records: DataFrame, pair_records: DataFrame
) -> dict[StoredTable, DataFrame]:
    """Return the tokens and pairs to insert, in that order."""
    stored_tokens = store.read(TOKENS)
    tokens, pairs = run_concurrently(
        store.spark,
        partial(new_tokens, token_records, stored_tokens),
        partial(new_pairs, pair_records, store.read(PAIRS)),
    )
    return {
        TOKENS: tokens,
        PAIRS: with_token_ids(pairs, stored_tokens.union(tokens)).select(
            *PAIRS.columns
        ),
    }


def _validate_and_insert(
    store: Store, pending_inserts: Mapping[StoredTable, DataFrame]
) -> list[Insertion]:
    """Validate the new rows of all tables, then insert them in the given order.

    The rows are checkpointed first because their lineage includes the tables about to be modified.
    """
    checkpoint_actions = (
        partial(checkpoint, rows.select(*table.columns))
        for table, rows in pending_inserts.items()
    )
    new_rows = dict(
        zip(pending_inserts, run_concurrently(store.spark, *checkpoint_actions))
    )

    def validate_constraints(table: StoredTable) -> None:
        parents = {
            column: store.read(parent).union(new_rows[parent])
            for column, parent in table.foreign_keys.items()
        }
        violations = find_insert_violations(
            new_rows[table], store.read(table), table.required, table.unique, parents
        )
        raise_on_violations(f"new rows of {table.name}", violations)

    tables_to_write = [table for table, rows in new_rows.items() if not rows.isEmpty()]
    run_concurrently(
        store.spark,
        *(partial(validate_constraints, table) for table in tables_to_write),
    )
    for table in tables_to_write:
        store.insert(table, new_rows[table])
    return [Insertion(table, rows) for table, rows in new_rows.items()]
