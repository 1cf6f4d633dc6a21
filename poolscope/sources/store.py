"""Catalog-registered Parquet tables for tokens, pairs and pair history, and the view that joins them."""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from poolscope import files
from poolscope.functions.times import utc_day
from poolscope.operators.joins import with_hash_join_hint
from poolscope.schemas import PAIR_HISTORY, PAIRS, TOKENS, StoredTable
from poolscope.session import new_scratch_path, run_concurrently, stage
from poolscope.sources.quarantine import Quarantine
from poolscope.sources.stored_history import StoredHistory
from poolscope.sources.tables import read_table, get_table_path
from poolscope.sources.versioned import VersionedTable

TABLES = (TOKENS, PAIRS, PAIR_HISTORY)
HISTORY_VIEW = "v_pair_history"
ANALYSIS = "pair_history_analysis"
_HISTORY_STORAGE_DDL = f"OPTIONS ('{files.DICTIONARY_OPTION}' = 'false', 'compression' = '{files.TABLE_CODEC}') PARTITIONED BY (day date)"

# Join pairs to tokens first, so that history, by far the largest table, is joined only once.
# Token keys are skewed. Unless tokens are the hash join's build side, a single task sorts all pairs of a hot token.
_ENRICHED_PAIRS_SQL = """
    SELECT /*+ SHUFFLE_HASH(x, y) */
           pair.id, pair_address, name, bin_step, base_fee_percentage, hide, is_blacklisted,
           x.mint AS mint_x, x.symbol AS symbol_x, y.mint AS mint_y, y.symbol AS symbol_y
    FROM {pairs} AS pair
    JOIN {tokens} AS x ON x.id = pair.mint_x_id
    JOIN {tokens} AS y ON y.id = pair.mint_y_id
"""
_ENRICHED_HISTORY_SQL = """
    SELECT created_at, pair_address, name, bin_step, base_fee_percentage, hide, is_blacklisted,
           mint_x, symbol_x, mint_y, symbol_y,
           price, liquidity, cumulative_trade_volume, cumulative_fee_volume
    FROM {history} AS history
    JOIN {described} AS pair ON pair.id = history.pair_id
"""


def build_history_view(
    tokens: DataFrame, pairs: DataFrame, history: DataFrame
) -> DataFrame:
    """Enrich history with pair attributes, replacing ids with the mints and symbols of both tokens.

    Enriched pairs are staged and hash joined, so history is never sorted, and is shuffled only if there are many pairs.
    """
    spark = history.sparkSession
    enriched_pairs = stage(
        spark.sql(_ENRICHED_PAIRS_SQL, tokens=tokens, pairs=pairs), "described-pairs"
    )
    return spark.sql(
        _ENRICHED_HISTORY_SQL,
        history=history,
        described=with_hash_join_hint(enriched_pairs),
    )


class Store:
    """The tables stored in ``folder``, registered in the catalog under ``database``.

    Assumes a single writer. History is partitioned by UTC ``day``, a column used only for storage.
    Write to history only through this class, which keeps its index consistent.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = files.make_folder(spark, folder)
        self.database = (
            database or f"pools_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")
        self.analysis = VersionedTable(spark, f"{self.folder}/{ANALYSIS}")
        self.history = StoredHistory.at(
            spark, get_table_path(self.folder, PAIR_HISTORY)
        )

    def create(self) -> Store:
        """Create the tables and the view if they do not exist. Existing data is left unchanged."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.folder)}"
        )
        self.history.finish_replacing()
        for table in TABLES:
            self._create_table(table)
        pairs_sql = _ENRICHED_PAIRS_SQL.format(
            tokens=self.qualified(TOKENS.name), pairs=self.qualified(PAIRS.name)
        )
        hinted_pairs_sql = (
            f"(SELECT /*+ SHUFFLE_HASH(described) */ * FROM ({pairs_sql}) AS described)"
        )
        query = _ENRICHED_HISTORY_SQL.format(
            history=self.qualified(PAIR_HISTORY.name), described=hinted_pairs_sql
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.qualified(HISTORY_VIEW)} AS {query}"
        )
        self._publish_analysis()
        return self

    def import_tables(
        self, data_dir: str, tables: Sequence[StoredTable] = TABLES
    ) -> Store:
        """Copy rows unchanged, including ids, from ``data_dir`` into any of ``tables`` that are still empty."""

        def import_if_empty(table: StoredTable) -> None:
            if self.read(table).isEmpty():
                self.insert(table, read_table(self.spark, data_dir, table))

        run_concurrently(
            self.spark, *(partial(import_if_empty, table) for table in tables)
        )
        return self

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view in the store."""
        return f"`{self.database}`.{name}"

    def read(self, table: StoredTable) -> DataFrame:
        """Refresh a table and return its current rows."""
        self.spark.catalog.refreshTable(self.qualified(table.name))
        return self.spark.table(self.qualified(table.name))

    def count(self, table: StoredTable) -> int:
        """Return a table's current row count."""
        return (
            self.history.row_count()
            if table is PAIR_HISTORY
            else self.read(table).count()
        )

    def view(self) -> DataFrame:
        """Read the history view from the catalog; see ``build_history_view``."""
        return self.spark.table(self.qualified(HISTORY_VIEW))

    def insert(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows without validation. Columns with a default may be omitted."""
        defaults = {
            name: value
            for name, value in table.defaults.items()
            if name not in df.columns
        }
        df = df.selectExpr(
            *(f"{defaults.get(name, name)} AS {name}" for name in table.columns)
        )
        if table is PAIR_HISTORY:
            df = df.withColumn("day", utc_day("created_at"))
            # The write sorts by day anyway. Clustering by pair improves compression, including in later shuffles.
            clustered = df.sortWithinPartitions("day", "pair_id", "created_at")
            self.history.change(
                _collect_distinct_days(df),
                partial(clustered.write.insertInto, self.qualified(table.name)),
            )
        else:
            df.write.insertInto(self.qualified(table.name))
        # Streaming micro-batches use a separate session, whose writes this session would not see without a refresh.
        self.spark.catalog.refreshTable(self.qualified(table.name))

    def replace_history(self, df: DataFrame, days: Sequence[datetime.date]) -> None:
        """Overwrite only the history partitions for ``days`` with ``df``, which must include a ``day`` column."""
        df = df.where(df["day"].isin(list(days))).select(*PAIR_HISTORY.columns, "day")
        self.history.change(days, partial(self.history.replace_days, df))
        self.spark.catalog.refreshTable(self.qualified(PAIR_HISTORY.name))

    def replace_analysis(self, df: DataFrame) -> DataFrame:
        """Replace the analysis and return the stored result. The old version stays visible until the write commits."""
        self.analysis.replace(df)
        self._publish_analysis()
        return self.analysis.read()

    def _publish_analysis(self) -> None:
        """Expose the current analysis, if any, as a view with a stable name."""
        if folder := self.analysis.full_version_folder():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(ANALYSIS)} AS SELECT * FROM parquet.`{folder}`"
            )

    def _create_table(self, table: StoredTable) -> None:
        name = self.qualified(table.name)
        location = files.make_folder(self.spark, get_table_path(self.folder, table))
        columns_ddl = ", ".join(
            f"{column} {sql_type}"
            + (f" DEFAULT {table.defaults[column]}" if column in table.defaults else "")
            for column, sql_type in table.columns.items()
        )
        layout_ddl = _HISTORY_STORAGE_DDL if table is PAIR_HISTORY else ""
        storage_ddl = (
            f"USING parquet {layout_ddl} LOCATION {_quote_sql_string(location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) {storage_ddl}"
        )
        if table is PAIR_HISTORY:
            self.spark.catalog.recoverPartitions(name)


def create_scratch_store(
    spark: SparkSession, data_dir: str, tables: Sequence[StoredTable] = TABLES
) -> Store:
    """Create a store in the shared scratch folder and copy ``tables`` into it from ``data_dir``."""
    return (
        Store(spark, new_scratch_path(spark, "store"))
        .create()
        .import_tables(data_dir, tables)
    )


def _collect_distinct_days(history: DataFrame) -> list[datetime.date]:
    return [row.day for row in history.select("day").distinct().collect()]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
