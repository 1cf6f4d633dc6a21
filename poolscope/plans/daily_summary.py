"""A summary table with one row per pair and day, updated incrementally from new and late-arriving polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from poolscope import files
from poolscope.operators.constraints import split_by_rules
from poolscope.plans.history import (
    aggregate_daily_boundaries,
    build_boundary_aggregates,
    with_daily_volumes,
)
from poolscope.plans.load import (
    HISTORY_RULES,
    POLL_KEY,
    build_history_rows,
    exclude_existing_rows,
    filter_by_polls,
)
from poolscope.schemas import PAIR_HISTORY
from poolscope.session import checkpoint
from poolscope.sources.versioned import VersionedTable

DAY_KEY = ("pair_id", "day")
_VOLUME_COLUMNS = ("trade_volume", "fee_volume")


class DailySummary:
    """The daily summary stored in ``folder``, together with a write-ahead log of the rows merged into it.

    Each day also stores its first and last poll and fee counter, so a merge needs only the new rows and their
    pairs' daily summaries, even when a late-arriving row changes the volumes of a later day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._days = VersionedTable(spark, f"{folder}/days", key=DAY_KEY)
        self._log_folder = files.make_folder(spark, f"{folder}/merged_rows")

    def read(self) -> DataFrame:
        return self._days.read().selectExpr(
            *DAY_KEY,
            "polls",
            "new_polls",
            "last_poll.price AS close_price",
            "last_poll.liquidity AS close_liquidity",
            "liquidity_sum / polls AS mean_liquidity",
            *_VOLUME_COLUMNS,
        )

    def build(self, history: DataFrame) -> DailySummary:
        """Build the summary from all of ``history``, unless it already exists."""
        self._days.replace(
            with_daily_volumes(_summarise_by_day(history, is_new=False)), version=0
        )
        return self

    def merge(
        self, snapshot: DataFrame, pairs: DataFrame, history: DataFrame
    ) -> DailySummary:
        """Merge the valid rows of ``snapshot`` that are not already in ``history`` or the merge log.

        ``history`` is the data the summary was built from. Rows are first logged under the summary's next version
        number, then all rows logged for that version are applied. An interrupted merge is therefore completed
        by the next one, and no row is counted twice.
        """
        summary_df = self._days.read()
        version = self._days.next_version()
        valid_df = checkpoint(
            split_by_rules(build_history_rows(snapshot, pairs), HISTORY_RULES)[0].drop(
                "address"
            )
        )
        existing_keys = history.select(*POLL_KEY).union(self._log().select(*POLL_KEY))
        new_df = exclude_existing_rows(
            valid_df, filter_by_polls(existing_keys, valid_df)
        ).withColumn("version", lit(version))
        files.write_parquet(new_df, self._log_folder, ["version"], append=True)

        increment_df = _summarise_by_day(
            self._log().where(f"version = {version}"), is_new=True
        )
        stored_df = summary_df.join(
            increment_df.select("pair_id").distinct(), "pair_id", "left_semi"
        )
        metrics = struct("polls", *_VOLUME_COLUMNS)
        partials_df = stored_df.withColumn("before", metrics).unionByName(
            increment_df, allowMissingColumns=True
        )
        merged_df = with_daily_volumes(
            _merge_summaries(partials_df, F.max("before").alias("before"))
        )
        self._days.upsert(
            merged_df.where(~metrics.eqNullSafe(col("before"))).drop("before"), version
        )
        return self

    def _log(self) -> DataFrame:
        return self._spark.read.schema(f"{PAIR_HISTORY.ddl}, version int").parquet(
            self._log_folder
        )


def _summarise_by_day(history: DataFrame, is_new: bool) -> DataFrame:
    """Deduplicate ``history`` and aggregate it to one row per pair and day."""
    agg_exprs = (
        "count(*) AS polls",
        f"{int(is_new)} * count(*) AS new_polls",
        "sum(liquidity) AS liquidity_sum",
    )
    return aggregate_daily_boundaries(
        history.select(*PAIR_HISTORY.columns).distinct(), *map(expr, agg_exprs)
    )


def _merge_summaries(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("polls", "new_polls", "liquidity_sum"))
    return partials_df.groupBy(*DAY_KEY).agg(
        *sums, *build_boundary_aggregates(), *extra_aggs
    )
