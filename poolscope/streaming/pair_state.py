"""Per-pair tables updated incrementally from the history stream. Tolerates out-of-order and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, max_by, min_by, struct

from poolscope.functions.times import MINUTE, floor_time
from poolscope.operators.ranking import top_per_key
from poolscope.plans.analysis import get_latest_metrics, compute_rolling_metrics
from poolscope.plans.history import FEE_COUNTER, SERIES_ORDER, TRADE_COUNTER, last_known
from poolscope.schemas import PAIR_HISTORY
from poolscope.session import checkpoint
from poolscope.sources.versioned import VersionedTable
from poolscope.streaming.base import TableJob
from poolscope.streaming.row_log import RowLog

SHORT_WINDOWS = (5, 15, 30, 60)
_POLL_SCHEMA = "pair_id bigint, created_at timestamp, snapshot_id bigint"


def _filter_to_batch_pairs(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored rows whose ``pair_id`` appears in ``batch_df``."""
    return stored_df.join(batch_df.select("pair_id").distinct(), "pair_id", "left_semi")


class LatestPairState(TableJob):
    """Maintain the latest values for each pair. The state store also holds one row per pair, so it stays small."""

    key = ("pair_id",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        state_df = stream_df.groupBy("pair_id").agg(
            F.max(struct(*SERIES_ORDER, "price", "liquidity", TRADE_COUNTER)).alias(
                "newest"
            ),
            F.min("created_at").alias("first_at"),
            last_known(FEE_COUNTER).alias(FEE_COUNTER),
        )
        return state_df.selectExpr(
            "pair_id",
            "newest.snapshot_id",
            "first_at",
            "newest.created_at AS last_at",
            "newest.price",
            "newest.liquidity",
            f"newest.{TRADE_COUNTER}",
            FEE_COUNTER,
        )


class CurrentYield(TableJob):
    """Maintain the latest rolling metrics per pair and window, computed from a small table of recent history."""

    key = ("pair_id",)

    def __init__(
        self, spark: SparkSession, folder: str, windows: Sequence[int] = SHORT_WINDOWS
    ):
        super().__init__(spark, folder)
        self._tails = VersionedTable(spark, f"{folder}/tails", self.key)
        self._windows = windows

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*PAIR_HISTORY.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = batch_df
        if self._tails.exists():
            history_df = history_df.unionByName(
                _filter_to_batch_pairs(self._tails.read(), batch_df)
            )
        # Retain the latest rows with a fee counter and the latest without one. Together they cover the longest
        # window, the preceding row, and the last non-null counter before that, regardless of its age.
        latest_first = [desc(name) for name in SERIES_ORDER]
        flagged_df = history_df.distinct().withColumn(
            "has_fee", col(FEE_COUNTER).isNotNull()
        )
        recent_df = top_per_key(
            flagged_df,
            ["pair_id", "has_fee"],
            latest_first,
            max(self._windows) + 1,
            "age",
        )
        recent_df = checkpoint(recent_df.select(*PAIR_HISTORY.columns))
        self._tails.upsert(recent_df, batch_id)
        yields_df = get_latest_metrics(
            compute_rolling_metrics(recent_df, self._windows), self._windows
        ).selectExpr(
            "pair_id",
            "window_rows",
            "last_at",
            "activity AS pct_with_volume",
            "liquidity AS mean_liquidity",
            "fees",
            "fee_yield",
            "adjusted_yield",
        )
        self.table.upsert(yields_df, batch_id)


class PriceBars(TableJob):
    """Maintain OHLC and liquidity bars of ``seconds`` per pair. Bars affected by a batch are fully recomputed."""

    key = ("pair_id", "bar_start")

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 5 * MINUTE):
        super().__init__(spark, folder)
        self._log = RowLog(
            spark, f"{folder}/polls", f"{_POLL_SCHEMA}, price double, liquidity double"
        )
        self._seconds = seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("pair_id", *SERIES_ORDER, "price", "liquidity")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._log.append(batch_df, batch_id)
        bar_start = floor_time("created_at", self._seconds).alias("bar_start")
        bars_df = (
            self._log.distinct_around(batch_df, self._seconds)
            .groupBy("pair_id", bar_start)
            .agg(
                count("*").alias("polls"),
                min_by("price", struct(*SERIES_ORDER)).alias("open_price"),
                F.max("price").alias("high_price"),
                F.min("price").alias("low_price"),
                max_by("price", struct(*SERIES_ORDER)).alias("close_price"),
                avg("liquidity").alias("mean_liquidity"),
                F.max("batch").alias("batch"),
            )
        )
        self.table.upsert(bars_df.where(f"batch = {batch_id}").drop("batch"), batch_id)


class ListingSessions(TableJob):
    """Sessionize each pair's polls, allowing gaps of up to ``max_gap`` seconds. Late rows can merge two sessions."""

    key = ("pair_id",)

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 5 * MINUTE):
        super().__init__(spark, folder)
        self._log = RowLog(
            spark, f"{folder}/polls", f"{_POLL_SCHEMA}, liquidity double"
        )
        self._max_gap = max_gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("pair_id", *SERIES_ORDER, "liquidity")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._log.append(batch_df, batch_id)
        new_polls_df = self._log.distinct_around(batch_df).where(f"batch = {batch_id}")
        # Polls in the same ``max_gap`` time bucket always share a session, so even a hot key has few intervals.
        intervals_df = new_polls_df.groupBy(
            "pair_id", floor_time("created_at", self._max_gap).alias("span")
        ).agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("polls"),
            F.min("liquidity").alias("min_liquidity"),
            F.max("liquidity").alias("max_liquidity"),
        )
        intervals_df = intervals_df.drop("span")
        if self.table.exists():
            intervals_df = intervals_df.unionByName(
                _filter_to_batch_pairs(self.read(), batch_df)
            )
        self.table.upsert(self._join_close_spells(intervals_df), batch_id)

    def _join_close_spells(self, intervals_df: DataFrame) -> DataFrame:
        window_prefix = "PARTITION BY pair_id ORDER BY started_at, ended_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
        gap_expr = f"(unix_micros(started_at) - max(unix_micros(ended_at)) OVER ({window_prefix} 1 PRECEDING)) / 1e6"
        sessions_df = (
            intervals_df.selectExpr("*", f"{gap_expr} > {self._max_gap} AS follows_gap")
            .selectExpr(
                "*",
                f"count_if(follows_gap) OVER ({window_prefix} CURRENT ROW) AS session",
            )
            .groupBy("pair_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("polls").alias("polls"),
                F.min("min_liquidity").alias("min_liquidity"),
                F.max("max_liquidity").alias("max_liquidity"),
            )
        )
        return sessions_df.drop("session")
