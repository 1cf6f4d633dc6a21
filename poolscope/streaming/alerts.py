"""Streaming jobs that monitor liquidity drains, new pools and source health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds

from poolscope.functions.times import MINUTE, time_bucket_index, time_bucket_start
from poolscope.operators.keys import with_membership_flag
from poolscope.operators.ranking import first_per_key
from poolscope.plans.ingest import RECORD_KEY, filter_active_records
from poolscope.sources.records import DAILY_VOLUME, cast_records
from poolscope.streaming.base import TableJob
from poolscope.streaming.row_log import RowLog


class DrainAlerts(TableJob):
    """Alerts for each minute a pool's liquidity is at least ``min_loss`` below its peak over the preceding ``minutes``.

    Late rows can only lower the minimum or raise the peak, so an alert may be updated but is never retracted.
    """

    key = ("pair_id", "time")

    def __init__(
        self, spark: SparkSession, folder: str, minutes: int = 5, min_loss: float = 0.5
    ):
        super().__init__(spark, folder)
        self._log = RowLog(
            spark,
            f"{folder}/polls",
            "pair_id bigint, created_at timestamp, liquidity double",
        )
        self._minutes = minutes
        self._min_loss = min_loss

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("pair_id", "created_at", "liquidity")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._log.append(batch_df, batch_id)
        minute_stats = (
            self._log.around(batch_df, (self._minutes + 1) * MINUTE)
            .groupBy("pair_id", time_bucket_index("created_at", MINUTE).alias("minute"))
            .agg(
                F.min("liquidity").alias("low_liquidity"),
                F.max("liquidity").alias("high_liquidity"),
                F.max("batch").alias("batch"),
            )
        )
        window = f"OVER (PARTITION BY pair_id ORDER BY minute RANGE BETWEEN {self._minutes} PRECEDING AND 1 PRECEDING)"
        alerts = (
            minute_stats.selectExpr(
                "*",
                f"max(high_liquidity) {window} AS peak_liquidity",
                f"max(batch) {window} AS prior",
            )
            # Only the minutes affected by this batch are guaranteed to have had all their rows read.
            .where(f"{batch_id} IN (batch, prior) AND peak_liquidity > 0")
            .where(f"low_liquidity <= peak_liquidity * {1 - self._min_loss}D")
            .select(
                "pair_id",
                time_bucket_start("minute", MINUTE).alias("time"),
                "peak_liquidity",
                "low_liquidity",
            )
        )
        self.table.upsert(
            alerts.selectExpr("*", "1 - low_liquidity / peak_liquidity AS lost_share"),
            batch_id,
        )


class NewPairAlerts(TableJob):
    """Alerts on the first active listing record for each address that is not in ``pairs``."""

    key = ("address",)

    def __init__(
        self, spark: SparkSession, folder: str, pairs: DataFrame, tokens: DataFrame
    ):
        super().__init__(spark, folder)
        self._addresses = pairs.selectExpr("pair_address AS address")
        self._tokens = tokens

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = cast_records(
            stream, ["address", "name", "liquidity", "mint_x", "mint_y", DAILY_VOLUME]
        )
        active_records = filter_active_records(records).where("address IS NOT NULL")
        # Drop known pairs before aggregating, so that the state store holds one key per alert rather than per pool.
        new_pair_records = active_records.join(self._addresses, "address", "left_anti")
        return first_per_key(new_pair_records, ["address"], ["fetched_at", *RECORD_KEY])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = self.detach(batch_df)
        for mint_col in ("mint_x", "mint_y"):
            alerts = with_membership_flag(
                alerts,
                self._tokens.withColumnRenamed("mint", mint_col),
                [mint_col],
                f"known_{mint_col}",
            )
        alerts = alerts.selectExpr(
            "address",
            "snapshot_id",
            "timestamp_seconds(fetched_at) AS first_seen",
            "name",
            "liquidity",
            "nvl2(mint_x, NOT known_mint_x, NULL) AS is_new_x",
            "nvl2(mint_y, NOT known_mint_y, NULL) AS is_new_y",
        )
        self.table.upsert(alerts, batch_id)


class FetchHealth(TableJob):
    """Tracks source throttling, failures and latency over sliding windows of ``minutes``, with a one-minute slide."""

    key = ("window_start",)

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 5):
        super().__init__(spark, folder)
        schema = "snapshot_id bigint, page int, attempt int, status int, elapsed_ms int, created_at timestamp"
        self._log = RowLog(spark, f"{folder}/attempts", schema)
        self._minutes = minutes

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = timestamp_seconds("fetched_at").alias("created_at")
        return stream.select(
            "snapshot_id", "page", "attempt", "status", "elapsed_ms", event_time
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._log.append(batch_df, batch_id)
        window_stats = (
            self._log.distinct_around(batch_df, self._minutes * MINUTE)
            .groupBy(F.window("created_at", f"{self._minutes} minutes", "1 minute"))
            .agg(
                expr("count(*) AS attempts"),
                expr("count_if(status BETWEEN 200 AND 299) AS successes"),
                expr("count_if(status = 429) AS throttled"),
                expr("count_if(status IS NULL) AS unanswered"),
                expr("avg(elapsed_ms) AS mean_elapsed_ms"),
                expr("max(elapsed_ms) AS max_elapsed_ms"),
                expr("max(batch) AS batch"),
            )
        )
        updated_stats = window_stats.where(f"batch = {batch_id}")
        self.table.upsert(
            updated_stats.selectExpr(
                "window.start AS window_start", "* EXCEPT (window, batch)"
            ),
            batch_id,
        )
