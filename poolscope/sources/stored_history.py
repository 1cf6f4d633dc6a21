"""Day-partitioned history, with an index of statistics that lets jobs skip scanning unchanged partitions."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from poolscope.schemas import PAIR_HISTORY
from poolscope.session import run_concurrently
from poolscope.sources.day_folders import DayPartitionedTable
from poolscope.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StoredHistory(DayPartitionedTable):
    """Pair history with an ``index`` of each unchanged partition's row count, poll id range and maximum pair id.

    A partition is removed from the index before it is written, so an interrupted job may leave the index incomplete
    but never stale. With one load per minute, only the current day is unindexed, and the index is written once a day.
    """

    index: VersionedTable = field(kw_only=True)
    _last_read: dict[str, dict[datetime.date, Row]] = field(
        kw_only=True, default_factory=dict
    )

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> StoredHistory:
        return cls(
            spark,
            folder,
            PAIR_HISTORY.ddl,
            index=VersionedTable(spark, f"{folder}.index"),
        )

    def change(
        self, days: Collection[datetime.date], write_fn: Callable[[], None]
    ) -> None:
        """Run ``write_fn``, which must modify only ``days``. It waits for the index update only if any are indexed."""
        if self._entries().keys().isdisjoint(days):
            run_concurrently(self.spark, partial(self._index_all_but, days), write_fn)
        else:
            self._index_all_but(days)
            write_fn()

    def near_polls(self, polls: DataFrame) -> DataFrame:
        """Read the partitions that may contain a ``snapshot_id`` in ``polls``, regardless of the polls' timestamps."""
        min_id, max_id = polls.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        if min_id is None:
            return self.read([])
        pruned_days = {
            day
            for day, entry in self._entries().items()
            if entry.last_poll < min_id or entry.first_poll > max_id
        }
        return self.read(set(self.days()) - pruned_days)

    def days_from_pair(self, pair_id: int) -> list[datetime.date]:
        """Return the sorted days whose partitions may contain ``pair_id`` or a higher id."""
        pruned_days = {
            day for day, entry in self._entries().items() if entry.last_pair < pair_id
        }
        return [day for day in self.days() if day not in pruned_days]

    def row_count(self) -> int:
        entries, days = self._entries(), set(self.days())
        return (
            sum(entries[day].rows for day in days & entries.keys())
            + self.read(days - entries.keys()).count()
        )

    def _index_all_but(self, excluded_days: Collection[datetime.date]) -> None:
        """Remove ``excluded_days`` from the index, and add all other partitions that are not yet indexed."""
        indexed_days = self._entries().keys()
        unchanged_days = set(self.days()) - set(excluded_days)
        if indexed_days == unchanged_days:
            return
        entries = (
            self.read(unchanged_days - indexed_days)
            .groupBy("day")
            .agg(
                count("*").alias("rows"),
                F.min("snapshot_id").alias("first_poll"),
                F.max("snapshot_id").alias("last_poll"),
                F.max("pair_id").alias("last_pair"),
            )
        )
        if indexed_days:
            entries = entries.union(
                self.index.read().where(
                    ~col("day").isin(list(indexed_days - unchanged_days))
                )
            )
        self.index.replace(entries.repartition(1))

    def _entries(self) -> dict[datetime.date, Row]:
        """Collect the index entries, cached per index version. At one row per day, the result stays small."""
        version_path = self.index.full_version_folder()
        if version_path and version_path not in self._last_read:
            self._last_read.clear()
            self._last_read[version_path] = {
                entry.day: entry for entry in self.index.read().collect()
            }
        return self._last_read.get(version_path, {})
