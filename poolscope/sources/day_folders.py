"""Tables partitioned by UTC day, so jobs can list, read or overwrite individual partitions."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from poolscope import files

# Parquet readers skip names that start with an underscore.
_INCOMING = "_incoming"
_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table in ``folder`` with schema ``ddl`` plus a ``day`` partition column. Assumes a single writer.

    Any Parquet reader can read the folder directly, but ``read`` also avoids listing the files of partitions
    that were not requested.
    """

    spark: SparkSession
    folder: str
    ddl: str
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def days(self) -> list[datetime.date]:
        """Return the sorted dates of the existing partitions."""
        return _list_day_partitions(self.spark, self.folder)

    def location(self, day: datetime.date) -> str:
        return f"{self.folder}/day={day}"

    def read(self, days: Iterable[datetime.date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all)."""
        reader = self.spark.read.schema(f"{self.ddl}, day date").option(
            "basePath", self.folder
        )
        df = reader.parquet(*map(self.location, self.days() if days is None else days))
        for step in self.steps:
            df = step(df)
        return df

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> DayPartitionedTable:
        """Return a view of this table that applies the row-wise transformation ``step`` on every read."""
        return replace(self, steps=(*self.steps, step))

    def replace_days(
        self, df: DataFrame, subpartition_cols: Sequence[str] = ()
    ) -> None:
        """Overwrite the day partitions present in ``df``, moving their previous contents to ``superseded``.

        All rows are staged before the table changes. Each partition is then swapped in with two renames.
        """
        self.finish_replacing()
        files.write_parquet(
            df,
            f"{self.folder}/{_INCOMING}/{uuid.uuid4().hex}",
            ["day", *subpartition_cols],
        )
        self.finish_replacing()

    def finish_replacing(self) -> None:
        """Commit the partitions of fully staged writes, resuming any interrupted commit."""
        for marker in files.glob(self.spark, f"{self.folder}/{_INCOMING}/*/_SUCCESS"):
            staging_path = marker.removesuffix("/_SUCCESS")
            backup_path = (
                f"{self.folder}/{_SUPERSEDED}/{staging_path.rpartition('/')[2]}"
            )
            for day in _list_day_partitions(self.spark, staging_path):
                if files.exists(self.spark, self.location(day)):
                    files.publish(
                        self.spark, self.location(day), f"{backup_path}/day={day}"
                    )
                files.publish(
                    self.spark, f"{staging_path}/day={day}", self.location(day)
                )

    def superseded(self) -> list[str]:
        """Return the paths of replaced partitions. They are retained for rollback; the library never deletes them."""
        return files.glob(self.spark, f"{self.folder}/{_SUPERSEDED}/*/day=*")


def _list_day_partitions(spark: SparkSession, folder: str) -> list[datetime.date]:
    return [
        datetime.date.fromisoformat(path.rpartition("=")[2])
        for path in files.glob(spark, f"{folder}/day=*")
    ]
