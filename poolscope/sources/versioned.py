"""Crash-safe replace and upsert on plain Parquet.

Overwriting a Parquet folder empties it first, so readers see missing data and a crash loses the table. Instead, each
write goes to a new numbered subfolder and is committed only once Spark has written its ``_SUCCESS`` marker.
A version is either ``full`` (a snapshot of the table) or a ``change`` (a delta on top of earlier versions).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from poolscope import files
from poolscope.operators.joins import lookup_join

# Number of deltas between compaction checks. Deltas are compacted once their total size reaches that of the last
# full version, so a growing table is rewritten less and less often, up to an interval of MAX_CHANGES deltas.
CHANGES_PER_CHECK = 16
MAX_CHANGES = 1024
_VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class _Version:
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        return int(self.name.partition("=")[2].split("-")[0])

    @property
    def is_full(self) -> bool:
        return self.name.split("-")[1] == "full"


class VersionedTable:
    """A single-writer table whose readers never see a partial write.

    A write may specify its ``version``, and is skipped if the table has already reached that version. Streams
    pass their batch id, which makes replaying a batch after a crash idempotent.

    An instance deletes the versions it wrote once they have been superseded twice, which gives in-flight
    readers time to finish. It never deletes versions written by earlier runs; see ``superseded``.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str] = ()):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._schema: StructType | None = None
        self._own_folders = files.TempFolderManager(spark, folder)

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 if the table does not exist."""
        return max((version.number for version in self._committed()), default=-1) + 1

    def exists(self) -> bool:
        return self.next_version() > 0

    def read(self) -> DataFrame:
        """Return the table's current rows. The full version is not shuffled as long as the deltas are small."""
        active_versions = _get_active_versions(self._committed())
        if not active_versions:
            raise FileNotFoundError(f"Nothing has been written to {self._folder} yet.")
        base_df = self._scan(active_versions[:1]).drop(_VERSION_COLUMN)
        deltas = active_versions[1:]
        if not deltas:
            return base_df
        delta_df = self._scan(deltas).withColumn(
            "_number", expr(f"bigint(substring_index({_VERSION_COLUMN}, '-', 1))")
        )
        latest_per_key = delta_df.groupBy(*self._key).agg(
            F.max("_number").alias("_number")
        )
        if len(deltas) > 1:
            delta_df = lookup_join(
                delta_df, latest_per_key, [*self._key, "_number"], "left_semi"
            )
        unchanged_df = lookup_join(base_df, latest_per_key, self._key, "left_anti")
        return unchanged_df.unionByName(
            delta_df.drop(_VERSION_COLUMN, "_number")
        ).select(*base_df.columns)

    def replace(self, df: DataFrame, version: int | None = None) -> VersionedTable:
        """Replace the table's contents with ``df``."""
        return self._write(df, version, is_full=True)

    def upsert(self, df: DataFrame, version: int | None = None) -> VersionedTable:
        """Upsert ``df``, replacing all stored rows with a matching key. Keys must not be null."""
        if not self._key:
            raise ValueError("Only a table with a key can be upserted into.")
        return self._write(df, version, is_full=False)

    def full_version_folder(self) -> str | None:
        """Return the folder of the latest full version, for tools that need a plain Parquet location."""
        return next(
            (version.path for version in _get_active_versions(self._committed())), None
        )

    def superseded(self) -> list[str]:
        """Return the folders of versions that new readers no longer need, for a retention policy to expire."""
        committed = self._committed()
        return [
            version.path
            for version in committed[
                : len(committed) - len(_get_active_versions(committed))
            ]
        ]

    def _committed(self) -> list[_Version]:
        markers = files.glob(
            self._spark, f"{self._folder}/{_VERSION_COLUMN}=*/_SUCCESS"
        )
        return [_Version(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def _write(
        self, df: DataFrame, version_number: int | None, is_full: bool
    ) -> VersionedTable:
        self._schema = df.schema
        active_versions = _get_active_versions(self._committed())
        latest_number = active_versions[-1].number if active_versions else -1
        version_number = latest_number + 1 if version_number is None else version_number
        if version_number <= latest_number:
            return self
        if active_versions and not is_full:
            active_versions.append(self._commit(df, version_number, "change"))
            if not self._needs_merging(active_versions):
                return self
            df = self.read()
        active_versions.append(self._commit(df, version_number, "full"))
        self._own_folders.remove_except({version.name for version in active_versions})
        return self

    def _commit(self, df: DataFrame, version_number: int, kind: str) -> _Version:
        """Write a version. Folder names sort by number, with a full version after the delta that it compacts."""
        version = _Version(
            self._own_folders.create(
                f"{_VERSION_COLUMN}={version_number:010d}-{kind}-{uuid.uuid4().hex}"
            )
        )
        files.write_parquet(df, version.path, codec=files.TABLE_CODEC)
        return version

    def _needs_merging(self, active_versions: list[_Version]) -> bool:
        base, *deltas = active_versions
        if len(deltas) % CHANGES_PER_CHECK:
            return False
        delta_bytes = sum(files.size(self._spark, delta.path) for delta in deltas)
        return len(deltas) >= MAX_CHANGES or delta_bytes >= files.size(
            self._spark, base.path
        )

    def _scan(self, versions: list[_Version]) -> DataFrame:
        """Read ``versions`` in a single scan, with each row's version name as a partition column."""
        if self._schema is None:
            self._schema = self._spark.read.parquet(versions[0].path).schema
        reader = self._spark.read.schema(
            StructType([*self._schema, StructField(_VERSION_COLUMN, StringType())])
        )
        return reader.option("basePath", self._folder).parquet(
            *(version.path for version in versions)
        )


def _get_active_versions(committed: list[_Version]) -> list[_Version]:
    """Return the latest full version and the deltas after it."""
    base_index = max(
        (index for index, version in enumerate(committed) if version.is_full), default=0
    )
    return committed[base_index:]
