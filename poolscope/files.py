"""File utilities for jobs, usable on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Metric columns have high cardinality, so dictionary encoding doubles write time and produces larger files.
DICTIONARY_OPTION = "parquet.enable.dictionary"
# Codec for long-lived or frequently rewritten tables. History is about half the size it would be with Snappy.
TABLE_CODEC = "zstd"
# Readers rely on the _SUCCESS marker, so write it even on clusters that disable it.
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    codec: str | None = None,
) -> None:
    """Write Parquet to a new folder, or append to an existing one. Never overwrites existing data."""
    options = {
        f"{DICTIONARY_OPTION}#{name}": True
        for name, sql_type in rows.dtypes
        if sql_type == "string"
    }
    options |= {DICTIONARY_OPTION: False, _SUCCESS_MARKER_OPTION: True}
    writer = rows.write.options(**options).partitionBy(*partition_by)
    writer.parquet(folder, mode="append" if append else "error", compression=codec)


def uri_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, URI-encoded to match the file paths that Spark readers report."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toUri().getRawPath()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = _resolve_path(spark, location)
    file_system.createNewFile(path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a completed staging folder to its target path, so that readers never see partial output."""
    file_system, staged_path = _resolve_path(spark, staged)
    _, target_path = _resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(staged_path, target_path):
        raise OSError(f"Could not move {staged} to {target}.")


class TempFolderManager:
    """Allocates uniquely named temporary folders and only deletes those it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def create(self, name: str) -> str:
        """Reserve ``name`` under the parent folder and return its path."""
        file_system, path = _resolve_path(self._spark, f"{self._parent}/{name}")
        if file_system.exists(path):
            raise FileExistsError(path.toString())
        self._names.add(name)
        return f"{self._parent}/{name}"

    def remove_except(self, names_to_keep: set[str]) -> None:
        """Delete the folders allocated by this instance, except those in ``names_to_keep``."""
        for name in self._names - names_to_keep:
            file_system, path = _resolve_path(self._spark, f"{self._parent}/{name}")
            file_system.delete(path, True)
        self._names &= names_to_keep


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
