"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from poolscope.files import TempFolderManager, write_parquet

# Settings that must be applied at session startup.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams checkpoint in every micro-batch; let Spark clean up files that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tuning defaults that ``build_session`` applies unless already set. They do not affect results.
PREFERRED_SETTINGS = {
    # Time series and JSON compress so well that even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split a skewed join key even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # For the wide analysis rows, whole-stage codegen emits a method so large that the JIT compiles it late
    # or never. Without it, those rows are computed and read back several times faster.
    "spark.sql.codegen.maxFields": "40",
    # A raw page can be 200 KB, so the default batch of 4,096 rows could use nearly a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Raw pages compress so well that even a 1 MB file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # The default, INT96, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_temporary_folders: ContextVar[TempFolderManager | None] = ContextVar(
    "temporary_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("poolscope").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config unless it is already set. Use only for settings that do not affect results."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the folder shared by all executors."""
    name = f"{label}-{uuid.uuid4().hex}"
    folder_manager = _temporary_folders.get()
    return (
        folder_manager.create(name)
        if folder_manager
        else f"{_get_shared_folder(spark)}/{name}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so long-running jobs do not accumulate them."""
    folder_manager = TempFolderManager(spark, _get_shared_folder(spark))
    token = _temporary_folders.set(folder_manager)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        folder_manager.remove_except(set())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count, for jobs that branch on the count."""
    rows = checkpoint(rows)
    return rows, rows.count()


def stage(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this allows column pruning and gives joins real sizes."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, label)
    write_parquet(rows, folder, codec=codec)
    return spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="poolscope-"))
    return (
        f"{configured_dir.rstrip('/')}/{sc.applicationId}"
        if configured_dir
        else sc.getCheckpointDir()
    )
