"""Readers for data folders, which hold one Parquet file or folder per table. Stores use the same layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolscope import files
from poolscope.schemas import (
    ARCHIVE_LINES,
    LISTING_PAGES,
    LISTING_RECORDS,
    PAIR_HISTORY,
    Table,
)
from poolscope.sources.archive import Archive
from poolscope.sources.records import extract_listing_records
from poolscope.sources.stored_history import StoredHistory


def get_table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def open_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Open the archive that jobs maintain under ``data_dir``."""
    return Archive(spark, f"{data_dir}/archive")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, dropping any columns used only for partitioning.

    A live store has no listing records or archive lines tables, so these are derived from its landed pages and archive.
    """
    location = get_table_path(data_dir, table)
    if table is LISTING_RECORDS and not files.exists(spark, location):
        return extract_listing_records(read_table(spark, data_dir, LISTING_PAGES))
    if table is ARCHIVE_LINES and not files.exists(spark, location):
        return open_archive(spark, data_dir).lines()
    return spark.read.schema(table.ddl).parquet(location).selectExpr(*table.columns)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, table) for table in tables]


def open_history(spark: SparkSession, data_dir: str) -> DataFrame | StoredHistory:
    """Open history for jobs that need only recent data: a ``StoredHistory`` if partitioned by day, else a DataFrame."""
    partitioned_history = StoredHistory.at(
        spark, get_table_path(data_dir, PAIR_HISTORY)
    )
    return (
        partitioned_history
        if partitioned_history.days()
        else read_table(spark, data_dir, PAIR_HISTORY)
    )
