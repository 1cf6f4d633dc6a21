"""Quarantine storage for invalid rows, so that they neither fail a job nor get silently dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

UNREADABLE_PAGES = "unreadable_pages"
UNREADABLE_LINES = "unreadable_lines"
INCOMPLETE_RECORDS = "incomplete_records"
INCOMPLETE_PAIRS = "incomplete_pairs"
INCOMPLETE_HISTORY = "incomplete_history"
CONSTRAINT_VIOLATION_RECORDS = "rule_breaking_records"
REJECTED_POLLS = "refused_polls"


@dataclass(frozen=True)
class Quarantine:
    """Stores rejected rows under ``folder``, in one Parquet table per category."""

    spark: SparkSession
    folder: str

    def add(self, category: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.folder}/{category}")

    def read(self, category: str) -> DataFrame:
        """Read quarantined rows, deduplicated because reruns may append the same row again."""
        return self.spark.read.parquet(f"{self.folder}/{category}").distinct()
