"""Run log of read and insert counts per poll."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, count, lit

from poolscope import files
from poolscope.operators.constraints import split_by_rules
from poolscope.operators.ranking import first_per_key
from poolscope.operators.series import Series, total
from poolscope.plans.ingest import compute_poll_counts, build_snapshot_from_pages
from poolscope.plans.load import (
    INSERT_COUNT_COLUMNS,
    RECORD_RULES,
    Insertion,
    LoadReport,
    count_inserts_per_poll,
)
from poolscope.schemas import RUN_LOG
from poolscope.session import checkpoint
from poolscope.sources.store import Store
from poolscope.sources.tables import get_table_path


@dataclass(frozen=True)
class RunLog:
    """The log in a store's folder."""

    store: Store

    def add(
        self,
        outcomes: DataFrame,
        parsed: DataFrame,
        insertions: list[Insertion],
        reports: list[LoadReport],
    ) -> None:
        """Append one entry per poll in ``outcomes`` after loading ``parsed``, counted as if polls were loaded one at a time."""
        valid_records, rejected_records = split_by_rules(
            checkpoint(build_snapshot_from_pages(parsed)), RECORD_RULES
        )
        rejected_counts = rejected_records.groupBy("snapshot_id").agg(
            count("*").alias("set_aside")
        )
        poll_stats = outcomes.groupBy("snapshot_id").agg(
            bool_and("poll_failed").alias("poll_failed"),
            lit(time.time_ns()).alias("run"),
        )
        for counts in (
            compute_poll_counts(parsed),
            rejected_counts,
            count_inserts_per_poll(valid_records, insertions),
        ):
            poll_stats = poll_stats.join(counts, "snapshot_id", "left")
        poll_series = Series.of(
            checkpoint(poll_stats.fillna(0)), ["run"], ["snapshot_id"], has_copies=False
        )
        total_exprs = {
            name.replace(
                "new_", "total_"
            ): f"{report.total_rows - report.new_rows}L + earlier_{name} + {name}"
            for name, report in zip(INSERT_COUNT_COLUMNS, reports, strict=True)
        }
        entries = (
            poll_series.scan(
                **{f"earlier_{name}": total(name) for name in INSERT_COUNT_COLUMNS}
            )
            .with_columns(**total_exprs)
            .rows()
        )
        files.write_parquet(
            entries.select("run", *RUN_LOG.columns), self._entries(), append=True
        )

    def read(self) -> DataFrame:
        """Return the earliest entry per poll. Later ones come from reruns of an interrupted refresh and inserted nothing."""
        entries = self.store.spark.read.schema(f"run bigint, {RUN_LOG.ddl}").parquet(
            self._entries()
        )
        return first_per_key(entries, ["snapshot_id"], ["run"]).drop("run")

    def _entries(self) -> str:
        return files.make_folder(
            self.store.spark, get_table_path(self.store.folder, RUN_LOG)
        )
