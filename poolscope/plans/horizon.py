"""Read a recent window of history, scanning only as much older data as the results require."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    isnull,
    min_by,
    struct,
    when,
)

from poolscope.functions.times import DAY, HOUR, MINUTE, timestamp_literal, epoch_date
from poolscope.operators.joins import broadcast_if_small
from poolscope.operators.series import Series
from poolscope.operators.slicing import SlicingPlan
from poolscope.plans.history import MEASURES, SERIES_ORDER, last_known
from poolscope.session import checkpoint, checkpoint_and_count, run_concurrently
from poolscope.sources.day_folders import DayPartitionedTable
from poolscope.sources.stored_history import StoredHistory

# Either the full history, or a day-partitioned table where only the required partitions are listed and read.
History = DataFrame | DayPartitionedTable

# Lookbacks up to this length are read in full, since pruning would cost more than the scan.
_SHORT_LOOKBACK_SECONDS = 2 * DAY


def is_at_or_after(epoch_seconds: int) -> Column:
    """Return a predicate for rows at or after the given time that can be pushed down to Parquet."""
    return col("created_at") >= timestamp_literal(epoch_seconds)


def get_latest_minute(history: History) -> int:
    """Return the latest timestamp truncated to the minute, in epoch seconds, or 0 for an empty table."""
    return Horizon.of(history).end


def read_full_history(history: History) -> DataFrame:
    return history.read() if isinstance(history, DayPartitionedTable) else history


@dataclass(frozen=True)
class Horizon:
    """A window of ``history`` from minute ``start`` to minute ``end`` inclusive, both in epoch seconds.

    The window ends at the latest row across all pairs rather than at wall-clock time, so replays are deterministic.
    """

    history: History
    start: int
    end: int
    first_day: datetime.date

    @classmethod
    def of(cls, history: History, seconds: int = DAY) -> Horizon:
        """Build a horizon over the last ``seconds``. For partitioned history, only the latest non-empty day is read."""
        first_day, latest_timestamp = _get_time_bounds(history)
        end = latest_timestamp // MINUTE * MINUTE
        return cls(history, end - seconds, end, first_day)

    def of_pairs(self, pairs: DataFrame) -> Horizon:
        """Return the same window, filtered to rows whose ``pair_id`` occurs in ``pairs``."""
        return replace(
            self,
            history=self.history.transform(
                lambda rows: rows.join(pairs, "pair_id", "left_semi")
            ),
        )

    def rows(self) -> DataFrame:
        """Return the rows within the horizon."""
        return self._between(self.start, None)

    def series(self, seed_measures: Sequence[str]) -> Series:
        """Return each pair's rows within the horizon, preceded by a seed row of its last non-null ``seed_measures``.

        The seed row summarises all older history, which is aggregated map-side so its rows are never shuffled.
        """
        return self._series(
            seed_measures, needs_past=bool_or(is_at_or_after(self.start))
        )

    def filled(self, measure: str) -> Series:
        """Return each pair's rows within the horizon, forward-filling ``measure`` with an unbounded lookback."""
        sort_key = when(is_at_or_after(self.start), struct(*SERIES_ORDER))
        series = self._series([measure], needs_past=min_by(isnull(measure), sort_key))
        return series.forward_fill(measure).where(is_at_or_after(self.start))

    def _series(self, seed_measures: Sequence[str], needs_past: Column) -> Series:
        recent_rows = self.rows()
        seed_rows, slicing_plan = run_concurrently(
            recent_rows.sparkSession,
            partial(self._opening_rows, seed_measures, needs_past),
            partial(SlicingPlan.of, recent_rows, ["pair_id"], SERIES_ORDER),
        )
        return Series.sliced(
            recent_rows.unionByName(seed_rows, allowMissingColumns=True),
            slicing_plan,
            has_copies=True,
        )

    def _opening_rows(
        self, seed_measures: Sequence[str], needs_past: Column
    ) -> DataFrame:
        last_values = [last_known(name).alias(name) for name in seed_measures]
        grouped_by_pair = self._past(seed_measures, needs_past).groupBy("pair_id")
        return checkpoint(
            grouped_by_pair.agg(F.max("created_at").alias("created_at"), *last_values)
        )

    def _past(self, seed_measures: Sequence[str], needs_past: Column) -> DataFrame:
        """Return rows before the horizon that include the last non-null ``seed_measures`` of pairs matching ``needs_past``.

        The preceding hour covers most pairs. For any others, the lookback grows exponentially until all values
        are found or no remaining day can contain them.
        """
        if self.first_day >= epoch_date(self.start - _SHORT_LOOKBACK_SECONDS):
            return self._between(None, self.start)
        non_null_counts = [
            count(when(~is_at_or_after(self.start), col(name)))
            for name in seed_measures
        ]
        is_incomplete = array_contains(array(*non_null_counts), 0)
        lookback_start = self.start - HOUR
        pending_pairs, pending_count = checkpoint_and_count(
            _find_matching_pairs(
                self._between(lookback_start, None), needs_past & is_incomplete
            )
        )
        lookback_rows = self._between(lookback_start, self.start)
        step_seconds = DAY
        while pending_count and self._may_hold(pending_pairs, before=lookback_start):
            older_rows = self._between(lookback_start - step_seconds, lookback_start)
            older_rows = checkpoint(
                older_rows.join(
                    broadcast_if_small(pending_pairs, pending_count),
                    "pair_id",
                    "left_semi",
                )
            )
            resolved_pairs = _find_matching_pairs(older_rows, ~is_incomplete)
            pending_pairs, pending_count = checkpoint_and_count(
                pending_pairs.join(resolved_pairs, "pair_id", "left_anti")
            )
            lookback_rows = lookback_rows.unionByName(older_rows)
            lookback_start = lookback_start - step_seconds
            step_seconds = 4 * step_seconds
        return lookback_rows

    def _may_hold(self, pairs: DataFrame, before: int) -> bool:
        """Check whether ``pairs`` may have rows earlier than ``before``.

        Ids increase monotonically, so the store's index can prune days before a new pair first appeared.
        """
        days = [self.first_day]
        if isinstance(self.history, StoredHistory):
            days = self.history.days_from_pair(pairs.agg(F.min("pair_id")).first()[0])
        return bool(days) and days[0] <= epoch_date(before)

    def _between(self, start: int | None, stop: int | None) -> DataFrame:
        rows = self.history
        if isinstance(rows, DayPartitionedTable):
            first_day = datetime.date.min if start is None else epoch_date(start)
            last_day = datetime.date.max if stop is None else epoch_date(stop)
            rows = rows.read(day for day in rows.days() if first_day <= day <= last_day)
        has_day_column = "day" in rows.columns
        if start is not None:
            rows = rows.where(
                is_at_or_after(start) & (col("day") >= epoch_date(start))
                if has_day_column
                else is_at_or_after(start)
            )
        if stop is not None:
            rows = rows.where(
                ~is_at_or_after(stop) & (col("day") <= epoch_date(stop))
                if has_day_column
                else ~is_at_or_after(stop)
            )
        return rows.selectExpr("pair_id", *SERIES_ORDER, *MEASURES)


def _find_matching_pairs(rows: DataFrame, having_condition: Column) -> DataFrame:
    return (
        rows.groupBy("pair_id")
        .agg(having_condition.alias("holds"))
        .where("holds")
        .select("pair_id")
    )


def _get_time_bounds(history: History) -> tuple[datetime.date, int]:
    """Return the earliest day and the latest epoch second. Both default to the Unix epoch for empty history."""
    if not isinstance(history, DayPartitionedTable):
        earliest_timestamp, latest_timestamp = history.selectExpr(
            *(f"unix_seconds({agg_func}(created_at))" for agg_func in ("min", "max"))
        ).first()
        return epoch_date(earliest_timestamp or 0), latest_timestamp or 0
    days = history.days()
    for day in reversed(days):
        [latest_timestamp] = (
            history.read([day]).selectExpr("unix_seconds(max(created_at))").first()
        )
        if latest_timestamp is not None:
            return days[0], latest_timestamp
    return epoch_date(0), 0
