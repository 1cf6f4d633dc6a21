"""Ordered per-key computations that stay parallel under heavy key skew.

A window partitioned by key sends all of a key's rows to one task. ``Series`` does that only for non-hot
keys. A hot key is range-partitioned into slices by its sort order, and the slices are processed in parallel.
Each slice receives the preceding state as one summary row per earlier slice (``scan``) or as a fixed
number of overlapping rows (``rolling``). Results do not depend on the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from poolscope.operators.slicing import SlicingPlan, min_hot_rows
from poolscope.session import get_shuffle_partitions


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate over a key's preceding rows that can be merged from per-slice partial aggregates.

    ``value`` is a SQL expression; the other string fields are SQL templates.
    """

    value: str
    over_frame: str
    over_slice: str
    merge: str
    ignores_copies: bool


def last_non_null(value: str) -> PrefixAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return PrefixAggregate(
        value,
        over_frame="last({value}, true) {over}",
        over_slice="max_by({value}, nvl2({value}, {order}, NULL))",
        merge="coalesce({own}, {carried})",
        ignores_copies=True,
    )


def running_max(value: str) -> PrefixAggregate:
    """Build an aggregate for the maximum of the preceding rows."""
    return PrefixAggregate(
        value,
        over_frame="max({value}) {over}",
        over_slice="max({value})",
        merge="greatest({own}, {carried})",
        ignores_copies=True,
    )


def total(value: str) -> PrefixAggregate:
    """Build an aggregate for the sum of the preceding rows, which is 0 on a key's first row."""
    return PrefixAggregate(
        value,
        over_frame="coalesce(sum({value}) {over}, 0)",
        over_slice="sum({value})",
        merge="{own} + coalesce({carried}, 0)",
        ignores_copies=False,
    )


@dataclass(frozen=True)
class Ordering:
    """The partitioning and sort order of a rolling computation's input.

    The SQL predicate ``is_own`` is false for overlap rows that a partition includes only for lookback.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    is_own: str = "true"

    def over(self, frame: str = "") -> str:
        """Build the SQL ``OVER`` clause for this partitioning and sort order."""
        return f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY {', '.join(self.order)} {frame})"


@dataclass(frozen=True)
class Series:
    """Rows in ascending ``order`` within each ``key``, split into non-hot and hot keys by ``SlicingPlan.split``.

    Keys must be non-null, and rows that tie on key and order must be exact duplicates.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None
    has_copies: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        has_copies: bool,
    ) -> Series:
        """Eagerly detect and slice hot keys. If ``df`` is expensive to compute, checkpoint it first."""
        return cls.sliced(df, SlicingPlan.of(df, key, order), has_copies=has_copies)

    @classmethod
    def sliced(cls, df: DataFrame, plan: SlicingPlan, *, has_copies: bool) -> Series:
        """Apply a slicing plan built from ``df``, or from a cheaper DataFrame with a similar distribution."""
        return cls(plan.key, plan.order, *plan.split(df), has_copies)

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        if self.hot is None:
            return self.ordinary
        if self.has_copies:
            return self.rolling(0, lambda df, _: df).drop("position")
        return self.ordinary.unionByName(self.hot.drop("_slice", "_copies"))

    def summarise(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Compute the equivalent of ``transform(self.rows())`` for strictly per-key aggregates and windows.

        Non-hot rows are already partitioned by key. Unioning them with the hot rows first would add a shuffle.
        """
        if self.has_copies:
            raise ValueError(
                "Copies of hot rows may be folded into one; call distinct() before summarise()."
            )
        summary = transform(self.ordinary)
        return (
            summary
            if self.hot is None
            else summary.unionByName(transform(self.hot.drop("_slice", "_copies")))
        )

    def where(self, condition: Column | str) -> Series:
        return self._row_by_row(lambda df: df.where(condition))

    def with_columns(self, **expressions: str) -> Series:
        """Add or replace columns using row-level SQL expressions."""
        columns = {name: expr(expression) for name, expression in expressions.items()}
        return self._row_by_row(lambda df: df.withColumns(columns))

    def scan(self, **aggs: PrefixAggregate) -> Series:
        """Add one column per aggregate, computed over all of the key's rows before the current row."""
        if self.has_copies:
            raise ValueError(
                "Copies have no order among themselves; call distinct() before scan()."
            )
        return self._scan(aggs)

    def distinct(self, **aggs: PrefixAggregate) -> Series:
        """Deduplicate rows and add an increasing, non-consecutive ``ordinal`` within each key.

        Requires no extra shuffle. Duplicate-insensitive aggregates can be computed in the same pass.
        """
        if not all(agg.ignores_copies for agg in aggs.values()):
            raise ValueError("A scan that would count copies has to follow distinct().")
        ranked = self._scan(aggs, _rank="rank()", ordinal="row_number()")
        deduplicated = ranked._row_by_row(
            lambda df: df.where("_rank = ordinal").drop("_rank")
        )
        global_ordinal = expr("shiftleft(bigint(_slice), 32) + ordinal")
        hot_df = (
            None
            if deduplicated.hot is None
            else deduplicated.hot.withColumn("ordinal", global_ordinal)
        )
        return replace(deduplicated, hot=hot_df, has_copies=False)

    def forward_fill(self, column: str) -> Series:
        """Replace nulls with the key's last preceding non-null value. Leading nulls are preserved."""
        scanned = self._scan({"_earlier": last_non_null(column)})
        filled = scanned.with_columns(**{column: f"coalesce({column}, _earlier)"})
        return filled._row_by_row(lambda df: df.drop("_earlier"))

    def rolling(
        self, lookback: int, transform: Callable[[DataFrame, Ordering], DataFrame]
    ) -> DataFrame:
        """Apply a transform whose result for each row depends on at most ``lookback`` preceding rows.

        ``transform`` receives the partitioned rows, with their 0-based ``position`` in the series, and their
        ordering. It must preserve the input columns when adding its own. Duplicates count as separate rows.
        """

        def apply_and_drop_overlap(df: DataFrame, ordering: Ordering) -> DataFrame:
            return transform(df, ordering).where(ordering.is_own).drop("_block")

        return self.overlapping(lookback, apply_and_drop_overlap)

    def overlapping(
        self, lookback: int, transform: Callable[[DataFrame, Ordering], DataFrame]
    ) -> DataFrame:
        """Like ``rolling``, but ``transform`` must select the output columns and filter on ``Ordering.is_own``."""
        by_key = Ordering(self.key, self.order)
        result = transform(
            self.ordinary.selectExpr(
                "*", f"row_number() {by_key.over()} - 1L AS position"
            ),
            by_key,
        )
        if self.hot is None:
            return result
        block_size = max(lookback, min_hot_rows(self.hot.sparkSession) // 4, 1)
        by_block = Ordering(
            (*self.key, "_block"),
            ("position",),
            is_own=f"position >= _block * {block_size}",
        )
        return result.unionByName(
            transform(self._blocks(block_size, lookback), by_block)
        )

    def _row_by_row(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        hot_df = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)

    def _scan(self, aggs: dict[str, PrefixAggregate], **ranks: str) -> Series:
        non_hot_df = _with_windows(
            self.ordinary, Ordering(self.key, self.order), aggs, ranks
        )
        return replace(
            self,
            ordinary=non_hot_df,
            hot=None if self.hot is None else self._scan_slices(aggs, **ranks),
        )

    def _scan_slices(self, aggs: dict[str, PrefixAggregate], **ranks: str) -> DataFrame:
        """Compute prefix aggregates within each slice, then merge in the partial aggregates of earlier slices."""
        slice_key = (*self.key, "_slice")
        scanned_df = _with_windows(
            _repartition_by(self.hot, slice_key),
            Ordering(slice_key, self.order),
            aggs,
            ranks,
        )
        if not aggs:
            return scanned_df
        order = f"struct({', '.join(self.order)})"
        partials_df = self.hot.groupBy(*slice_key).agg(
            *(
                expr(agg.over_slice.format(value=agg.value, order=order)).alias(name)
                for name, agg in aggs.items()
            )
        )
        carry_aggs = {
            f"_carried_{name}": replace(agg, value=name) for name, agg in aggs.items()
        }
        carry_df = _with_windows(
            partials_df, Ordering(self.key, ("_slice",)), carry_aggs, {}
        ).drop(*aggs)
        merged = {
            name: expr(agg.merge.format(own=name, carried=f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        # Safe to broadcast: one row per slice and hot key, bounded by slicing.MAX_SLICES plus one per task.
        return (
            scanned_df.join(broadcast(carry_df), list(slice_key), "left")
            .withColumns(merged)
            .drop(*carry_aggs)
        )

    def _blocks(self, block_size: int, lookback: int) -> DataFrame:
        """Partition the hot rows into blocks of ``block_size``, each prefixed with ``lookback`` overlap rows.

        Collapsed duplicates are exploded only after the shuffle, so each block expands just its own share.
        """
        offsets_df = self._scan_slices({"_start": total("_copies")})
        block_ids = f"sequence(_start div {block_size}, (_start + _copies - 1 + {lookback}) div {block_size})"
        first_position = f"greatest(_start, _block * {block_size} - {lookback})"
        last_position = f"least(_start + _copies, (_block + 1) * {block_size}) - 1"
        return (
            _repartition_by(
                offsets_df.selectExpr("*", f"explode({block_ids}) AS _block"),
                (*self.key, "_block"),
            )
            .selectExpr(
                "*", f"explode(sequence({first_position}, {last_position})) AS position"
            )
            .drop("_slice", "_start", "_copies")
        )


def _repartition_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition with an explicit count. A key's rows can compress so well that AQE would otherwise coalesce them."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def _with_windows(
    df: DataFrame,
    ordering: Ordering,
    aggs: dict[str, PrefixAggregate],
    ranks: dict[str, str],
) -> DataFrame:
    """Add the prefix aggregate and ranking columns in a single pass."""
    preceding_window = ordering.over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    return df.selectExpr(
        "*",
        *(
            f"{agg.over_frame.format(value=agg.value, over=preceding_window)} AS {name}"
            for name, agg in aggs.items()
        ),
        *(
            f"{function} {ordering.over()} AS {name}"
            for name, function in ranks.items()
        ),
    )
