"""Time series transformations on pair history, shared by the analysis, audits and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from poolscope.functions.times import MINUTE, floor_time, time_bucket_index, utc_day
from poolscope.operators.ranking import last_per_key
from poolscope.operators.series import Ordering, PrefixAggregate, Series, last_non_null

TRADE_COUNTER = "cumulative_trade_volume"
FEE_COUNTER = "cumulative_fee_volume"
MEASURES = ("price", "liquidity", TRADE_COUNTER, FEE_COUNTER)
# Sort key for a pair's rows. Ties occur only between duplicates.
SERIES_ORDER = ("created_at", "snapshot_id")


def build_pair_series(history: DataFrame, measures: Sequence[str] = MEASURES) -> Series:
    """Build an ordered series of the given measures for each pair, retaining duplicates."""
    rows = history.select("pair_id", *SERIES_ORDER, *measures)
    return Series.of(rows, ["pair_id"], SERIES_ORDER, has_copies=True)


def with_deltas(series: Series, **prefix_aggregates: PrefixAggregate) -> Series:
    """Deduplicate each pair's polls and add ``ordinal``, ``trade_delta``, ``fee_delta`` and any ``prefix_aggregates``.

    A delta is the counter minus the pair's previous non-null value, or 0 if either is null. Deltas are
    therefore additive over any time range, and fees accrued during a gap count toward the next non-null row.
    """
    polls = series.distinct(
        previous_trade=last_non_null(TRADE_COUNTER),
        previous_fee=last_non_null(FEE_COUNTER),
        **prefix_aggregates,
    )
    return polls.with_columns(
        trade_delta=f"coalesce({TRADE_COUNTER} - previous_trade, 0D)",
        fee_delta=f"coalesce({FEE_COUNTER} - previous_fee, 0D)",
    )


def compute_poll_deltas(history: DataFrame, gauges: Sequence[str] = ()) -> Series:
    """Apply ``with_deltas`` to the full history, keeping the given ``gauges`` alongside the counters."""
    return with_deltas(
        build_pair_series(history, [*gauges, TRADE_COUNTER, FEE_COUNTER])
    )


def with_volumes(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``trade_volume`` and ``fee_volume``: each counter's change since the previous row, or null if there is none."""
    return rows.selectExpr(
        "*",
        f"{TRADE_COUNTER} - lag({TRADE_COUNTER}) {ordering.over()} AS trade_volume",
        f"{FEE_COUNTER} - lag({FEE_COUNTER}) {ordering.over()} AS fee_volume",
    )


def compute_counter_deltas(history: DataFrame) -> DataFrame:
    """Return each row's forward-filled fee counter and the change in both counters since the previous row."""
    series = build_pair_series(history, [TRADE_COUNTER, FEE_COUNTER]).forward_fill(
        FEE_COUNTER
    )
    return series.rolling(1, with_volumes).select(
        "pair_id",
        "snapshot_id",
        floor_time("created_at", MINUTE).alias("time"),
        col(FEE_COUNTER).alias("filled_fee_counter"),
        "trade_volume",
        "fee_volume",
    )


def last_known(measure: str) -> Column:
    """Return an aggregate expression for the last non-null value of a measure in series order."""
    return expr(
        f"max_by({measure}, nvl2({measure}, struct({', '.join(SERIES_ORDER)}), NULL))"
    )


def aggregate_daily_boundaries(
    history: DataFrame,
    *aggregates: Column,
    gauges: Sequence[str] = ("price", "liquidity"),
    mergeable: bool = True,
) -> DataFrame:
    """Compute ``first_poll``, ``first_fee``, ``last_poll``, ``last_fee`` and any ``aggregates`` per pair and day.

    Each boundary struct has a ``counter``; ``last_poll`` also has the ``gauges``. If ``mergeable``, each struct
    starts with the sort key so that ``build_boundary_aggregates`` can merge partial days. Tasks buffer every
    field per group, even those unused downstream.

    The sort key is encoded as a single number when selecting boundaries. Comparing structs would force each
    task to sort all its rows instead of keeping one per group.
    """

    def build_boundary(
        agg_func: str, counter: str, *extra_columns: str, condition: str = "true"
    ) -> Column:
        def get_boundary_value(name: str) -> Column:
            return expr(
                f"{agg_func}_by({name}, if({condition}, _place, NULL)) AS {name}"
            )

        sort_fields = [
            expr(f"{agg_func}(if({condition}, created_at, NULL)) AS created_at"),
            get_boundary_value("snapshot_id"),
        ]
        return struct(
            *(sort_fields if mergeable else []),
            get_boundary_value(counter).alias("counter"),
            *map(get_boundary_value, extra_columns),
        )

    has_fee = f"{FEE_COUNTER} IS NOT NULL"
    sort_key = expr(
        f"coalesce(unix_micros(created_at), 0) * {2**64}BD + coalesce(snapshot_id, {-(2**63)}L)"
    )
    return (
        history.withColumn("_place", sort_key)
        .groupBy("pair_id", utc_day("created_at").alias("day"))
        .agg(
            *aggregates,
            build_boundary("min", TRADE_COUNTER).alias("first_poll"),
            build_boundary("min", FEE_COUNTER, condition=has_fee).alias("first_fee"),
            build_boundary("max", TRADE_COUNTER, *gauges).alias("last_poll"),
            build_boundary("max", FEE_COUNTER, condition=has_fee).alias("last_fee"),
        )
    )


def build_boundary_aggregates() -> list[Column]:
    """Return aggregates for a group's earliest and latest daily boundaries, ignoring fee boundaries with null counters."""
    return [
        expr("min(first_poll) AS first_poll"),
        expr("min(nvl2(first_fee.counter, first_fee, NULL)) AS first_fee"),
        expr("max(last_poll) AS last_poll"),
        expr("max(nvl2(last_fee.counter, last_fee, NULL)) AS last_fee"),
    ]


def with_daily_volumes(daily_boundaries: DataFrame) -> DataFrame:
    """Add ``trade_volume`` and ``fee_volume`` to ``aggregate_daily_boundaries`` output (one row per pair and day).

    A day's deltas sum to its last non-null counter minus the last one before that day, falling back to the
    day's first. Daily volumes therefore require neither poll-level rows nor deduplication.
    """
    prior_days_window = "OVER (PARTITION BY pair_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def build_delta_sql(suffix: str) -> str:
        baseline = f"coalesce(last(last_{suffix}.counter) IGNORE NULLS {prior_days_window}, first_{suffix}.counter)"
        return f"coalesce(last_{suffix}.counter - {baseline}, 0D)"

    return daily_boundaries.selectExpr(
        "*",
        f"{build_delta_sql('poll')} AS trade_volume",
        f"{build_delta_sql('fee')} AS fee_volume",
    )


def get_last_rows_per_interval(
    history: DataFrame, seconds: int, bucket_column: str, measures: Sequence[str]
) -> DataFrame:
    """Return the measures of each pair's last row per ``seconds`` bucket, with the bucket index in ``bucket_column``."""
    rows = history.select(
        "pair_id",
        time_bucket_index("created_at", seconds).alias(bucket_column),
        *SERIES_ORDER,
        *measures,
    )
    return last_per_key(rows, ["pair_id", bucket_column], SERIES_ORDER).drop(
        *SERIES_ORDER
    )


def get_latest_rows(history: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the measures of each pair's latest row, regardless of age."""
    rows = history.select("pair_id", *SERIES_ORDER, *measures)
    return last_per_key(rows, ["pair_id"], SERIES_ORDER).drop(*SERIES_ORDER)


def in_single_precision(history: DataFrame) -> DataFrame:
    """Round measures to single precision, for comparison with a store that uses 32-bit floats."""
    return history.withColumns(
        {name: col(name).cast("float").cast("double") for name in MEASURES}
    )
