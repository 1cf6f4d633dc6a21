"""The main analysis: trading activity, liquidity, fees and projected daily fee yield per pair.

Windows are row-based, not time-based. At one poll per minute the two are equivalent; a missed poll lengthens a
window's time span and an extra poll shortens it, but yields are always scaled as if each row were one minute.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from poolscope.functions.times import DAY, MINUTE, floor_time, utc_day
from poolscope.functions.yields import daily_yields, window_label
from poolscope.operators.rolling import Formula, with_row_windows
from poolscope.operators.series import Ordering, Series
from poolscope.plans.history import (
    FEE_COUNTER,
    TRADE_COUNTER,
    build_pair_series,
    with_volumes,
)
from poolscope.plans.horizon import History, Horizon, read_full_history
from poolscope.session import preferring
from poolscope.sources.day_folders import DayPartitionedTable

# Window lengths in rows, from five minutes to a day.
WINDOWS = (5, 15, 30, 60, 360, 720, 1440)
_ROW_COLUMNS = ("pair_id", "time", "price", "liquidity", "trade_volume", "fee_volume")
# Maximum open file writers per backfill task, one per day. Spark sorts the wide rows by day only above this limit.
_OPEN_DAYS = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class MetricColumns(NamedTuple):
    """Column names of one window's five metrics in the analysis table."""

    activity: str
    liquidity: str
    fees: str
    fee_yield: str
    adjusted_yield: str


# Published column names, with a placeholder for the window label. Despite its "_avg" suffix, "fees" is a sum.
_METRIC_NAMES = MetricColumns(
    activity="pct_minutes_with_volume_{}",
    liquidity="liquidity_{}_avg",
    fees="fees_{}_avg",
    fee_yield="24h_fee_to_tvl_{}_avg",
    adjusted_yield="geek_24h_fee_to_tvl_{}_avg",
)


def metric_columns(window_size: int) -> MetricColumns:
    """Return the metric column names for a window of ``window_size`` rows."""
    return MetricColumns(
        *(template.format(window_label(window_size)) for template in _METRIC_NAMES)
    )


def analyse(
    history: History, windows: Sequence[int] = WINDOWS, horizon: int | None = DAY
) -> DataFrame:
    """Return price, liquidity, volumes and five metrics per window for each row in the last ``horizon`` seconds.

    The horizon ends at the latest minute across all pairs; ``None`` analyses all history. Older rows are used only
    to forward-fill fee counters. Rows missing either volume, such as a pair's first, feed windows but are not output.
    """
    series = _build_forward_filled_series(
        read_full_history(history) if horizon is None else Horizon.of(history, horizon),
        windows,
    )
    return series.overlapping(
        max(windows),
        partial(_compute_output_rows, windows=windows, columns=_ROW_COLUMNS),
    )


def compute_rolling_metrics(
    history: DataFrame | Horizon, windows: Sequence[int]
) -> DataFrame:
    """Return the rows of the full history, or of a horizon, with their ``position``, volumes and metrics."""
    return _build_forward_filled_series(history, windows).rolling(
        max(windows), partial(with_metrics, windows=windows)
    )


def with_metrics(
    rows: DataFrame, ordering: Ordering, windows: Sequence[int]
) -> DataFrame:
    """Add trade and fee volumes and each window's metrics to rows whose fee counter is already forward-filled.

    A metric is null until its window is full of non-null inputs. The counters and ``snapshot_id`` are dropped.
    """
    drop_columns = ["snapshot_id", TRADE_COUNTER, FEE_COUNTER]
    return _with_window_metrics(
        with_volumes(rows, ordering), ordering, windows, drop_columns
    )


def _build_forward_filled_series(
    history: DataFrame | Horizon, windows: Sequence[int]
) -> Series:
    if not windows or len(set(windows)) != len(windows):
        raise ValueError(
            f"Expected one or more different window lengths, got {list(windows)}."
        )
    if isinstance(history, Horizon):
        return history.filled(FEE_COUNTER)
    return build_pair_series(history).forward_fill(FEE_COUNTER)


def _compute_output_rows(
    rows: DataFrame, ordering: Ordering, windows: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` and the metrics for rows where both volumes are non-null.

    The window step also filters and projects, since doing either afterwards would copy every metric again.
    """
    time_columns = {
        "time": floor_time("created_at", MINUTE),
        "day": utc_day("created_at"),
    }
    rows = with_volumes(rows, ordering).withColumns(time_columns)
    drop_columns = [name for name in rows.columns if name not in columns]
    output_filter = (
        f"{ordering.is_own} AND trade_volume IS NOT NULL AND fee_volume IS NOT NULL"
    )
    return _with_window_metrics(
        rows.select(*columns, *drop_columns),
        ordering,
        windows,
        drop_columns,
        output_filter,
    )


def _with_window_metrics(
    rows: DataFrame,
    ordering: Ordering,
    windows: Sequence[int],
    drop_columns: Sequence[str],
    where: str | None = None,
) -> DataFrame:
    formulas = {
        name: formula
        for size in windows
        for name, formula in _metric_formulas(size).items()
    }
    return with_row_windows(
        rows.selectExpr("*", "double(trade_volume > 0) AS traded"),
        ordering.key,
        ordering.order,
        windows,
        sums=["traded", "fee_volume"],
        moments=["liquidity"],
        formulas=formulas,
        drop=[*drop_columns, "traded"],
        where=where,
    )


def _metric_formulas(size: int) -> dict[str, Formula]:
    names = metric_columns(size)
    fees = f"fee_volume_sum_{size}"
    mean = f"liquidity_mean_{size}"
    stddev = f"liquidity_stddev_{size}"
    return {
        names.activity: lambda stats: stats[f"traded_sum_{size}"] / size * 100,
        names.liquidity: lambda stats: stats[mean],
        names.fees: lambda stats: stats[fees],
        names.fee_yield: lambda stats: daily_yields(stats[fees], stats[mean], size),
        names.adjusted_yield: lambda stats: daily_yields(
            stats[fees], stats[mean] + stats[stddev], size
        ),
    }


def get_latest_metrics(metrics_df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Unpivot each pair's latest ``compute_rolling_metrics`` row into one row of ``MetricColumns`` per window."""
    window_structs = []
    for size in windows:
        metric_exprs = ", ".join(
            f"`{name}` AS {field}"
            for field, name in metric_columns(size)._asdict().items()
        )
        window_structs.append(
            f"struct({size} AS window_rows, '{window_label(size)}' AS window_label, {metric_exprs})"
        )
    latest_df = metrics_df.groupBy("pair_id").agg(
        expr("max(created_at) AS last_at"),
        expr(f"max_by(array({', '.join(window_structs)}), position) AS windows"),
    )
    return latest_df.select("pair_id", "last_at", inline("windows"))


def backfill_metrics(
    history: DataFrame, folder: str, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Write the metrics for all of ``history``, partitioned by day, and return the stored table.

    A rerun overwrites only the day partitions it covers, so readers never see duplicate rows.
    """
    compute_with_day = partial(
        _compute_output_rows, windows=windows, columns=[*_ROW_COLUMNS, "day"]
    )
    metrics_df = _build_forward_filled_series(history, windows).overlapping(
        max(windows), compute_with_day
    )
    table = DayPartitionedTable(
        history.sparkSession, folder, metrics_df.drop("day").schema.toDDL()
    )
    with preferring(history.sparkSession, OPEN_FILES_SETTING, str(_OPEN_DAYS)):
        table.replace_days(metrics_df)
    return table.read()
