"""Detect range exits: the rows where the price leaves a position's range and triggers a rebalance.

Each opening price depends on the previous one, so a pool's rows cannot simply be partitioned across tasks. However,
a position carried into a block of rows can only exit at a new running high or low of that block. Tasks therefore
precompute the block's final state for each of these candidate exits. A short sequential scan over those summaries
gives each block's initial opening price, after which the blocks are processed in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
)

from poolscope.session import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 4096


def with_exits(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``exits``, the running count of closed positions per pair, and an ``is_exit`` flag.

    ``df`` must have ``pair_id``, ``position`` (the zero-based row index in the pair's series), a positive ``price``
    and ``width`` (the factor by which the price may rise or fall from the opening price and stay in range).
    """
    grouped = df.groupBy(
        "pair_id", "width", expr(f"position div {block_rows} AS block")
    )
    value_cols = [
        name for name in df.columns if name not in ("pair_id", "width", "position")
    ]
    blocks = stage(
        grouped.agg(
            sort_array(collect_list(struct("position", *value_cols))).alias("rows")
        ),
        "blocks",
    )
    full_blocks = blocks.where(size("rows") == block_rows).selectExpr(
        "pair_id", "block", "width", "rows.price AS prices"
    )
    summaries = full_blocks.mapInArrow(
        _summarise_blocks,
        "pair_id bigint, block bigint, width double, outcomes array<array<double>>",
    )
    sorted_summaries = summaries.repartition("pair_id").sortWithinPartitions(
        "pair_id", "block"
    )
    initial_states = sorted_summaries.mapInArrow(
        _propagate_block_state,
        "pair_id bigint, block bigint, opening double, earlier_exits bigint",
    )

    blocks_with_state = blocks.join(initial_states, ["pair_id", "block"], "left")
    open_price = coalesce("opening", col("rows.price")[0])
    with_counts = blocks_with_state.withColumn(
        "counts",
        arrow_udf(_count_exits, "array<int>")("rows.price", "width", open_price),
    )
    return with_counts.selectExpr(
        "pair_id", "earlier_exits", "counts", "posexplode(rows) AS (index, row)"
    ).selectExpr(
        "pair_id",
        "row.*",
        "coalesce(earlier_exits, 0) + counts[index + 1] AS exits",
        "counts[index + 1] > counts[index] AS is_exit",
    )


def _is_out_of_range(
    price: float | np.ndarray, open_price: float | np.ndarray, width: float
) -> bool | np.ndarray:
    ratio = price / open_price
    return (ratio > width) | (ratio < 1 / width)


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = [
            _compute_block_outcomes(prices.values.to_numpy(), width.as_py())
            for prices, width in zip(batch[3], batch[2])
        ]
        yield batch.set_column(
            3, "outcomes", pa.array(outcomes, pa.list_(pa.list_(pa.float64())))
        )


def _compute_block_outcomes(prices: np.ndarray, width: float) -> list[list[float]]:
    """Return ``[price, final opening price, exit count]`` for a position opened at each new running high or low."""
    running_max = np.maximum.accumulate(prices)
    running_min = np.minimum.accumulate(prices)
    is_new_extreme = np.append(
        True, (prices[1:] > running_max[:-1]) | (prices[1:] < running_min[:-1])
    )
    open_prices = prices[is_new_extreme]
    exit_counts = np.zeros(is_new_extreme.sum())
    for price, num_started in zip(prices.tolist(), np.cumsum(is_new_extreme).tolist()):
        exit_indices = np.flatnonzero(
            _is_out_of_range(price, open_prices[:num_started], width)
        )
        open_prices[exit_indices] = price
        exit_counts[exit_indices] += 1
    return np.column_stack([prices[is_new_extreme], open_prices, exit_counts]).tolist()


def _propagate_block_state(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block summary, yield the next block's initial opening price and cumulative prior exit count."""
    open_price, exit_count = 0.0, 0
    for batch in batches:
        initial_states = []
        for pair_id, block, width, outcomes in (
            map(lambda value: value.as_py(), row) for row in zip(*batch.columns)
        ):
            if block == 0:
                _, open_price, exit_count = outcomes[0]
            elif first_exit := next(
                (
                    outcome
                    for outcome in outcomes
                    if _is_out_of_range(outcome[0], open_price, width)
                ),
                None,
            ):
                open_price, exit_count = first_exit[1], exit_count + 1 + first_exit[2]
            initial_states.append(
                {
                    "pair_id": pair_id,
                    "block": block + 1,
                    "opening": open_price,
                    "earlier_exits": int(exit_count),
                }
            )
        yield pa.RecordBatch.from_pylist(initial_states)


def _count_exits(prices: pa.Array, widths: pa.Array, openings: pa.Array) -> pa.Array:
    """Return each block's running exit counts: a leading zero, then the count after every row."""

    def iter_exit_counts(
        block_prices: list[float], width: float, open_price: float
    ) -> Iterator[int]:
        exit_count = 0
        yield exit_count
        for price in block_prices:
            if _is_out_of_range(price, open_price, width):
                open_price, exit_count = price, exit_count + 1
            yield exit_count

    blocks = (
        (value.as_py() for value in block) for block in zip(prices, widths, openings)
    )
    return pa.array(
        [np.fromiter(iter_exit_counts(*block), np.int32) for block in blocks],
        pa.list_(pa.int32()),
    )
