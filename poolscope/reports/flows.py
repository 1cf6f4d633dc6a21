"""Pool inflows and outflows, inferred from changes in reserves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolscope.operators.series import Series, last_non_null
from poolscope.plans.history import SERIES_ORDER
from poolscope.plans.ingest import deduplicate_by_address, with_poll_timestamp
from poolscope.session import checkpoint
from poolscope.sources.records import cast_records

RESERVE_COLUMNS = ("reserve_x_amount", "reserve_y_amount")


def classify_liquidity_flows(listing_records: DataFrame) -> DataFrame:
    """Compute each pool's reserve and liquidity deltas since its previous poll, with the event type as ``kind``.

    A swap moves the reserves in opposite directions, a deposit or withdrawal moves them in the same direction, and
    a price-only move leaves them unchanged.
    """
    valid_records = cast_records(
        listing_records, ["address", *RESERVE_COLUMNS, "liquidity"]
    ).dropna(subset=["address", *RESERVE_COLUMNS])
    polls = checkpoint(
        with_poll_timestamp(deduplicate_by_address(valid_records), listing_records)
    )
    state_expr = f"struct(created_at, {', '.join(RESERVE_COLUMNS)}, liquidity)"
    with_previous = (
        Series.of(polls, ["address"], SERIES_ORDER, has_copies=False)
        .scan(before=last_non_null(state_expr))
        .rows()
    )
    deltas = with_previous.where("before IS NOT NULL").selectExpr(
        "address",
        "snapshot_id",
        "created_at",
        "before.created_at AS previous_at",
        *(
            f"{reserve_col} - before.{reserve_col} AS {side}_change"
            for side, reserve_col in zip("xy", RESERVE_COLUMNS)
        ),
        "liquidity - before.liquidity AS liquidity_change",
    )
    kind_expr = """CASE
        WHEN sign(x_change) * sign(y_change) < 0 THEN 'swap'
        WHEN greatest(x_change, y_change) > 0 THEN 'deposit'
        WHEN least(x_change, y_change) < 0 THEN 'withdrawal'
        ELSE 'price_only'
    END AS kind"""
    return deltas.selectExpr("*", kind_expr)
