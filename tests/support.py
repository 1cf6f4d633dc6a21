"""Test data builders and assertion helpers."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolscope import schemas
from poolscope.sources.fetching import FetchResponse, LiveSource
from poolscope.sources.store import TABLES, Store

INPUT_TABLES = (
    schemas.SOURCE_RESPONSES,
    schemas.LISTING_PAGES,
    schemas.LISTING_RECORDS,
    schemas.ARCHIVE_LINES,
    schemas.TOKENS,
    schemas.PAIRS,
    schemas.PAIR_HISTORY,
)
# Midnight UTC on 1 January 2024, in epoch seconds.
START_EPOCH_SECONDS = 1_704_067_200


def at(offset_seconds: int) -> datetime.datetime:
    """Return the UTC timestamp ``offset_seconds`` after ``START_EPOCH_SECONDS``."""
    return datetime.datetime.fromtimestamp(
        START_EPOCH_SECONDS + offset_seconds, datetime.UTC
    )


def make_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: schemas.Table | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using a table definition or DDL string as the schema."""
    return spark.createDataFrame(
        make_arrow_table(schema if isinstance(schema, str) else schema.ddl, rows)
    )


def poll(
    offset_seconds: int,
    pair_id: int = 1,
    price: float = 1.0,
    liquidity: float = 100.0,
    trades: float = 0.0,
    fees: float | None = 0.0,
    snapshot_id: int | None = None,
) -> tuple:
    """Build a pair history row timestamped ``offset_seconds`` after ``START_EPOCH_SECONDS``."""
    return (
        at(offset_seconds),
        pair_id,
        price,
        liquidity,
        trades,
        fees,
        offset_seconds if snapshot_id is None else snapshot_id,
    )


def make_pair(
    pair_id: int, token_x_id: int, token_y_id: int, **overrides: Any
) -> dict[str, Any]:
    """Build a row of the pairs table for the given token IDs."""
    values = (
        pair_id,
        f"pool{pair_id}",
        f"T{token_x_id}-T{token_y_id}",
        token_x_id,
        token_y_id,
        10,
        0.25,
        False,
        False,
    )
    return dict(zip(schemas.PAIRS.columns, values)) | overrides


def make_api_record(
    address: str | None = "pool1", daily_volume: float | None = 5.0, **overrides: Any
) -> dict[str, Any]:
    """Build a valid listing API record with synthetic addresses and mints."""
    statistics = dict.fromkeys(schemas.STATISTICS_WINDOWS, 1.0)
    return {
        **dict.fromkeys(schemas.STRING_FIELDS, "text"),
        **dict.fromkeys(schemas.NUMERIC_STRING_FIELDS, "1.5"),
        **dict.fromkeys(schemas.DOUBLE_FIELDS, 2.5),
        **dict.fromkeys(schemas.INTEGER_FIELDS, 10),
        **dict.fromkeys(schemas.BOOLEAN_FIELDS, False),
        **dict.fromkeys(schemas.STATISTICS_FIELDS, statistics),
        "address": address,
        "name": "T1-T2",
        "mint_x": "mint1",
        "mint_y": "mint2",
        "tags": [],
        "volume": statistics | {"hour_24": daily_volume},
        **overrides,
    }


def make_listing_row(
    snapshot_id: int, fetched_at: int, pos: int = 0, **overrides: Any
) -> dict[str, Any]:
    """Build a row of the listing records table."""
    return {
        "snapshot_id": snapshot_id,
        "page": 0,
        "pos": pos,
        "fetched_at": fetched_at,
        **make_api_record(**overrides),
    }


def body(*records: Any) -> str:
    """Serialize records as the JSON response body of a listing page."""
    return json.dumps({"pairs": records, "total": len(records)})


def make_listing_source(volumes: list[float]) -> LiveSource:
    """Create a fake source that serves two records per page and returns HTTP 429 on every first attempt."""
    records = [make_api_record(f"pool{i}", volume) for i, volume in enumerate(volumes)]
    pages = [body(*records[i : i + 2]) for i in range(0, len(records), 2)]
    empty_page = body()

    class RateLimitedTransport:
        def get(self, request, attempt, policy):
            response_body = (
                pages[request["page"]] if request["page"] < len(pages) else empty_page
            )
            return (
                FetchResponse(429)
                if attempt == 1
                else FetchResponse(200, response_body, START_EPOCH_SECONDS)
            )

        def wait(self, seconds):
            pass

    return LiveSource(RateLimitedTransport())


# Raw pages from three polls around midnight: mint "b" has two symbols, and pool "ab" is renamed and blacklisted.
THREE_POLLS = [
    (
        1,
        0,
        START_EPOCH_SECONDS - 31,
        body(make_api_record("ab", name="A-B1", mint_x="a", mint_y="b")),
    ),
    (
        1,
        1,
        START_EPOCH_SECONDS - 30,
        body(
            make_api_record("bc", name="B2-C", mint_x="b", mint_y="c"),
            make_api_record("idle", 0.0),
        ),
    ),
    (
        2,
        0,
        START_EPOCH_SECONDS - 2,
        body(
            make_api_record(
                "ab", name="Z-Z", mint_x="a", mint_y="b", is_blacklisted=True
            )
        ),
    ),
    (
        2,
        1,
        START_EPOCH_SECONDS - 1,
        body(make_api_record("broken", bin_step=None, liquidity="n/a")).replace(
            ", ", ",\r\n"
        ),
    ),
    (
        2,
        2,
        START_EPOCH_SECONDS - 1,
        body(
            make_api_record(
                "da", name="DA", mint_x="d", mint_y="a", cumulative_fee_volume=None
            )
        ),
    ),
    (2, 3, START_EPOCH_SECONDS + 5, "<html>"),
    (
        3,
        0,
        START_EPOCH_SECONDS + 40,
        body(
            make_api_record("ab", mint_x="a", mint_y="b", cumulative_trade_volume="9")
        ),
    ),
]


def collect_store_tables(store: Store) -> list[list[tuple]]:
    """Collect each of the store's three tables as sorted tuples."""
    return [collect_sorted_tuples(store.read(table)) for table in TABLES]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the Spark session configuration within a ``with`` block and restore it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = [
        _cast_to_utc(table[name]).to_pylist() for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, in any order, within floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    if not actual.num_rows:
        return
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual, expected = (
        _sort_table(table, exact_columns, float_columns) for table in (actual, expected)
    )
    for name in exact_columns:
        assert (
            actual[name].equals(expected[name])
            or actual[name].to_pylist() == expected[name].to_pylist()
        ), name
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-7, atol=1e-12, err_msg=name
        )
        assert actual[name].null_count == expected[name].null_count, name


def assert_close(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that two lists of rows are equal, comparing floats with a relative tolerance of 1e-7."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            tuple(
                pytest.approx(x, rel=1e-7, abs=1e-12) if isinstance(x, float) else x
                for x in actual_row
            )
            == expected_row
        )


def _sort_table(
    table: pa.Table, exact_columns: list[str], float_columns: list[str]
) -> pa.Table:
    """Sort rows, using full float precision only as a tiebreaker so that rounding errors rarely change the order."""
    sort_keys = [f'"{name}"' for name in exact_columns] + [
        f'"{name}"::{sql_type}'
        for sql_type in ("FLOAT", "DOUBLE")
        for name in float_columns
    ]
    with duckdb.connect() as connection:
        sorted_table = (
            connection.from_arrow(table).order(", ".join(sort_keys)).to_arrow_table()
        )
    return pa.table(
        {name: _cast_to_utc(sorted_table[name]) for name in sorted_table.column_names}
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "+00:00"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that orders nulls first."""
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
