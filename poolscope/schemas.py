"""Explicit schemas for source records and all tables. No schema is inferred from JSON."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# The 32 source field names of a listing record, grouped by JSON type.
STRING_FIELDS = (
    "address",
    "name",
    "mint_x",
    "mint_y",
    "reserve_x",
    "reserve_y",
    "reward_mint_x",
    "reward_mint_y",
    "launchpad",
)
NUMERIC_STRING_FIELDS = (
    "base_fee_percentage",
    "max_fee_percentage",
    "protocol_fee_percentage",
    "liquidity",
    "cumulative_trade_volume",
    "cumulative_fee_volume",
)
DOUBLE_FIELDS = (
    "current_price",
    "apr",
    "apy",
    "farm_apr",
    "farm_apy",
    "fees_24h",
    "today_fees",
    "trade_volume_24h",
)
INTEGER_FIELDS = {
    "bin_step": "int",
    "reserve_x_amount": "decimal(20,0)",
    "reserve_y_amount": "decimal(20,0)",
}
BOOLEAN_FIELDS = ("hide", "is_blacklisted")
ARRAY_FIELDS = ("tags",)
STATISTICS_FIELDS = ("volume", "fees", "fee_tvl_ratio")
# The trailing time windows reported in each statistics object.
STATISTICS_WINDOWS = ("min_30", "hour_1", "hour_2", "hour_4", "hour_12", "hour_24")


def build_struct_ddl(columns: Mapping[str, str]) -> str:
    """Return the DDL string for a struct with the given field names and types."""
    return (
        "struct<"
        + ", ".join(f"{name}: {sql_type}" for name, sql_type in columns.items())
        + ">"
    )


RECORD_COLUMNS = {
    **dict.fromkeys(STRING_FIELDS + NUMERIC_STRING_FIELDS, "string"),
    **dict.fromkeys(DOUBLE_FIELDS, "double"),
    **INTEGER_FIELDS,
    **dict.fromkeys(BOOLEAN_FIELDS, "boolean"),
    **dict.fromkeys(ARRAY_FIELDS, "array<string>"),
    **dict.fromkeys(
        STATISTICS_FIELDS, build_struct_ddl(dict.fromkeys(STATISTICS_WINDOWS, "double"))
    ),
}
RECORD_FIELDS = tuple(RECORD_COLUMNS)


@dataclass(frozen=True, eq=False)
class Table:
    """A table name and an ordered mapping of its columns to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False)
class StoredTable(Table):
    """A table in the store, with constraints validated on load because Parquet does not enforce them."""

    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, StoredTable] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


SOURCE_RESPONSES = Table(
    "source_responses",
    {
        "snapshot_id": "bigint",
        "page": "int",
        "attempt": "int",
        "fetched_at": "bigint",
        "elapsed_ms": "int",
        "status": "int",
        "body": "string",
    },
)
LISTING_PAGES = Table(
    "listing_pages",
    {"snapshot_id": "bigint", "page": "int", "fetched_at": "bigint", "body": "string"},
)
LISTING_RECORDS = Table(
    "listing_records",
    {
        "snapshot_id": "bigint",
        "page": "int",
        "pos": "int",
        "fetched_at": "bigint",
        **RECORD_COLUMNS,
    },
)
ARCHIVE_LINES = Table(
    "archive_lines", {"file_name": "string", "line_no": "bigint", "line": "string"}
)
RUN_LOG = Table(
    "run_log",
    {
        "snapshot_id": "bigint",
        "poll_failed": "boolean",
        "created_at": "timestamp",
        **dict.fromkeys(
            ["num_pages_read", "num_pairs_with_volume", "set_aside"], "bigint"
        ),
        **{
            f"{kind}_{table}": "bigint"
            for kind in ("new", "total")
            for table in ("tokens", "pairs", "history")
        },
    },
)

TOKENS = StoredTable(
    "tokens",
    {"id": "bigint", "mint": "string", "symbol": "string"},
    optional=("symbol",),
    unique=("id", "mint"),
)
PAIRS = StoredTable(
    "pairs",
    {
        "id": "bigint",
        "pair_address": "string",
        "name": "string",
        "mint_x_id": "bigint",
        "mint_y_id": "bigint",
        "bin_step": "int",
        "base_fee_percentage": "double",
        "hide": "boolean",
        "is_blacklisted": "boolean",
    },
    unique=("id", "pair_address"),
    foreign_keys={"mint_x_id": TOKENS, "mint_y_id": TOKENS},
    defaults={"hide": "false", "is_blacklisted": "false"},
)
PAIR_HISTORY = StoredTable(
    "pair_history",
    {
        "created_at": "timestamp",
        "pair_id": "bigint",
        "price": "double",
        "liquidity": "double",
        "cumulative_trade_volume": "double",
        "cumulative_fee_volume": "double",
        "snapshot_id": "bigint",
    },
    optional=("cumulative_fee_volume",),
    foreign_keys={"pair_id": PAIRS},
)
