"""Parse the listing's JSON pages into typed records.

A page is readable if it is a valid JSON object with a ``pairs`` array. Within a record, missing, mistyped
or non-finite values become null without affecting the other fields.

Typed records are flat: numeric strings become doubles, and each statistic is a column such as ``volume_hour_24``.
Only the columns requested by the caller are converted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from poolscope import schemas
from poolscope.functions.json_values import json_boolean, json_string
from poolscope.functions.numbers import parse_double, parse_integer
from poolscope.operators.json_documents import with_document

_STATISTICS_PATHS = {
    f"{field}_{window}": (field, window)
    for field in schemas.STATISTICS_FIELDS
    for window in schemas.STATISTICS_WINDOWS
}
ALL_COLUMNS = (
    *(name for name in schemas.RECORD_FIELDS if name not in schemas.STATISTICS_FIELDS),
    *_STATISTICS_PATHS,
)
DAILY_VOLUME = "volume_hour_24"
_SCIENTIFIC_NOTATION_REGEX = r"-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?[eE][+-]?[0-9]+"


def parse_pages(pages: DataFrame, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
    """Parse each page's JSON ``body`` and add ``records`` (null if the page is unreadable) and ``total``."""
    return with_document(
        pages, quote_exponent_integers_sql("body", columns)
    ).selectExpr(
        "* EXCEPT (document)",
        f"{page_records_sql('document', '$', columns)} AS records",
        f"{page_total_sql('document', '$')} AS total",
    )


def explode_records(parsed_pages: DataFrame, page_columns: Sequence[str]) -> DataFrame:
    """Return one row per record, with its ``page_columns`` and its zero-based ``pos`` within the page."""
    # With a plain explode, Spark would infer a filter on the array size that converts every record a second time.
    exploded = parsed_pages.selectExpr(
        *page_columns, "posexplode_outer(records) AS (pos, record)"
    )
    return exploded.where("pos IS NOT NULL").select(*page_columns, "pos", "record.*")


def cast_records(listing_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert records stored in the source schema to the same flat, typed columns as parsed records."""
    numeric_casts = {name: parse_double(name) for name in schemas.NUMERIC_STRING_FIELDS}
    return listing_records.selectExpr(
        "snapshot_id",
        "page",
        "pos",
        "fetched_at",
        *(
            f"{numeric_casts.get(column, _get_field_path(column))} AS {column}"
            for column in columns
        ),
    )


def extract_listing_records(pages: DataFrame) -> DataFrame:
    """Extract records from raw pages into the ``listing_records`` schema; the inverse of ``cast_records``."""
    records = explode_records(parse_pages(pages), ["snapshot_id", "page", "fetched_at"])
    raw_exprs = {name: f"string({name})" for name in schemas.NUMERIC_STRING_FIELDS}
    for field in schemas.STATISTICS_FIELDS:
        raw_exprs[field] = (
            f"struct({', '.join(f'{field}_{window} AS {window}' for window in schemas.STATISTICS_WINDOWS)})"
        )
    return records.selectExpr(
        *(
            f"{raw_exprs.get(name, name)} AS {name}"
            for name in schemas.LISTING_RECORDS.columns
        )
    )


def quote_exponent_integers_sql(json_expr: str, columns: Sequence[str]) -> str:
    """Build SQL that quotes the JSON values of integer ``columns`` written in scientific notation.

    The parser would otherwise round them to doubles. Each pattern starts with a literal, which keeps matching cheap.
    """
    for suffix in sorted(
        {name[name.rindex("_") :] for name in columns if name in schemas.INTEGER_FIELDS}
    ):
        json_expr = rf"""regexp_replace({json_expr}, r'{suffix}"(\s*:\s*)({_SCIENTIFIC_NOTATION_REGEX})', '{suffix}"$1"$2"')"""
    return json_expr


def page_records_sql(document: str, page_path: str, columns: Sequence[str]) -> str:
    """Build SQL for the typed records of the page at ``page_path`` in a variant; null if the page is unreadable."""
    raw_records = f"try_variant_get({document}, '{page_path}.pairs', 'array<{raw_record_type(columns)}>')"
    return f"transform({raw_records}, raw -> {typed_record_sql('raw', columns)})"


def page_total_sql(document: str, page_path: str) -> str:
    """Build SQL for the listing's total record count as reported by the page; null unless it is an integer."""
    return parse_integer(
        f"try_variant_get({document}, '{page_path}.total', 'string')", "bigint"
    )


def raw_record_type(columns: Sequence[str]) -> str:
    """Return the struct DDL that a JSON record is cast to before ``typed_record_sql`` is applied.

    Numbers are read as strings, so that quoted and unquoted values parse the same way. Strings and booleans remain
    variants until their JSON type has been checked.
    """
    field_types: dict[str, str] = {}
    window_types: dict[str, dict[str, str]] = {}
    for column in columns:
        if column in _STATISTICS_PATHS:
            field, window = _STATISTICS_PATHS[column]
            window_types.setdefault(field, {})[window] = "string"
        elif column in schemas.ARRAY_FIELDS:
            field_types[column] = "array<variant>"
        else:
            field_types[column] = (
                "variant"
                if column in schemas.STRING_FIELDS + schemas.BOOLEAN_FIELDS
                else "string"
            )
    return schemas.build_struct_ddl(
        field_types
        | {
            field: schemas.build_struct_ddl(types)
            for field, types in window_types.items()
        }
    )


def typed_record_sql(raw_record: str, columns: Sequence[str]) -> str:
    """Build SQL for a struct of typed ``columns`` from a record that was cast to ``raw_record_type``."""
    fields = (
        f"'{column}', {_typed_value_sql(column, f'{raw_record}.{_get_field_path(column)}')}"
        for column in columns
    )
    return f"named_struct({', '.join(fields)})"


def _get_field_path(column: str) -> str:
    return ".".join(_STATISTICS_PATHS.get(column, [column]))


def _typed_value_sql(column: str, raw_value: str) -> str:
    if column in schemas.STRING_FIELDS:
        return json_string(raw_value)
    if column in schemas.BOOLEAN_FIELDS:
        return json_boolean(raw_value)
    if column in schemas.ARRAY_FIELDS:
        return f"transform({raw_value}, item -> {json_string('item')})"
    if column in schemas.INTEGER_FIELDS:
        return parse_integer(raw_value, schemas.INTEGER_FIELDS[column])
    return parse_double(raw_value)
