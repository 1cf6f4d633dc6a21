"""Validation of raw pages against the source's declared schema, which is stricter than the load requires."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from poolscope import schemas
from poolscope.files import write_parquet
from poolscope.functions.json_values import json_string
from poolscope.operators.json_documents import with_document
from poolscope.plans.ingest import PAGE_KEY, RECORD_KEY, deduplicate_pages
from poolscope.sources.records import (
    ALL_COLUMNS,
    page_total_sql,
    raw_record_type,
    typed_record_sql,
)

# The only field that the source may send as null.
NULLABLE_FIELDS = ("launchpad",)


@dataclass(frozen=True)
class ValidationResults:
    """Persisted validation results, partitioned so valid and quarantined rows can be read as separate tables."""

    rows: DataFrame

    def valid(self) -> DataFrame:
        """Return the typed records that match the schema."""
        return self.rows.where("verdict = 'valid'").select(*RECORD_KEY, "record.*")

    def quarantined(self) -> DataFrame:
        """Return the rejected records and pages, with their JSON ``text`` and ``reasons``."""
        return self.rows.where("verdict = 'quarantined'").select(
            *RECORD_KEY, "text", "reasons"
        )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per record, with sorted ``reasons`` and JSON ``text`` if rejected, or the typed ``record`` if valid.

    Field-level reasons are ``missing:FIELD``, ``null:FIELD`` and ``type:FIELD``; a non-object element is a
    ``bad_record``. A page that is unreadable or has no integer ``total`` adds a ``bad_page`` row at pos -1.
    """
    parsed = with_document(deduplicate_pages(pages), "body").selectExpr(
        *PAGE_KEY,
        "body",
        "try_variant_get(document, '$.pairs', 'array<variant>') AS elements",
        f"{page_total_sql('document', '$')} AS total",
    )
    field_reasons_sql = ", ".join(
        _rejection_reason_sql(field) for field in schemas.RECORD_FIELDS
    )
    reasons_sql = f"""CASE
        WHEN index = 0 THEN array('bad_page')
        WHEN raw IS NULL THEN array('bad_record')
        ELSE sort_array(array_compact(array({field_reasons_sql})))
    END"""
    return (
        parsed.selectExpr(
            *PAGE_KEY,
            "elements",
            "if(elements IS NULL OR total IS NULL, body, NULL) AS bad_body",
        )
        # Prepend a null placeholder so that index 0 represents the page itself.
        .selectExpr(
            "*",
            "posexplode(array_prepend(coalesce(elements, array()), NULL)) AS (index, element)",
        )
        .where("index > 0 OR bad_body IS NOT NULL")
        .selectExpr(
            "*",
            f"try_variant_get(element, '$', '{raw_record_type(ALL_COLUMNS)}') AS raw",
        )
        .selectExpr("*", f"{typed_record_sql('raw', ALL_COLUMNS)} AS record")
        .selectExpr("*", f"{reasons_sql} AS reasons")
        .selectExpr(
            *PAGE_KEY,
            "index - 1 AS pos",
            "reasons",
            "CASE WHEN index = 0 THEN bad_body WHEN size(reasons) > 0 THEN to_json(element) END AS text",
            "if(size(reasons) = 0, record, NULL) AS record",
        )
    )


def write_validation_results(
    validated: DataFrame, output_dir: str
) -> ValidationResults:
    """Write valid and quarantined rows in a single pass. ``output_dir`` must not already exist."""
    results = validated.selectExpr(
        "*", "if(size(reasons) = 0, 'valid', 'quarantined') AS verdict"
    )
    write_parquet(results, output_dir, ["verdict"])
    return ValidationResults(
        results.sparkSession.read.schema(results.schema).parquet(output_dir)
    )


def _rejection_reason_sql(field: str) -> str:
    """Build the SQL expression for a field's rejection reason, which is null if the field is valid.

    Successful parsing covers most of the validation, so the raw JSON is inspected only for the remaining checks.
    """
    value_sql = f"variant_get(element, '$.{field}')"
    if field in schemas.NUMERIC_STRING_FIELDS:
        is_valid_sql = f"{json_string(value_sql)} IS NOT NULL"
    elif field in schemas.ARRAY_FIELDS:
        is_valid_sql = f"forall(record.{field}, item -> item IS NOT NULL)"
    elif field in schemas.STATISTICS_FIELDS:
        is_valid_sql = " AND ".join(
            f"record.{field}_{window} IS NOT NULL"
            for window in schemas.STATISTICS_WINDOWS
        )
    else:
        is_valid_sql = f"record.{field} IS NOT NULL"
    null_reason_sql = "NULL" if field in NULLABLE_FIELDS else f"'null:{field}'"
    return f"""CASE
        WHEN {is_valid_sql} THEN NULL
        WHEN {value_sql} IS NULL THEN 'missing:{field}'
        WHEN is_variant_null({value_sql}) THEN {null_reason_sql}
        ELSE 'type:{field}'
    END"""
