"""Source schema drift detection over archived records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, map_keys

from poolscope.functions.json_values import json_type
from poolscope.functions.times import utc_day
from poolscope.schemas import RECORD_FIELDS
from poolscope.sources.archive import with_envelope


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count archived records by day, top-level key and JSON type, with first-seen and last-seen timestamps.

    A declared field that is absent from a record is reported with the type ``missing``.
    """
    records_sql = (
        "try_variant_get(document, '$.data.pairs', 'array<map<string, variant>>')"
    )
    records = (
        with_envelope(lines)
        .selectExpr("archived_at", f"explode({records_sql}) AS record")
        .dropna()
    )
    # There are few distinct record schemas, so pre-aggregate by schema before exploding the fields.
    schema_counts = records.groupBy(
        utc_day("archived_at").alias("day"),
        map_keys("record").alias("fields"),
        expr(f"transform(map_values(record), value -> {json_type('value')}) AS types"),
    ).agg(
        count("*").alias("records"),
        F.min("archived_at").alias("first_seen"),
        F.max("archived_at").alias("last_seen"),
    )
    declared_fields_sql = f"array({', '.join(map(repr, RECORD_FIELDS))})"
    return (
        schema_counts.selectExpr(
            "*",
            f"posexplode(concat(fields, array_except({declared_fields_sql}, fields))) AS (index, field)",
        )
        .groupBy(
            "day", "field", expr("coalesce(get(types, index), 'missing') AS json_type")
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .selectExpr("*", f"array_contains({declared_fields_sql}, field) AS is_declared")
    )
