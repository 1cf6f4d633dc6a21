"""Strict parsing of a column of JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_document(rows: DataFrame, text: str, name: str = "document") -> DataFrame:
    """Parse the column ``text`` into the variant column ``name``, or null unless it is exactly one valid JSON value.

    Duplicate object keys resolve to the last value. As a side effect, this enables that setting for the session.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parsers ignore trailing content after the first value. To detect it, wrap the text in an array
    # with its own hash as a sentinel, and accept it only if the sentinel is parsed as the second element.
    sentinel = f"xxhash64({text})"
    parsed_array = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    # The generator blocks predicate pushdown, which would otherwise parse the text a second time.
    return rows.selectExpr(
        "*", f"explode(array({parsed_array})) AS _sealed"
    ).selectExpr(
        "* EXCEPT (_sealed)",
        f"if(try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}, variant_get(_sealed, '$[0]'), NULL) AS {name}",
    )
