"""Helpers for adding derived columns to text DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from poolscope.llm.arrays import CHUNK_BYTES, release_memory, iter_text_chunks


def text_of(column: str | Column) -> Column:
    """Normalise text for all operators: repair invalid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the normalised text, for use as a join key."""
    return unhex(sha2(text_of("text"), 256))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Array functions would otherwise re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting any with the same names.

    A generator expression expands the fields, so downstream filters cannot make Spark recompute the struct.
    """
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", inline(array(temp_col)))
        .drop(temp_col)
    )


def join_by_text(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on the text ``digest``, overwriting same-named columns. Unmatched rows get nulls."""
    join_key = temp_column_name()
    keyed_df = df.withColumn(join_key, text_digest()).drop(
        *lookup_df.drop("digest").columns
    )
    return keyed_df.join(
        lookup_df.withColumnRenamed("digest", join_key), join_key, "left"
    ).drop(join_key)


def map_texts(
    df: DataFrame,
    fields: pa.StructType,
    compute: Callable[[pa.Array], list],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``fields`` as columns via an Arrow UDF. ``compute`` takes a chunk of texts and returns one array per field."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_chunks(batch, chunk_bytes):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(fields))
        release_memory()

    return with_fields(
        df, arrow_udf(process_batches, from_arrow_type(fields))(text_of("text"))
    )
