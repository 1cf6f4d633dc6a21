"""Small test corpora and text helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.support import make_df

DOC_TEXT_SCHEMA = "doc_id BIGINT, text STRING"
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tren sa vu pe dor an is"
) -> str:
    rng = random.Random(seed)
    syllable_choices = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO",
    "one two",
    "ÉCOLE école İ ß K",
    "no break em\x1cunit\x85next\x00null",
    "😀 𝒜 日本語 a😀b",
    "a a a a a a a a a a a a",
    "line one\nline one\n\n \nline one\r\nline two",
    "x" * 100_000,
    generate_text(0, 30_000),
    "one",
]


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    return make_df(spark, DOC_TEXT_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, and one whose name needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in (*column_names, "row", "count", "a.b")}
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by ``doc_id``, as values for one column or tuples for several."""
    table = (
        df.select(col("doc_id").alias("order"), *columns)
        .toArrow()
        .sort_by("order")
        .drop_columns("order")
    )
    values = [column.to_pylist() for column in table.columns]
    return values[0] if len(values) == 1 else list(zip(*values))


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def assert_no_python_udfs_or_cross_joins(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
