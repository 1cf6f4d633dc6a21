"""Tests that queries match their reference SQL, where it exists, and handle edge-case input."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from poolscope.llm import queries
from poolscope.sql_text import load_sql
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import make_arrow_table, assert_same_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, held_out STRING, size STRING"
PER_DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.shard_assignments,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.language_predictions,
    queries.language_model_scores,
    queries.token_round_trip,
    queries.license_findings,
]


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_sql(query.__name__)).to_arrow_table()
    actual_df = query(spark, sample_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


@pytest.mark.usefixtures("vocabulary")
@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None]], ids=["odd texts", "only nulls"]
)
@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_row_for_edge_case_input(spark, tmp_path, query, texts):
    rows = [
        (i or None, text, ["en", None][i % 2], ["a", None][i % 2], "x", "y")
        for i, text in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows + rows[:4]),
        tmp_path / "documents.parquet",
    )
    benchmark_table = make_arrow_table(
        "item_id BIGINT, text STRING", [(None, "one"), (1, None)]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    result = query(spark, str(tmp_path)).toArrow()
    assert result.num_rows == len(rows + rows[:4])
    nullable_columns = {
        "doc_id",
        "source",
        "grown_shard",
        "component_id",
        "first_word",
        "last_word",
    }
    assert {
        name for name in result.column_names if result[name].null_count
    } <= nullable_columns
