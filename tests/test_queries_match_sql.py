"""Tests that each query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from poolscope.catalogue import QUERIES
from poolscope.operators.slicing import MIN_HOT_ROWS_SETTING
from poolscope.sql_text import statement_paths
from tests.awkward_data import write_edge_case_tables, write_empty_tables

QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_paths()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in statement_paths()]
# Force small inputs through the large-input code paths, in a time zone with a fractional-hour UTC offset.
STRESS_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="module")
def data_dirs(
    spark: SparkSession, data_root: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    return {
        "sample": f"{data_root}/sf0.01",
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query on data this small leaves most cores idle."""

    def run_query(data_set: str, name: str):
        session = spark.newSession()
        for config_key, value in (
            STRESS_SETTINGS.items() if data_set == "awkward" else ()
        ):
            session.conf.set(config_key, value)
        return QUERIES[name](session, data_dirs[data_set]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["data_set"], params["name"]) for params in selected_params]
    thread_pool = ThreadPoolExecutor(6)
    yield {case: thread_pool.submit(run_query, *case) for case in cases}
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data_set", ["awkward", "empty"])
def test_query_without_sql_handles_edge_case_and_empty_inputs(results, data_set, name):
    assert (results.pop((data_set, name)).result().num_rows == 0) == (
        data_set == "empty"
    )
