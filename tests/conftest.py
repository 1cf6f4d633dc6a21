"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from poolscope.operators.slicing import MIN_HOT_ROWS_SETTING
from poolscope.plans.refresh import load_pages
from poolscope.schemas import LISTING_PAGES
from poolscope.session import build_session
from poolscope.sources.store import Store
from tests.support import THREE_POLLS, make_df, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root folder of the sample datasets, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slicing(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, and with a hot-key threshold low enough to slice small inputs."""
    with settings(
        spark, {MIN_HOT_ROWS_SETTING: "3"} if request.param == "sliced keys" else {}
    ):
        yield


@pytest.fixture(scope="session")
def loaded_store(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Store:
    """Return a store with ``THREE_POLLS`` loaded in a single batch. Tests must treat it as read-only."""
    store = Store(spark, str(tmp_path_factory.mktemp("loaded"))).create()
    load_pages(store, make_df(spark, LISTING_PAGES, THREE_POLLS))
    return store
