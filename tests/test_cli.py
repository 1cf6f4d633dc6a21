"""End-to-end CLI tests that run commands in sequence against one data directory, as an operator would."""

from __future__ import annotations

from unittest import mock

import pytest

from poolscope import cli
from poolscope.catalogue import QUERIES
from poolscope.schemas import LISTING_PAGES
from poolscope.sources.listing import LandingZone, Listing
from poolscope.sources.store import Store
from tests.support import (
    THREE_POLLS,
    collect_store_tables,
    make_df,
    make_listing_source,
    collect_sorted_tuples,
)


def test_landed_pages_are_loaded_archived_compacted_queried_and_replayed(
    spark, tmp_path, loaded_store
):
    data_dir, rebuilt_dir, output_dir = (
        str(tmp_path / name) for name in ("data", "rebuilt", "output")
    )
    LandingZone(spark, data_dir).land(
        Listing.of_pages(make_df(spark, LISTING_PAGES, THREE_POLLS))
    )

    with mock.patch.object(cli, "build_session", return_value=spark):
        cli.main(["follow", data_dir, "--archive", "--once"])
        cli.main(["compact", data_dir])
        cli.main(["query", data_dir, "counter_health", "--output", output_dir])
        cli.main(["query", data_dir, "ingest_counts"])
        cli.main(["replay", rebuilt_dir, f"{data_dir}/archive", "--exact"])
        cli.main(["repair", rebuilt_dir, f"{data_dir}/archive"])

    assert (
        Store(spark, data_dir).analysis.read().count()
        == Store(spark, rebuilt_dir).analysis.read().count()
        == 2
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "pair_id", "polls"
    ) == [(1, 3), (2, 1), (3, 1)]
    assert (
        collect_store_tables(Store(spark, rebuilt_dir))
        == collect_store_tables(Store(spark, data_dir))
        == collect_store_tables(loaded_store)
    )


def test_audits_run_on_data_written_only_by_jobs(spark, tmp_path):
    data_dir = str(tmp_path)
    stub = make_listing_source([3, 2, 1, 0]).transport
    with mock.patch.multiple(
        cli, build_session=lambda _: spark, HttpTransport=lambda _: stub
    ):
        for _ in range(2):
            cli.main(
                [
                    "poll",
                    data_dir,
                    "http://listing.invalid",
                    "--once",
                    "--wave-size",
                    "2",
                ]
            )
            cli.main(["follow", data_dir, "--archive", "--once"])
        cli.main(["refresh", data_dir, "--strict"])

    assert (
        collect_sorted_tuples(QUERIES["counter_health"](spark, data_dir), "polls")
        == [(2,)] * 3
    )
    assert (
        collect_sorted_tuples(
            QUERIES["freshness_report"](spark, data_dir), "lag_seconds", "is_stale"
        )
        == [(0, False)] * 4
    )
    assert (
        collect_sorted_tuples(
            QUERIES["fetch_retry_report"](spark, data_dir),
            "pages",
            "attempts",
            "throttled",
        )
        == [(2, 4, 2)] * 2
    )
    assert (
        collect_sorted_tuples(
            QUERIES["constraint_audit"](spark, data_dir), "violations"
        )
        == [(0,)] * 16
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in QUERIES)
