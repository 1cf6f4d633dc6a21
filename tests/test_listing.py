"""Tests for fetching, retries, pagination and landing zone writes. No test opens a network connection."""

from __future__ import annotations

import io
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql.functions import spark_partition_id

from poolscope.plans.queries import live_listing_poll
from poolscope.schemas import SOURCE_RESPONSES
from poolscope.sources import fetching
from poolscope.sources.fetching import (
    FetchResponse,
    HttpTransport,
    PagingPolicy,
    RecordedSource,
    SimulatedSource,
    fetch_with_retries,
)
from poolscope.sources.listing import LandingZone, read_listing
from poolscope.sql_text import load_sql
from tests.support import (
    START_EPOCH_SECONDS,
    assert_same_rows,
    body,
    make_df,
    make_listing_source,
    make_api_record,
    run_sql,
    collect_sorted_tuples,
)

REQUEST = {"snapshot_id": 1, "page": 4}
SMALL_WAVE_POLICY = PagingPolicy(wave_size=2, max_attempts=3)


def test_fetch_retries_with_exponential_backoff_until_success():
    responses = [
        FetchResponse(429, None, 5, 10),
        FetchResponse(None, None, 6, 20),
        FetchResponse(200, "text", 7, 30),
    ]
    transport = mock.Mock(**{"get.side_effect": responses})
    page = fetch_with_retries(transport, PagingPolicy(), REQUEST)
    assert page.pop("attempts") == [(1, 5, 10, 429), (2, 6, 20, None), (3, 7, 30, 200)]
    assert page == REQUEST | {"attempt": 3, "fetched_at": 7, "body": "text"}
    assert transport.wait.call_args_list == [mock.call(0.5), mock.call(1.0)]


def test_fetch_stops_after_ten_failed_attempts():
    transport = mock.Mock(**{"get.return_value": FetchResponse(302, body())})
    page = fetch_with_retries(transport, PagingPolicy(), REQUEST)
    assert [status for *_, status in page.pop("attempts")] == [302] * 10
    assert page == REQUEST
    assert transport.get.call_count == 10
    assert sum(call.args[0] for call in transport.wait.call_args_list) == 255.5


def test_http_transport_sets_page_limit_and_timeout_and_reports_failures():
    response = io.BytesIO("é".encode())
    response.status = 200
    outcomes = [
        response,
        HTTPError("", 429, "", None, None),
        URLError("refused"),
        TimeoutError(),
    ]
    with mock.patch.object(fetching, "build_opener") as build_opener:
        build_opener.return_value.open.side_effect = outcomes
        results = [
            HttpTransport("http://listing.invalid/pools").get(
                REQUEST, 1, PagingPolicy()
            )
            for _ in outcomes
        ]
    build_opener.return_value.open.assert_called_with(
        "http://listing.invalid/pools?page=4&limit=100", timeout=30
    )
    assert [result[:2] for result in results] == [
        (200, "é"),
        (429, None),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("volumes", "page_count"),
    [([9, 8, 7, 6, 5, 0, 0, 0, 0, 0, 0, 0], 4), ([9, 0, 7, -1, 5, 4, 3, 2], 6)],
    ids=["zero volume", "empty page"],
)
def test_pagination_keeps_all_pages_of_final_wave(spark, volumes, page_count):
    listing = read_listing(
        make_df(spark, "snapshot_id bigint", [(1,)]),
        make_listing_source(volumes),
        SMALL_WAVE_POLICY,
    )
    assert collect_sorted_tuples(listing.pages, "page", "attempt") == [
        (page, 2) for page in range(page_count)
    ]


@pytest.mark.parametrize(
    ("volumes", "page_count"),
    [([1] * 99, 0), ([1] * 11 + [0], 6)],
    ids=["endless", "just ends"],
)
def test_poll_exceeding_max_waves_fails_and_lands_no_pages(
    spark, tmp_path, volumes, page_count
):
    landing = LandingZone(spark, str(tmp_path))
    policy = PagingPolicy(wave_size=3, max_waves=2)
    landing.land(
        read_listing(
            make_df(spark, "snapshot_id bigint", [(1,)]),
            make_listing_source(volumes),
            policy,
        )
    )
    assert landing.pages().count() == page_count
    assert collect_sorted_tuples(landing.outcomes(), "waves", "poll_failed") == [
        (2, page_count == 0)
    ]


def test_fetch_is_partitioned_by_poll(spark):
    fetched = make_listing_source([1]).fetch(
        spark.range(200).toDF("snapshot_id"), 0, SMALL_WAVE_POLICY
    )
    assignments = collect_sorted_tuples(
        fetched.select(spark_partition_id(), "snapshot_id").distinct()
    )
    assert (
        len(assignments) == 200
        and len({partition_id for partition_id, _ in assignments}) == 8
    )


@pytest.mark.parametrize("source", [RecordedSource, SimulatedSource])
def test_poll_lands_atomically_or_is_reported_as_failed(
    spark, tmp_path, caplog, source
):
    active = body(make_api_record())
    inactive = body(make_api_record(daily_volume=0.0))
    responses_by_poll = {
        1: [(1, 200, active), (3, 200, inactive), (1, 500, None)],
        2: [(1, 200, active), (1, 200, active), (4, 200, active), (1, 200, inactive)],
        3: [(1, 200, "<html>"), (1, 200, inactive)],
        4: [(1, 200, active), (1, 200, active)],
    }
    rows = [
        (snapshot_id, page, attempt, START_EPOCH_SECONDS, 10, status, text)
        for snapshot_id, pages in responses_by_poll.items()
        for page, (attempt, status, text) in enumerate(pages)
    ]
    responses = make_df(spark, SOURCE_RESPONSES, rows * 2)
    landing = LandingZone(spark, str(tmp_path))
    landing.land(read_listing(responses, source(responses), SMALL_WAVE_POLICY))
    assert collect_sorted_tuples(landing.pages(), "snapshot_id", "page", "attempt") == [
        (1, 0, 1),
        (1, 1, 3),
        (4, 0, 1),
        (4, 1, 1),
    ]
    assert collect_sorted_tuples(landing.outcomes()) == [
        (1, 1, 0, False),
        (2, 2, 1, True),
        (3, 1, 1, True),
        (4, 2, 0, False),
    ]
    assert "2 polls failed" in caplog.text


@pytest.mark.parametrize("source", [RecordedSource, SimulatedSource])
def test_every_attempt_in_fetched_waves_is_logged_with_outcome_and_backoff(
    spark, source
):
    statuses = {
        (1, 0): [429, None, 200],
        (2, 0): [500, 302, 503, 200],
        (2, 1): [204, 200],
        (2, 2): [200],
    }
    rows = [
        (
            *page_key,
            attempt,
            START_EPOCH_SECONDS,
            10,
            status,
            body() if status == 200 else None,
        )
        for page_key, page_statuses in statuses.items()
        for attempt, status in enumerate(page_statuses, 1)
    ]
    responses = make_df(spark, SOURCE_RESPONSES, rows * 2)
    listing = read_listing(responses, source(responses), SMALL_WAVE_POLICY)
    assert collect_sorted_tuples(listing.attempts.drop("fetched_at", "elapsed_ms")) == [
        (1, 0, 1, 429, "throttled", 500, False),
        (1, 0, 2, None, "unanswered", 1000, False),
        (1, 0, 3, 200, "ok", None, False),
        (2, 0, 1, 500, "http_error", 500, True),
        (2, 0, 2, 302, "http_error", 1000, True),
        (2, 0, 3, 503, "http_error", None, True),
        (2, 1, 1, 204, "unreadable", None, True),
    ]


def test_live_poll_page_counts_match_recorded_responses(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    polls = (
        live_listing_poll(spark, data_dir)
        .where("failed_pages = 0")
        .select("snapshot_id", "landed_pages")
    )
    statement = f"SELECT snapshot_id, count(*) AS landed_pages FROM ({load_sql('read_listing')}) GROUP BY ALL"
    assert_same_rows(polls, run_sql(data_dir, statement))
