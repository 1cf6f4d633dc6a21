"""Page sources that fetch from the remote listing or replay its recorded responses."""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Any, NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import HTTPRedirectHandler, build_opener

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, min_by, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from poolscope.operators.joins import lookup_join
from poolscope.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTEMPT_TYPE = pa.struct(
    {
        "attempt": pa.int32(),
        "fetched_at": pa.int64(),
        "elapsed_ms": pa.int32(),
        "status": pa.int32(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "snapshot_id": pa.int64(),
        "page": pa.int32(),
        "attempt": pa.int32(),
        "fetched_at": pa.int64(),
        "body": pa.string(),
        "attempts": pa.list_(_ATTEMPT_TYPE),
    }
)
FETCHED_PAGES_SCHEMA = from_arrow_schema(_PAGE_SCHEMA)


@dataclass(frozen=True)
class PagingPolicy:
    """Pagination settings. Pages are fetched in concurrent batches (waves) and retried with exponential backoff."""

    page_size: int = 100
    wave_size: int = 30
    max_attempts: int = 10
    timeout_seconds: float = 30.0
    first_wait_seconds: float = 0.5
    # Guards against infinite pagination from a faulty source: a poll fails if it needs more waves than this.
    max_waves: int | None = None

    def __post_init__(self) -> None:
        if min(self.page_size, self.wave_size, self.max_attempts) < 1:
            raise ValueError(
                "Page size, wave size and the number of attempts must be at least 1."
            )


class PageSource(Protocol):
    """Interface for fetching listing pages for a DataFrame of polls."""

    # Whether a single fetch also returns all later waves.
    reads_ahead: bool

    def fetch(self, polls: DataFrame, wave: int, policy: PagingPolicy) -> DataFrame:
        """Fetch one wave of pages for each ``snapshot_id``, with schema ``FETCHED_PAGES_SCHEMA``.

        A page has a null body if every attempt failed, and no row if it does not exist. ``attempts``
        lists every request made for the page.
        """


class FetchResponse(NamedTuple):
    """The result of one attempt. ``status`` is None if there was no response. The caller measures omitted timings."""

    status: int | None
    body: str | None = None
    fetched_at: int | None = None
    elapsed_ms: int | None = None


class Transport(Protocol):
    """Sends individual requests from the executors. Implementations must be picklable and thread-safe."""

    def get(
        self, request: dict[str, Any], attempt: int, policy: PagingPolicy
    ) -> FetchResponse | None:
        """Fetch the request's ``page`` once. Returns None only when replaying an attempt that was not recorded."""

    def wait(self, seconds: float) -> None:
        """Wait before the next attempt."""


class _NoRedirectHandler(HTTPRedirectHandler):
    """Treats redirects as failed attempts, since they lead to an error or login page rather than the listing."""

    def redirect_request(self, *_: Any) -> None:
        return None


@dataclass(frozen=True)
class HttpTransport:
    """Requests ``URL?page=N&limit=SIZE``."""

    url: str

    def get(
        self, request: dict[str, Any], attempt: int, policy: PagingPolicy
    ) -> FetchResponse:
        query = urlencode({"page": request["page"], "limit": policy.page_size})
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        try:
            with build_opener(_NoRedirectHandler).open(
                request_url, timeout=policy.timeout_seconds
            ) as response:
                return FetchResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            return FetchResponse(error.code)
        except (OSError, HTTPException):
            return FetchResponse(None)

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


class _RecordedTransport:
    """Replays the recorded ``responses`` attached to each request, skipping backoff delays."""

    def get(
        self, request: dict[str, Any], attempt: int, policy: PagingPolicy
    ) -> FetchResponse | None:
        timeout_ms = int(1000 * policy.timeout_seconds)
        for response in request["responses"]:
            if response["attempt"] == attempt:
                status = (
                    response["status"] if response["elapsed_ms"] <= timeout_ms else None
                )
                return FetchResponse(
                    status,
                    None,
                    response["fetched_at"],
                    min(response["elapsed_ms"], timeout_ms),
                )
        return None

    def wait(self, seconds: float) -> None:
        pass


def fetch_with_retries(
    transport: Transport, policy: PagingPolicy, request: dict[str, Any]
) -> dict[str, Any]:
    """Fetch a page as a ``FETCHED_PAGES_SCHEMA`` row with all attempts and the first successful response, if any."""
    page = {
        "snapshot_id": request["snapshot_id"],
        "page": request["page"],
        "attempts": [],
    }
    for attempt in range(1, policy.max_attempts + 1):
        if attempt > 1:
            transport.wait(policy.first_wait_seconds * 2 ** (attempt - 2))
        start_time = time.monotonic()
        if (response := transport.get(request, attempt, policy)) is None:
            continue
        fetched_at = (
            int(time.time()) if response.fetched_at is None else response.fetched_at
        )
        elapsed_ms = (
            int(1000 * (time.monotonic() - start_time))
            if response.elapsed_ms is None
            else response.elapsed_ms
        )
        page["attempts"].append((attempt, fetched_at, elapsed_ms, response.status))
        if response.status in range(200, 300):
            return page | {
                "attempt": attempt,
                "fetched_at": fetched_at,
                "body": response.body,
            }
    return page


def _fetch_on_executors(
    requests: DataFrame, transport: Transport, policy: PagingPolicy
) -> DataFrame:
    """Distribute polls across executors. Requests are I/O-bound, so each task fetches a full wave concurrently."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.wave_size) as thread_pool:
            for batch in batches:
                for start in range(0, batch.num_rows, policy.wave_size):
                    wave_requests = batch.slice(start, policy.wave_size).to_pylist()
                    pages = thread_pool.map(
                        partial(fetch_with_retries, transport, policy), wave_requests
                    )
                    yield pa.RecordBatch.from_pylist(list(pages), _PAGE_SCHEMA)

    # Without an explicit partition count, AQE would coalesce the small request rows into one task.
    repartitioned = requests.repartition(
        get_shuffle_partitions(requests.sparkSession), "snapshot_id"
    )
    return repartitioned.sortWithinPartitions("snapshot_id", "page").mapInArrow(
        fetch_partition, FETCHED_PAGES_SCHEMA
    )


@dataclass(frozen=True)
class LiveSource:
    """Fetches the remote listing on the executors using ``transport``."""

    transport: Transport
    reads_ahead = False

    def fetch(self, polls: DataFrame, wave: int, policy: PagingPolicy) -> DataFrame:
        first_page = wave * policy.wave_size
        pages_sql = f"explode(sequence({first_page}, {first_page + policy.wave_size - 1})) AS page"
        return _fetch_on_executors(
            polls.selectExpr("snapshot_id", pages_sql), self.transport, policy
        )


@dataclass(frozen=True)
class SimulatedSource:
    """Replays recorded responses through the live source's retry loop, one wave at a time.

    Use it to evaluate a policy, including its timeout, without sending requests. The loop sees only statuses
    and timings; the body of the successful attempt is joined afterwards.
    """

    responses: DataFrame
    reads_ahead = False

    def fetch(self, polls: DataFrame, wave: int, policy: PagingPolicy) -> DataFrame:
        first_page = wave * policy.wave_size
        wave_responses = self.responses.where(
            col("page").between(first_page, first_page + policy.wave_size - 1)
        )
        poll_responses = lookup_join(
            wave_responses, polls, ["snapshot_id"], "left_semi"
        )
        requests = poll_responses.groupBy("snapshot_id", "page").agg(
            _collect_recorded_attempts(policy).alias("responses")
        )
        fetched = _fetch_on_executors(requests, _RecordedTransport(), policy)
        join_keys = ["snapshot_id", "page", "attempt"]
        bodies = poll_responses.select(*join_keys, "body").dropDuplicates(join_keys)
        return (
            fetched.drop("body")
            .join(bodies, join_keys, "left")
            .select(*FETCHED_PAGES_SCHEMA.names)
        )


@dataclass(frozen=True)
class RecordedSource:
    """Reads recorded responses in a single pass, selecting the first successful attempt for each page."""

    responses: DataFrame
    reads_ahead = True

    def fetch(self, polls: DataFrame, wave: int, policy: PagingPolicy) -> DataFrame:
        success_sql = f"status BETWEEN 200 AND 299 AND attempt BETWEEN 1 AND {policy.max_attempts}"
        page_responses = (
            self.responses.where(col("page") >= wave * policy.wave_size)
            .withColumn(
                "answer",
                expr(f"if({success_sql}, struct(attempt, fetched_at, body), NULL)"),
            )
            .groupBy("snapshot_id", "page")
            .agg(
                min_by("answer", "answer.attempt").alias("answer"),
                _collect_recorded_attempts(policy).alias("recorded"),
            )
        )
        attempts_sql = "filter(recorded, one -> answer IS NULL OR one.attempt <= answer.attempt) AS attempts"
        return lookup_join(
            page_responses, polls, ["snapshot_id"], "left_semi"
        ).selectExpr("snapshot_id", "page", "answer.*", attempts_sql)


def _collect_recorded_attempts(policy: PagingPolicy) -> Column:
    """Collect a page's distinct attempts: at most ``max_attempts``, since rows for the same attempt are duplicates."""
    return collect_set(
        when(
            col("attempt").between(1, policy.max_attempts), struct(*_ATTEMPT_TYPE.names)
        )
    )
