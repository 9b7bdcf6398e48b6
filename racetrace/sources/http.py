"""Executor-side HTTP client for live crawls: rate-limited GET requests with retries.

This module is pickled by value for the workers, so it imports nothing else from the package.
"""

from __future__ import annotations

import heapq
import time
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa

CALL_LOG_SCHEMA = pa.schema(
    [
        ("response_id", pa.int64()),
        ("base_url", pa.string()),
        ("request", pa.string()),
        ("fetched_at", pa.timestamp("us")),
        ("status", pa.int64()),
        ("body", pa.string()),
    ]
)


# Each task buffers up to this many requests to avoid head-of-line blocking by a stalled feed.
_LOOKAHEAD = 100_000


class _RequestScheduler:
    """A priority queue of a task's pending requests, ordered by when each feed may next be called.

    Each feed's requests are dispatched in FIFO order, with at most one in flight at a time.
    """

    def __init__(self, not_before: float) -> None:
        self.waiting = 0
        self._not_before = not_before
        self._free_at: dict[str, float] = {}
        self._requests: dict[str, deque[dict]] = {}
        self._heap: list[tuple[float, str, int]] = []

    def add(self, row: dict) -> None:
        feed = row["base_url"]
        if feed not in self._requests:
            heapq.heappush(
                self._heap, (self._free_at.pop(feed, self._not_before), feed, 0)
            )
        self._requests.setdefault(feed, deque()).append(row)
        self.waiting += 1

    def seconds_to_next(self) -> float | None:
        """Return the seconds until the next call is due, or None if every pending feed has a call in flight."""
        return max(0.0, self._heap[0][0] - time.monotonic()) if self._heap else None

    def take(self) -> tuple[dict, int]:
        """Return the request that is due first and its number of previous attempts."""
        _, feed, attempts = heapq.heappop(self._heap)
        return self._requests[feed][0], attempts

    def retry(self, feed: str, retry_at: float, attempts: int) -> None:
        heapq.heappush(self._heap, (retry_at, feed, attempts))

    def finish(self, feed: str, next_allowed_at: float) -> None:
        self.waiting -= 1
        self._requests[feed].popleft()
        if self._requests[feed]:
            heapq.heappush(self._heap, (next_allowed_at, feed, 0))
        else:
            del self._requests[feed]
            self._free_at[feed] = next_allowed_at


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, timeout and retry policy for calling feeds.

    Attributes:
        min_interval: minimum seconds between the starts of consecutive calls to a feed.
        timeout: seconds to wait for a response.
        attempts: maximum attempts per request; only calls with no response, a 429 or a 5xx are retried.
        backoff: seconds before the first retry, doubling with each subsequent retry.
        max_in_flight: maximum number of feeds a task calls concurrently, which also bounds the responses in memory.
        max_pause: maximum seconds to wait when honoring a feed's ``Retry-After`` header.
    """

    min_interval: float = 0.3
    timeout: float = 10.0
    attempts: int = 3
    backoff: float = 1.0
    max_in_flight: int = 8
    max_pause: float = 300.0

    def __post_init__(self) -> None:
        if min(self.attempts, self.max_in_flight) < 1:
            raise ValueError(
                "a policy needs at least one attempt and one call in flight"
            )

    def call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Execute a task's requests, yielding each call's log row to Spark immediately as a single-row batch."""
        return (
            pa.RecordBatch.from_pylist([call], CALL_LOG_SCHEMA)
            for call, _ in self.calls(batches)
        )

    def calls(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, bool]]:
        """Yield each call's log row as it completes, and whether it was the request's final attempt.

        Feeds are called in order of due time. A feed that is slow, throttled or backing off does not block the others.
        """
        rows = (row for batch in batches for row in batch.to_pylist())
        # Delay each feed's first call too: this task may be a retry of one that has just called the feed.
        queue = _RequestScheduler(time.monotonic() + self.min_interval)
        in_flight: dict[Future, int] = {}
        with ThreadPoolExecutor(self.max_in_flight) as pool:
            while True:
                for row in islice(rows, _LOOKAHEAD - queue.waiting):
                    queue.add(row)
                if not queue.waiting:
                    return
                while (
                    len(in_flight) < self.max_in_flight and queue.seconds_to_next() == 0
                ):
                    row, previous_attempts = queue.take()
                    in_flight[pool.submit(self._call, row)] = previous_attempts + 1
                if not in_flight:
                    time.sleep(queue.seconds_to_next())
                    continue
                wait_timeout = (
                    queue.seconds_to_next()
                    if len(in_flight) < self.max_in_flight
                    else None
                )
                for future in wait(in_flight, wait_timeout, FIRST_COMPLETED).done:
                    call, started_at, next_allowed_at = future.result()
                    yield call, self._settle(
                        queue, call, started_at, next_allowed_at, in_flight.pop(future)
                    )

    def _settle(
        self,
        queue: _RequestScheduler,
        call: dict,
        started_at: float,
        next_allowed_at: float,
        attempts: int,
    ) -> bool:
        """Schedule a retry or mark the request as finished. Return True if this was its final attempt."""
        status, feed = call["status"], call["base_url"]
        if attempts < self.attempts and (
            status is None or status == 429 or status >= 500
        ):
            queue.retry(
                feed,
                max(next_allowed_at, started_at + self.backoff * 2 ** (attempts - 1)),
                attempts,
            )
            return False
        queue.finish(feed, next_allowed_at)
        return True

    def _call(self, row: dict) -> tuple[dict, float, float]:
        """Make one call and return its log row, its start time and the earliest time its feed may be called again."""
        epoch_micros = time.time_ns() // 1000
        started_at = time.monotonic()
        status, body, retry_after = self._get(row["base_url"] + row["request"])
        call = {
            **row,
            "response_id": epoch_micros,
            "fetched_at": epoch_micros,
            "status": status,
            "body": body,
        }
        return (
            call,
            started_at,
            max(
                started_at + self.min_interval,
                time.monotonic() + min(retry_after, self.max_pause),
            ),
        )

    def _get(self, url: str) -> tuple[int | None, str | None, float]:
        """GET a URL and return the status (None if no response), body (None unless UTF-8) and ``Retry-After`` delay."""
        retry_after = 0.0
        try:
            try:
                response = urlopen(url, timeout=self.timeout)
            except HTTPError as http_error:
                response, retry_after = http_error, _parse_retry_after(
                    (http_error.headers or {}).get("Retry-After", "")
                )
            with response:
                # Non-HTTP URLs, such as file URLs, have no status code.
                status = response.status or 200
                content = response.read()
        except (OSError, HTTPException):
            return None, None, retry_after
        try:
            return status, content.decode("utf-8"), retry_after
        except UnicodeDecodeError:
            return status, None, retry_after


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds. Return 0 if it is invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        return (
            mktime_tz(date) - time.time()
            if (date := parsedate_tz(retry_after))
            else 0.0
        )
    except (ValueError, OverflowError):
        return 0.0
