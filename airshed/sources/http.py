"""Run a DataFrame of HTTP requests on the executors to produce a DataFrame of responses."""

from __future__ import annotations

import itertools
import json
import re
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OK = 200
RATE_LIMITED = 429
FIRST_SERVER_ERROR = 500
ACCESS_DENIED = (401, 403)

# A Retry-After header is usable if it matches this pattern; otherwise the default wait applies.
RETRY_AFTER_PATTERN = "[0-9]{1,9}"
DEFAULT_WAIT_SECONDS = 10

_ATTEMPT_COLUMNS = (
    "attempt int, fetched_at timestamp, status int, retry_after string, body string"
)

# Response bodies can be large, so the Python worker emits them in small batches.
_ATTEMPTS_PER_BATCH = 64


class RateLimitError(RuntimeError):
    """The retry delay exceeds the maximum wait. Rerun the job later to resume."""


@dataclass(frozen=True)
class HttpResponse:
    """The result of one request attempt. The status is ``None`` if the service was unreachable."""

    status: int | None
    body: str | None = None
    retry_after: str | None = None

    def document(self) -> dict | None:
        """Return the parsed body of a 200 response if it is a JSON object, otherwise ``None``."""
        if self.status != OK or self.body is None:
            return None
        try:
            parsed = json.loads(self.body)
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None


# Sends a single request, given an endpoint and its query parameters.
SendRequest = Callable[[str, Mapping[str, str]], HttpResponse]


@contextmanager
def open_connection(service: Service) -> Iterator[SendRequest]:
    """Open a keep-alive HTTP session and yield a send function. Requires ``requests``."""
    import requests

    with requests.Session() as session:
        session.headers.update(service.headers)

        def send(endpoint: str, params: Mapping[str, str]) -> HttpResponse:
            url = f"{service.base_url.rstrip('/')}/{endpoint}"
            try:
                response = session.get(
                    url, params=params, timeout=service.timeout_seconds
                )
            except requests.RequestException as error:
                if isinstance(error, ValueError):
                    # A malformed URL or header is not retryable.
                    raise
                return HttpResponse(None)
            body = response.content.decode(errors="replace")
            return HttpResponse(
                response.status_code, body, response.headers.get("Retry-After")
            )

        yield send


@dataclass(frozen=True)
class Service:
    """Connection, rate limit and retry settings for an HTTP service.

    Attributes:
        base_url: URL prefix for all endpoints.
        headers: Headers sent with every request. Never exposed in columns, query plans or logs.
        requests_per_second: Job-wide rate limit, divided equally among the connections.
        connections: Number of tasks that send requests concurrently.
        timeout_seconds: Timeout for a single attempt.
        max_attempts: Maximum attempts per request in one run, after which it is left for later.
        max_wait_seconds: Maximum retry delay. A rate limit that requires more fails the job.
        optional: Skip the request instead of failing when ``max_wait_seconds`` is exceeded.
        fatal_statuses: Status codes that fail the job, because they would affect every request.
        connect: Connection factory, called once per task.
        sleep: Function that sleeps for the given number of seconds.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    requests_per_second: float = 1.0
    connections: int = 8
    timeout_seconds: float = 30.0
    max_attempts: int = 10
    max_wait_seconds: float = 3600.0
    optional: bool = False
    fatal_statuses: Collection[int] = ACCESS_DENIED
    connect: Callable[[Service], AbstractContextManager[SendRequest]] = open_connection
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if min(self.requests_per_second, self.connections, self.max_attempts) <= 0:
            raise ValueError(
                "the request rate, connections and attempts must be positive"
            )


def build_air_quality_service(
    base_url: str, api_key: str, **settings: object
) -> Service:
    """Configure the air-quality service, which requires an API key."""
    if not api_key:
        raise ValueError("the data service needs an API key")
    return Service(base_url, {"X-API-Key": api_key}, **settings)


def build_geocoding_service(
    base_url: str, user_agent: str, **settings: object
) -> Service:
    """Configure a reverse geocoder with conservative limits and non-fatal request failures."""
    defaults = {
        "connections": 1,
        "timeout_seconds": 20.0,
        "max_attempts": 3,
        "fatal_statuses": (),
    }
    return Service(
        base_url, {"User-Agent": user_agent}, optional=True, **(defaults | settings)
    )


def fetch(requests: DataFrame, service: Service, page_step: int = 1) -> DataFrame:
    """Send the requests and return one row per attempt, including failed attempts.

    ``requests`` has an ``endpoint`` and a ``parameters`` map; other columns are passed through.
    If there is a ``page`` column, pagination starts at that page and advances by ``page_step``
    until a page fails or is empty. Later attempts and pages get a higher ``response_id``.

    Every action on the result resends the requests, so write it out once and read it back.
    """
    passthrough_schema = requests.drop("endpoint", "parameters").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(_ATTEMPT_COLUMNS)]
    ).toNullable()
    fetch_fn = partial(_fetch_partition, service, page_step, to_arrow_schema(schema))
    return (
        requests.repartitionByRange(
            service.connections, *passthrough_schema.names, "endpoint"
        )
        .sortWithinPartitions(*passthrough_schema.names)
        .mapInArrow(fetch_fn, schema)
        .withColumn("response_id", monotonically_increasing_id())
    )


def _fetch_partition(
    service: Service,
    page_step: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with service.connect(service) as send:
        client = _RateLimitedClient(service, send)
        requests = (request for batch in batches for request in batch.to_pylist())
        attempts = (
            row for request in requests for row in client.follow(request, page_step)
        )
        while rows := list(itertools.islice(attempts, _ATTEMPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)


class _RateLimitedClient:
    """Per-task HTTP client that handles rate limiting, retries and pagination."""

    def __init__(self, service: Service, send: SendRequest) -> None:
        self._service = service
        self._send = send
        self._interval = service.connections / service.requests_per_second
        self._ready_at = time.monotonic()

    def follow(self, request: dict, page_step: int) -> Iterator[dict]:
        while True:
            payload = yield from self._attempt(request)
            if "page" not in request or not (payload and payload.get("results")):
                return
            request = request | {"page": request["page"] + page_step}

    def _attempt(self, request: dict) -> Iterator[dict]:
        params = dict(request["parameters"] or ())
        if "page" in request:
            params["page"] = str(request["page"])
        for attempt in range(self._service.max_attempts):
            response = self._send_when_ready(request["endpoint"], params)
            if response.status in self._service.fatal_statuses:
                raise PermissionError(
                    f"status {response.status} from {request['endpoint']}"
                )
            yield {
                **request,
                **vars(response),
                "attempt": attempt,
                "fetched_at": datetime.now(UTC),
            }
            payload = response.document()
            delay = _get_retry_delay(response, attempt)
            if payload is not None or delay is None:
                return payload
            if delay > self._service.max_wait_seconds:
                if self._service.optional:
                    return None
                raise RateLimitError(
                    f"{request['endpoint']} asks for a pause of {delay} seconds"
                )
            self._ready_at = max(self._ready_at, time.monotonic() + delay)
        return None

    def _send_when_ready(
        self, endpoint: str, params: Mapping[str, str]
    ) -> HttpResponse:
        wait_seconds = self._ready_at - time.monotonic()
        if wait_seconds > 0:
            self._service.sleep(wait_seconds)
        self._ready_at = time.monotonic() + self._interval
        return self._send(endpoint, params)


def _get_retry_delay(response: HttpResponse, attempt: int) -> float | None:
    """Return the backoff in seconds after a failed attempt, or ``None`` if it is not retryable."""
    if response.status == RATE_LIMITED:
        retry_after_match = re.fullmatch(
            RETRY_AFTER_PATTERN, response.retry_after or ""
        )
        return int(retry_after_match[0]) if retry_after_match else DEFAULT_WAIT_SECONDS
    if response.status in (None, OK) or response.status >= FIRST_SERVER_ERROR:
        return min(2**attempt, DEFAULT_WAIT_SECONDS)
    return None
