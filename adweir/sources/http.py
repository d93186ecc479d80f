"""HTTP source that fetches report URLs on the executors."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "response_id bigint, request_url string, fetched_at timestamp_ntz, status_code int, body binary"

_TIMEOUT_SECONDS = 60
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "request_url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status_code": pa.int32(),
        "body": pa.binary(),
    }
)


@dataclass(frozen=True)
class Request:
    """An HTTP request: GET by default, or POST if it has a body."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    request_id: int | None = None
    body: bytes | None = field(default=None, repr=False)


@dataclass(frozen=True)
class Response:
    status: int
    body: bytes = field(repr=False)


# Sends one request, and raises OSError if no response is received.
Transport = Callable[[Request], Response]


def urllib_transport(request: Request) -> Response:
    """Send a request with urllib. Its headers are not forwarded on redirects."""
    try:
        http_request = urllib.request.Request(request.url, request.body)
        for name, value in request.headers.items():
            http_request.add_unredirected_header(name, value)
        with urllib.request.urlopen(http_request, timeout=_TIMEOUT_SECONDS) as response:
            return Response(response.status or 200, response.read())
    except urllib.error.HTTPError as http_error:
        with http_error:
            return Response(http_error.code, http_error.read())
    except (http.client.HTTPException, ValueError) as error:
        raise OSError(type(error).__name__) from error


def build_json_headers(api_key: str | None) -> dict[str, str]:
    return {"Content-Type": "application/json"} | (
        {"X-API-Key": api_key} if api_key else {}
    )


def fetch(
    requests_df: DataFrame,
    headers: Mapping[str, str],
    transport: Transport = urllib_transport,
    connections_per_task: int = 4,
) -> DataFrame:
    """GET each (`response_id`, `request_url`) once, without pagination or retries.

    Adds `fetched_at`, `status_code` and `body`; the last two are null if there was no response.
    Every action on the result resends the requests, so write it to a table before using it.
    """
    return requests_df.select("response_id", "request_url").mapInArrow(
        partial(_fetch_batches, dict(headers), transport, connections_per_task),
        RESPONSE_SCHEMA,
    )


def summarize_responses(responses_df: DataFrame) -> DataFrame:
    """Return each request's outcome, with the body size and SHA-256 for 2xx responses."""
    status = F.col("status_code")
    is_ok = status.between(200, 299)
    body = F.when(is_ok, F.col("body"))
    outcome = (
        F.when(is_ok, "ok").when(status.isNull(), "no_answer").otherwise("http_error")
    )
    return responses_df.select(
        "response_id",
        outcome.alias("outcome"),
        status,
        F.octet_length(body).cast("bigint").alias("body_bytes"),
        F.sha2(body, 256).alias("body_sha256"),
    )


@dataclass(frozen=True)
class HttpSource:
    """Fetches a list of report URLs, returning one response row per URL."""

    urls: Sequence[str]
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = urllib_transport

    def read(self, spark: SparkSession) -> DataFrame:
        requests_df = spark.createDataFrame(
            list(enumerate(self.urls)), "response_id bigint, request_url string"
        )
        return fetch(requests_df, self.headers, self.transport)


def _fetch_batches(
    headers: dict[str, str],
    transport: Transport,
    connections: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def fetch_row(row: dict) -> dict:
        try:
            response = transport(
                Request(row["request_url"], headers, row["response_id"])
            )
            response_fields = {"status_code": response.status, "body": response.body}
        except OSError:
            response_fields = {}
        return (
            row
            | response_fields
            | {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
        )

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for rows in batched(batch.to_pylist(), 4 * connections):
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_row, rows)), _RESPONSE_ARROW_SCHEMA
                )
