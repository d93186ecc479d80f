"""De-identification through a hosted service that stores templates and keys server-side."""

from __future__ import annotations

import json
import random
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.errors import ConfigError, ServiceError
from adweir.operators.requests import RequestLimits, transform_in_requests
from adweir.sources.http import Request, Transport, urllib_transport

MAX_REQUEST_BYTES = 524_000

# Request timeout, rate limiting and transient server errors.
_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class HostedTemplate:
    """A `Deidentifier` that posts `columns` to a service, `batch_size` rows at a time.

    The JSON request is `{"template", "inspect_template", "headers", "rows"}`, and the response is
    `{"rows"}` in the same order. For another protocol, pass a `transport` that adapts it.
    Multi-row requests never exceed `MAX_REQUEST_BYTES` when serialized. On transient failures, a
    request is sent up to `attempts` times, with exponential backoff from about `backoff_seconds`.
    """

    url: str
    template: str
    columns: Sequence[str]
    batch_size: int
    inspect_template: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = urllib_transport
    attempts: int = 6
    backoff_seconds: float = 1

    def __post_init__(self) -> None:
        if not self.template:
            raise ConfigError("a hosted service needs the name of a stored template")
        if self.attempts < 1:
            raise ConfigError("a request needs at least one attempt")
        RequestLimits(self.batch_size, MAX_REQUEST_BYTES)

    def __call__(self, rows: DataFrame) -> DataFrame:
        limits = RequestLimits(
            self.batch_size, MAX_REQUEST_BYTES - len(self.request_body([]))
        )
        # Each row is serialized as a JSON array plus a separating comma.
        row_bytes = F.octet_length(F.to_json(F.array(*self.columns))) + 1
        connect = partial(_Client, self)
        deidentified_df = transform_in_requests(
            rows, self.columns, connect, limits, row_bytes
        )
        return deidentified_df.drop("row_bytes", "request_id")

    def request_body(self, rows: Sequence[Sequence[str | None]]) -> bytes:
        body = {
            "template": self.template,
            "inspect_template": self.inspect_template,
            "headers": list(self.columns),
            "rows": rows,
        }
        return json.dumps(body, ensure_ascii=False, separators=(",", ":")).encode()

    def post(self, body: bytes) -> bytes:
        """Post `body` and return the response body. Transient failures get `attempts` tries."""
        for attempt in range(self.attempts):
            if attempt:
                # Add jitter so that tasks do not all retry at the same time.
                time.sleep(
                    self.backoff_seconds * 2**attempt * random.uniform(0.25, 0.75)
                )
            try:
                response = self.transport(Request(self.url, self.headers, body=body))
            except OSError:
                response = None
            if response and response.status not in _RETRYABLE_STATUS_CODES:
                break
        if response is None:
            raise ServiceError("the service did not answer")
        if not 200 <= response.status <= 299:
            raise ServiceError(f"the service answered with status {response.status}")
        return response.body


@dataclass(frozen=True)
class _Client:
    service: HostedTemplate

    def transform(self, table: pa.Table) -> pa.Table:
        service = self.service
        columns = table.column_names
        body = service.request_body(list(zip(*table.to_pydict().values())))
        rows = json.loads(service.post(body))["rows"]
        if any(len(row) != len(columns) for row in rows):
            raise ServiceError("the service answered with rows of another width")
        return pa.table(
            {name: [row[index] for row in rows] for index, name in enumerate(columns)}
        )

    def close(self) -> None:
        """Do nothing: the transport opens and closes a connection for each request."""
