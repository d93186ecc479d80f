"""Batch rows into requests limited by row count and bytes, per partition and without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from adweir.errors import ConfigError, ServiceError


@dataclass(frozen=True)
class RequestLimits:
    """Row and byte limits per request. A row larger than `max_bytes` gets its own request."""

    max_rows: int
    max_bytes: int

    def __post_init__(self) -> None:
        if not all(
            isinstance(limit, int) and limit > 0
            for limit in (self.max_rows, self.max_bytes)
        ):
            raise ConfigError("request caps must be positive integers")


class TableService(Protocol):
    """An open connection to a service that maps a table of strings to one of the same shape."""

    def transform(self, table: pa.Table) -> pa.Table: ...

    def close(self) -> None: ...


def pack_requests(df: DataFrame, row_bytes: Column, caps: RequestLimits) -> DataFrame:
    """Return one row per request, with a unique `request_id` and an array of its `rows`."""
    schema = StructType().add("request_id", "string").add("rows", ArrayType(df.schema))
    return df.withColumn("row_bytes", row_bytes).mapInArrow(
        partial(_pack_batches, caps), schema
    )


def transform_in_requests(
    df: DataFrame,
    columns: Sequence[str],
    connect: Callable[[], TableService],
    caps: RequestLimits,
    row_bytes: Column | None = None,
) -> DataFrame:
    """Transform the string `columns` through a service, adding `row_bytes` and `request_id`.

    Each task opens one connection and makes one call per request. The other columns never leave
    Spark. Task retries and every action on the result repeat the calls. `row_bytes` gives each
    row's size and defaults to the total byte length of `columns`.
    """
    if row_bytes is None:
        row_bytes = sum(
            F.zeroifnull(F.octet_length(name)).cast("bigint") for name in columns
        )
    sized_df = df.withColumn("row_bytes", row_bytes)
    schema = StructType(
        [*sized_df.schema.toNullable(), StructField("request_id", StringType())]
    )
    return sized_df.mapInArrow(
        partial(_call_service, list(columns), connect, caps), schema
    )


def split_into_requests(
    batches: Iterator[pa.RecordBatch], caps: RequestLimits
) -> Iterator[pa.Table]:
    """Greedily pack rows into non-empty requests within `caps`, using `row_bytes` as row size."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        byte_offsets = np.concatenate(
            [[0], np.cumsum(table["row_bytes"].to_numpy(), dtype=np.int64)]
        )
        start = 0
        while True:
            byte_limit_stop = (
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + caps.max_bytes, "right"
                    )
                )
                - 1
            )
            stop = min(max(byte_limit_stop, start + 1), start + caps.max_rows)
            if stop >= table.num_rows:
                break
            yield table.slice(start, stop - start)
            start = stop
        pending_batches = [
            chunk for chunk in table.slice(start).to_batches() if chunk.num_rows
        ]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _pack_batches(
    caps: RequestLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for request in split_into_requests(batches, caps):
        row_structs = (
            request.drop_columns("row_bytes").to_struct_array().combine_chunks()
        )
        packed_rows = pa.ListArray.from_arrays([0, len(row_structs)], row_structs)
        yield pa.record_batch({"request_id": [uuid.uuid4().hex], "rows": packed_rows})


def _call_service(
    columns: list[str],
    connect: Callable[[], TableService],
    caps: RequestLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    requests = split_into_requests(batches, caps)
    first_request = next(requests, None)
    if first_request is None:
        return
    with closing(connect()) as service:
        for request in chain([first_request], requests):
            response = service.transform(request.select(columns))
            if response.num_rows != request.num_rows:
                raise ServiceError(
                    f"sent {request.num_rows} rows but got {response.num_rows} back"
                )
            for name in columns:
                index = request.schema.get_field_index(name)
                request = request.set_column(
                    index, name, response[name].cast(request[name].type)
                )
            request_id = pa.repeat(uuid.uuid4().hex, request.num_rows)
            yield from request.append_column("request_id", request_id).to_batches()
