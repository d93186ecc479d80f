"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

START = datetime(2024, 1, 31, 22)
CSV_HEADER = (
    b"SourceSystem,LastUpdatedTime,Date,SiteTag,Salesperson,SalespersonId,"
    b"Impressions,Clicks,Revenue,Type\n"
)

_TIMESTAMP_TYPE = pa.timestamp("us")
_FILE_COLUMNS = {
    "file_id": pa.int64(),
    "file_name": pa.string(),
    "arrived_at": _TIMESTAMP_TYPE,
    "file_bytes": pa.binary(),
}


def _make_record_columns(revenue_type, click_count_type):
    return {
        "site_tag": pa.string(),
        "ad_type": pa.string(),
        "products": pa.string(),
        "last_updated_time": _TIMESTAMP_TYPE,
        "source_system": pa.string(),
        "impressions": pa.int64(),
        "revenue": revenue_type,
        "salesperson": pa.string(),
        "salesperson_id": pa.string(),
        "click_count": click_count_type,
        "report_date": pa.string(),
    }


_PARTNER_COLUMNS = {
    "row_id": pa.int64(),
    **_make_record_columns(pa.decimal128(18, 4), pa.int32()),
    "remarks": pa.string(),
}
SCHEMAS = {
    "api_responses": {
        "response_id": pa.int64(),
        "request_url": pa.string(),
        "fetched_at": _TIMESTAMP_TYPE,
        "status_code": pa.int32(),
        "body": pa.string(),
    },
    "bus_messages": {
        "message_id": pa.int64(),
        "publish_time": _TIMESTAMP_TYPE,
        "delivered_at": _TIMESTAMP_TYPE,
        "attrs": pa.list_(
            pa.struct({"attr_name": pa.string(), "attr_value": pa.string()})
        ),
        "payload": pa.binary(),
    },
    "csv_files": _FILE_COLUMNS,
    "csv_archives": _FILE_COLUMNS,
    "csv_exports": _FILE_COLUMNS,
    "relay_files": _FILE_COLUMNS,
    "account_notes": {"note_id": pa.int64(), "note_text": pa.string()},
    "partner_rows": _PARTNER_COLUMNS,
    "partner_rows_prior": _PARTNER_COLUMNS,
    "ad_history": {
        "insert_id": pa.int64(),
        **_make_record_columns(pa.decimal128(38, 9), pa.int64()),
        "event_time": _TIMESTAMP_TYPE,
    },
    "tag_count_log": {
        "site_tag": pa.string(),
        "tag_count": pa.int64(),
        "last_updated_timestamp": _TIMESTAMP_TYPE,
    },
}


class Tables:
    """A folder of Parquet input tables, readable as lists of dicts or through DuckDB."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_data_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def from_arrow(spark, table):
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_df(spark, name, rows):
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    return from_arrow(spark, make_arrow_table(name, rows))


def make_message(message_id, payload, published=0, delivered=None, producer=None):
    """Build a bus_messages row. Dict payloads are serialized to JSON; text is encoded as is."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "message_id": message_id,
        "publish_time": timestamp_at(published),
        "delivered_at": timestamp_at(published if delivered is None else delivered),
        "attrs": [{"attr_name": "producer", "attr_value": producer}],
        "payload": text.encode() if isinstance(text, str) else text,
    }


def make_file_row(file_id, content, name="delivery.csv", arrived=0):
    return {
        "file_id": file_id,
        "file_name": name,
        "arrived_at": timestamp_at(arrived),
        "file_bytes": content,
    }


class ParquetStreamFolder:
    """A streaming source folder that tests append to one Parquet file at a time."""

    def __init__(self, spark, folder: Path, name):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.schema = make_df(spark, name, []).schema
        folder.mkdir()

    def add(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.name, rows), self.folder / f"{file_index}.parquet"
        )
        return self.stream()

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


@contextmanager
def crash_before(target, method):
    """Simulate a job crash when the method is called, and assert that the block raises it."""
    with (
        mock.patch.object(
            target, method, side_effect=RuntimeError("killed for the test")
        ),
        pytest.raises(Exception, match="killed for the test"),
    ):
        yield


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(df, expected):
    """Assert that the rows match in any order, including duplicates.

    Floats are compared with a rounding tolerance; all other values must be equal.
    """
    expected = list(expected)
    if expected:
        assert sorted(df.columns) == sorted(expected[0])
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_sort_key
    )
    expected_rows = sorted(
        (tuple(row[name] for name in df.columns) for row in expected), key=_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(map(_values_match, got, want)), f"got {got}, expected {want}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]
