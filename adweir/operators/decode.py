"""Decoders that convert messages, API responses, CSV files and database rows to a common schema.

Each record has the columns of a field list, followed by the `LINEAGE_SCHEMA` columns identifying
its source and a `reason` that is null unless the record is rejected. Input that cannot be loaded
is emitted as a rejected record rather than dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweir.functions.delimited import (
    drop_first_line,
    csv_cells,
    extract_csv_records,
    has_byte_order_mark,
    parse_header_names,
    text_lines,
    strip_byte_order_mark,
)
from adweir.functions.json_text import (
    preserve_number_literals,
    lenient_to_strict,
    parse_array_elements,
    parse_with_checksum,
    unwrap_verified_value,
    decode_utf8,
)
from adweir.functions.times import get_load_timestamp
from adweir.functions.typed import is_lossless_cast, format_as_string
from adweir.operators.json_records import (
    conform_objects,
    cast_text_fields,
    evaluate_once,
    deduplicate_json_keys,
    parse_lenient,
    parse_strict,
)
from adweir.schema import COLUMN_OF_FIELD, FieldList
from adweir.sources.files import DEFAULT_CHARSET
from adweir.sources.pieces import get_record_offset
from adweir.sources.topics import ATTRS_TYPE

# SourceSystem label assigned to each feed at load time. CSV records supply their own.
API_LABEL = "CPAX_API"
MESSAGE_LABEL = "ADAX_EVENTS"
DATABASE_LABEL = "CloudSQL-DistrictM"

# Field names for positional mapping of CSV columns.
CSV_LAYOUT = (
    "SourceSystem",
    "LastUpdatedTime",
    "Date",
    "SiteTag",
    "Salesperson",
    "SalespersonId",
    "Impressions",
    "Clicks",
    "Revenue",
    "Type",
)
# Alternative header names used by some source systems, mapped to field names.
HEADER_ALIASES = {"Ad Unit": "SiteTag", "Rep": "Salesperson", "Rep No": "SalespersonId"}

# `position` is the record's 1-based index in its input, or null if the input is validated as a whole.
LINEAGE_SCHEMA = (
    "input_id bigint, input_name string, position bigint, delivered_at timestamp_ntz, "
    f"attrs {ATTRS_TYPE}, content binary"
)

_METADATA_SCHEMA = (
    f"event_time timestamp_ntz, {LINEAGE_SCHEMA}, bad_field string, reason string"
)
_LOADER_ASSIGNED_FIELDS = ("LastUpdatedTime", "event_time")


def decode_messages(
    messages: DataFrame,
    fields: FieldList,
    label: str = MESSAGE_LABEL,
    *,
    lenient: bool = False,
) -> DataFrame:
    """Decode each delivered message into a record. The payload must be one UTF-8 JSON object."""
    payload_fields = fields.without("SourceSystem", *_LOADER_ASSIGNED_FIELDS)
    text = decode_utf8(F.col("payload"))
    if lenient:
        parsed = parse_lenient(messages, text, payload_fields.names)
    else:
        parsed = parse_strict(messages, text)
    return _conform_to_record_schema(
        conform_objects(parsed, payload_fields),
        fields,
        SourceSystem=F.lit(label),
        event_time=F.col("publish_time"),
        input_id=F.col("message_id"),
        content=F.col("payload"),
        reason=_get_json_rejection_reason(),
    )


def explode_responses(
    responses: DataFrame, text: Column | None = None, *, numbers_as_written: bool = True
) -> DataFrame:
    """Explode each valid response into one row per array element, with `position` and `parsed`.

    A response is valid if its status is 2xx and its `text` (the body by default) is one strict JSON
    array. An invalid response yields one row with the reason in `failure`. Only that row keeps `body`.
    """
    text = decode_utf8(F.col("body")) if text is None else text
    status = F.col("status_code")
    is_ok = status.between(200, 299)
    with_text = responses.withColumn("_text", F.when(is_ok, text))
    if numbers_as_written:
        with_text = with_text.withColumn(
            "_text", preserve_number_literals(F.col("_text"))
        )
    parsed = evaluate_once(with_text, "_elements", parse_array_elements(F.col("_text")))
    non_array_text = F.when(~F.col("_text").rlike(r"\A[ \t\r\n]*+\["), F.col("_text"))
    failure = (
        F.when(status.isNull(), "no_answer")
        .when(~is_ok, "http_error")
        .when(F.col("_elements").isNotNull(), None)
        .when(
            unwrap_verified_value(
                parse_with_checksum(non_array_text), non_array_text
            ).isNull(),
            "malformed_json",
        )
        .otherwise("not_array")
    )
    body = F.when(F.col("_elements").isNull(), F.col("body").cast("string"))
    validated = parsed.withColumns({"failure": failure, "body": body}).drop("_text")
    return (
        validated.select(
            "*", F.posexplode_outer("_elements").alias("position", "parsed")
        )
        .drop("_elements")
        .filter(F.col("failure").isNotNull() | F.col("position").isNotNull())
        .withColumn("position", F.col("position").cast("bigint") + 1)
    )


def decode_responses(
    responses: DataFrame,
    fields: FieldList,
    label: str = API_LABEL,
    *,
    lenient: bool = False,
) -> DataFrame:
    """Return one record per array element, and one rejected record per invalid response."""
    payload_fields = fields.without("SourceSystem", *_LOADER_ASSIGNED_FIELDS)
    if lenient:
        text = lenient_to_strict(decode_utf8(F.col("body")))
        elements = deduplicate_json_keys(
            explode_responses(responses, text), payload_fields.names
        )
    else:
        elements = explode_responses(responses)
    reason = F.coalesce("failure", _get_json_rejection_reason())
    return _conform_to_record_schema(
        conform_objects(elements, payload_fields),
        fields,
        SourceSystem=F.lit(label),
        event_time=F.col("fetched_at"),
        input_id=F.col("response_id"),
        input_name=F.col("request_url"),
        content=F.when(
            reason.isNotNull(), F.coalesce("body", F.to_json("parsed"))
        ).cast("binary"),
        reason=reason,
    )


def extract_file_records(charset: str = DEFAULT_CHARSET) -> Column:
    """Extract the CSV records from `file_bytes`, always skipping the first line."""
    return extract_csv_records(drop_first_line(F.decode("file_bytes", charset)))


def split_csv(files: DataFrame, charset: str = DEFAULT_CHARSET) -> DataFrame:
    """Explode each file or split into one row per record, with `position`, `record` and `cells`.

    A file with null bytes, which is how `split_files` marks corruption, yields one row of nulls.
    """
    return (
        files.withColumn("_damaged", F.col("file_bytes").isNull())
        .select(
            "*",
            F.posexplode_outer(extract_file_records(charset)).alias(
                "position", "record"
            ),
        )
        .filter(F.col("_damaged") | F.col("position").isNotNull())
        .drop("file_bytes", "_damaged")
        .withColumn("position", get_record_offset(files) + F.col("position") + 1)
        .transform(evaluate_once, "cells", csv_cells(F.col("record")))
    )


def decode_csv(
    files: DataFrame,
    fields: FieldList,
    layout: Sequence[str] = CSV_LAYOUT,
    charset: str = DEFAULT_CHARSET,
) -> DataFrame:
    """Decode CSV records, mapping cells to `layout` by position and ignoring the header."""
    cell_indices = {name: F.lit(index) for index, name in enumerate(layout)}
    return _map_cells_to_fields(
        split_csv(files, charset), fields, cell_indices, F.lit(len(layout))
    )


def decode_csv_by_header(
    files: DataFrame,
    fields: FieldList,
    layout: Sequence[str] = CSV_LAYOUT,
    charset: str = DEFAULT_CHARSET,
    aliases: Mapping[str, str] = HEADER_ALIASES,
) -> DataFrame:
    """Decode CSV records like `decode_csv`, but using each file's header and byte-order mark.

    Columns are matched by name or `aliases`, case-insensitively and in any order. For duplicate
    names the first column is used; unknown columns are dropped and missing ones are null. Cells are
    mapped by position if the header has as many columns as `layout` and all recognized names are in
    their expected positions. They are also mapped by position if the first line has no recognized
    names, in which case it is read as data. Files with a byte-order mark are decoded as UTF-8.
    """
    content = F.col("file_bytes")
    utf8_text = F.when(
        has_byte_order_mark(content), decode_utf8(strip_byte_order_mark(content))
    )
    with_text = files.withColumn(
        "_text", F.coalesce(utf8_text, F.decode(content, charset))
    )

    text = F.col("_text")
    header_names = F.col("_names")
    header_to_field = {name: name for name in {*layout, *fields.names}} | dict(aliases)
    field_lookup = F.create_map(
        *(
            F.lit(x)
            for header, field in header_to_field.items()
            for x in (header.lower(), field)
        )
    )
    with_headers = with_text.withColumn(
        "_names", F.transform(parse_header_names(text), lambda name: field_lookup[name])
    )

    default_order = F.lit(list(layout))
    has_header = F.exists(header_names, lambda name: name.isNotNull())
    is_reordered = F.array_contains(
        F.zip_with(header_names, default_order, lambda a, b: a != b), True
    )
    match_by_name = has_header & ((F.size(header_names) != len(layout)) | is_reordered)
    # Every split starts with the file's first line, so only the first split may treat it as data.
    is_first_split = get_record_offset(files) == 0
    text_with_header = F.when(
        ~has_header & is_first_split, F.concat(F.lit("\n"), text)
    ).otherwise(text)
    normalized = with_headers.withColumns(
        {
            "file_bytes": text_with_header.cast("binary"),
            "records_before": get_record_offset(files)
            + (~has_header & ~is_first_split).cast("int"),
            "_order": F.when(match_by_name, header_names).otherwise(default_order),
        }
    )
    cell_indices = {
        name: F.array_position("_order", name).cast("int") - 1 for name in fields.names
    }
    return _map_cells_to_fields(
        split_csv(normalized.drop("_text"), "UTF-8"),
        fields,
        cell_indices,
        F.size("_order"),
    )


def decode_database_rows(
    rows: DataFrame,
    fields: FieldList,
    label: str = DATABASE_LABEL,
    *,
    clock: datetime | None = None,
    column_of_field: Mapping[str, str] = COLUMN_OF_FIELD,
) -> DataFrame:
    """Decode each typed row into a record, using the load timestamp as its event time.

    Columns may use either their database name or their field name. A column that cannot be cast
    losslessly to its field's type is validated value by value, like text input.
    """
    renamed = rows.withColumnsRenamed(
        {column: name for name, column in column_of_field.items()}
    )
    source_types = {column.name.lower(): column.dataType for column in renamed.schema}
    source_fields = [
        f
        for f in fields.without("SourceSystem", *_LOADER_ASSIGNED_FIELDS)
        if f.name.lower() in source_types
    ]
    lossy_fields = FieldList(
        tuple(
            f
            for f in source_fields
            if not is_lossless_cast(source_types[f.name.lower()], f.type)
        )
    )
    records = renamed.select(F.struct("*").alias("_row"))
    source_columns = {field.name: F.col("_row")[field.name] for field in source_fields}
    if lossy_fields.names:
        text_columns = {
            name: format_as_string(source_columns.pop(name), source_types[name.lower()])
            for name in lossy_fields.names
        }
        records = cast_text_fields(records, lossy_fields, text_columns)
        records = records.withColumn(
            "reason", F.when(F.col("bad_field").isNotNull(), "bad_value")
        )
    typed_columns = {
        name: column.cast(fields.struct[name].dataType)
        for name, column in source_columns.items()
    }
    metadata_columns = {
        "SourceSystem": F.lit(label),
        "event_time": get_load_timestamp(clock),
    }
    return _conform_to_record_schema(
        records, fields, **typed_columns, **metadata_columns
    )


def lines_to_messages(files: DataFrame, charset: str = DEFAULT_CHARSET) -> DataFrame:
    """Convert each line to a UTF-8 message with no attributes, without validating it as JSON."""
    lines = text_lines(F.decode("file_bytes", charset))
    return files.select("*", F.posexplode(lines).alias("index", "line")).select(
        "file_id",
        (get_record_offset(files) + F.col("index") + 1).alias("line_no"),
        F.col("arrived_at").alias("publish_time"),
        F.array().cast(ATTRS_TYPE).alias("attrs"),
        F.col("line").cast("binary").alias("payload"),
    )


def _map_cells_to_fields(
    records: DataFrame,
    fields: FieldList,
    cell_indices: Mapping[str, Column],
    expected_width: Column,
) -> DataFrame:
    # Leave misaligned cells unmapped, or a name could leak into a column that no template covers.
    has_expected_width = F.size("cells") == expected_width
    text_columns = {
        name: F.when(has_expected_width, F.get("cells", index))
        for name, index in cell_indices.items()
    }
    reason = (
        F.when(F.col("position").isNull(), "damaged_file")
        .when(~has_expected_width, "wrong_width")
        .when(F.col("bad_field").isNotNull(), "bad_value")
    )
    return _conform_to_record_schema(
        cast_text_fields(
            records, fields.without(*_LOADER_ASSIGNED_FIELDS), text_columns
        ),
        fields,
        event_time=F.col("arrived_at"),
        input_id=F.col("file_id"),
        input_name=F.col("file_name"),
        content=F.col("record").cast("binary"),
        reason=reason,
    )


def _get_json_rejection_reason() -> Column:
    return (
        F.when(F.col("parsed").isNull(), "malformed_json")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("bad_field").isNotNull(), "bad_value")
    )


def _conform_to_record_schema(
    rows: DataFrame, fields: FieldList, **columns: Column
) -> DataFrame:
    data_fields = fields.without("event_time")
    metadata_schema = StructType.fromDDL(_METADATA_SCHEMA)
    data_fields.require_unlike([*metadata_schema.names, "feed"])
    return rows.withColumns(columns).to(
        StructType([*data_fields.struct.toNullable(), *metadata_schema])
    )
