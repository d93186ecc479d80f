"""Parse JSON text into typed columns defined by a field list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adweir.functions import json_text
from adweir.functions.typed import parse_as_type
from adweir.schema import Field, FieldList

_SITE_TAG_FIELDS = FieldList((Field("SiteTag", "STRING"),))


def evaluate_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column that downstream filters can read without re-evaluating its expression.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    does not push the filter below a generator, so `explode` acts as an optimization barrier.
    """
    return rows.select("*", F.explode(F.array(costly)).alias(name))


def parse_strict(
    rows: DataFrame, text: Column, *, numbers_as_written: bool = True
) -> DataFrame:
    """Parse `text` into a `parsed` column, null unless it is exactly one strict JSON value.

    With `numbers_as_written`, a number may be returned as a string to preserve its digits.
    """
    rows = rows.withColumn("_text", text)
    if numbers_as_written:
        rows = rows.withColumn(
            "_text", json_text.preserve_number_literals(F.col("_text"))
        )
    rows = rows.withColumn("_sealed", json_text.parse_with_checksum(F.col("_text")))
    value = json_text.unwrap_verified_value(F.col("_sealed"), F.col("_text"))
    return evaluate_once(rows, "parsed", value).drop("_text", "_sealed")


def parse_lenient(
    rows: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Parse like `parse_strict`, but allow unquoted keys, single quotes and duplicate keys.

    For objects, only the last occurrence of each key in `field_names` is kept.
    """
    return deduplicate_json_keys(
        parse_strict(rows, json_text.lenient_to_strict(text)), field_names
    )


def deduplicate_json_keys(
    parsed_df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Keep the last occurrence of each key in `field_names` where `parsed` is an object."""
    deduplicated = json_text.select_last_members(F.col("_all"), field_names)
    return evaluate_once(
        parsed_df.withColumnRenamed("parsed", "_all"), "parsed", deduplicated
    ).drop("_all")


def conform_objects(parsed_df: DataFrame, fields: FieldList) -> DataFrame:
    """Add a typed column per field from the top-level members of `parsed`, matched by exact name.

    Also adds `is_object`, and `bad_field` as in `cast_text_fields`.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in fields.names]
    )
    rows = evaluate_once(parsed_df, "_members", F.col("parsed").try_cast(string_schema))
    text_columns = {name: F.col("_members").getField(name) for name in fields.names}
    members = F.col("parsed").try_cast("map<string,variant>")
    # Arrays and objects also cast to string, so check the variant type if the text starts like one.
    is_nested = {
        name: (text.startswith("{") | text.startswith("["))
        & (F.schema_of_variant(members.getItem(name)) != "STRING")
        for name, text in text_columns.items()
    }
    rows = rows.withColumn("is_object", F.col("_members").isNotNull())
    return cast_text_fields(rows, fields, text_columns, is_nested).drop("_members")


def cast_text_fields(
    rows: DataFrame,
    fields: FieldList,
    text_columns: dict[str, Column],
    is_invalid: dict[str, Column] | None = None,
) -> DataFrame:
    """Cast each field's text to a typed column and record the first invalid field in `bad_field`.

    A value that cannot be cast becomes null and is a violation, as is a null in a required field.
    Empty strings become null for every type but STRING. Fields not in `text_columns` are null.
    """
    fields.require_unlike([*rows.columns, "bad_field"])
    typed_columns, violations = {}, []
    for field in fields:
        text = text_columns.get(field.name, F.lit(None).cast("string"))
        typed_columns[field.name] = parse_as_type(text, field.type)
        if is_invalid and field.type == "STRING":
            typed_columns[field.name] = F.when(
                text.isNotNull(), F.when(~is_invalid[field.name], text)
            )
        is_null = F.col(f"`{field.name}`").isNull()
        violations.append(
            F.when(is_null if field.required else is_null & (text != ""), field.name)
        )
    return evaluate_once(
        rows.withColumns(typed_columns), "bad_field", F.coalesce(*violations)
    )


def extract_site_tags(messages_df: DataFrame) -> DataFrame:
    """Replace each message's payload with its top-level `SiteTag`, null if missing or invalid."""
    parsed_df = parse_strict(messages_df, json_text.decode_utf8(F.col("payload")))
    tagged_df = conform_objects(parsed_df, _SITE_TAG_FIELDS)
    return tagged_df.select("message_id", "publish_time", "delivered_at", "SiteTag")


def get_tagged_deliveries(messages_df: DataFrame) -> DataFrame:
    """Apply `extract_site_tags` and keep only the messages that have a tag."""
    return extract_site_tags(messages_df).filter(F.col("SiteTag").isNotNull())
