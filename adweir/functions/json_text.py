"""Parse JSON text into variant values in strict (RFC 8259) or lenient mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.functions.binding import bind

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED_PATTERN = r"'(?:[^'\\]++|\\.)*+'"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Captures the text before the next number outside a string, followed by the number itself.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
# Numbers that round-trip exactly through a variant, and numeric member values that might not.
_LOSSLESS_NUMBER_PATTERN = (
    r"(?:0|-?[1-9][0-9]{0,17}|-?[0-9]{1,18}\.[0-9]{0,5}[1-9])(?![0-9.eE])"
)
_LOSSY_MEMBER_PATTERN = rf":\s*+(?=[-0-9])(?!{_LOSSLESS_NUMBER_PATTERN})"
# Matches a string or unquoted word (including the colon for keys), or any other single character.
_LENIENT_TOKEN_PATTERN = rf"(?s)(?:{_STRING_PATTERN}|{_SINGLE_QUOTED_PATTERN}|[A-Za-z0-9_]++)(?:[ \t\r\n]*+:)?|."

# The parser rejects 1,000-digit numbers, 1,000 levels of nesting, and keys and strings that exceed
# these lengths.
_MIN_OVERSIZED_LENGTH = 1_000
_MAX_DEPTH_PER_LAYER = 900
_MAX_KEY_LENGTH = 50_000
_MAX_STRING_LENGTH = 20_000_000
_LONG_NUMBER_PATTERN = r"[-+.0-9eE]{1000}"
_NEXT_LONG_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|(?!{_LONG_NUMBER_PATTERN})[-+.0-9eE]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_STRING_OR_KEY_PATTERN = rf"(?s){_STRING_PATTERN}?(?:[ \t\r\n]*+:)?"
_VALID_STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UP_TO_BRACKET_PATTERN = rf'(?s)(?:[^"\[\]{{}}]++|{_STRING_PATTERN}?)*+[\[\]{{}}]?'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Rewrite steps that bring JSON within the parser limits. Written in SQL to keep plan building fast.
_QUOTE_LONG_NUMBERS_SQL = (
    f"""json -> regexp_replace(json, r'{_NEXT_LONG_NUMBER_PATTERN}', '$1"$2"')"""
)
_SHORTEN_STRINGS_SQL = rf"""
json -> array_join(transform(regexp_extract_all(json, r'{_STRING_OR_KEY_PATTERN}|[^"]++', 0), token -> CASE
    WHEN octet_length(token) <= if(endswith(token, ':'), {_MAX_KEY_LENGTH}, {_MAX_STRING_LENGTH})
      OR token NOT RLIKE r'{_VALID_STRING_PATTERN}' THEN token
    WHEN endswith(token, ':') THEN '"' || sha2(btrim(token, ': \t\r\n'), 256) || '":'
    ELSE '[]' END), '')
"""
_INDEX_SEGMENTS_SQL = f"""
json -> transform(regexp_extract_all(json, r'{_UP_TO_BRACKET_PATTERN}', 0), (text, n) ->
    named_struct('text', text, 'n', n, 'opens', right(text, 1) IN ('[', '{{')))
"""
# Each segment ends in a bracket, so its depth can be derived from the preceding bracket counts.
# Sorting by layer moves each deeply nested value to the end, where it is still validated,
# and leaves a `[]` placeholder.
_HOIST_NESTED_VALUES_SQL = """
stretches -> array_join(sort_array(concat(
    flatten(transform(filter(stretches, s -> s.opens), (s, opened) -> array(
        (floor((2 * opened - s.n) / {levels}), 2 * s.n,
         left(s.text, length(s.text) - 1) || if((2 * opened - s.n + 1) % {levels} = 0, '[]', '')),
        (floor((2 * opened - s.n + 1) / {levels}), 2 * s.n + 1,
         if((2 * opened - s.n + 1) % {levels} = 0, ',', '') || right(s.text, 1))))),
    transform(filter(stretches, s -> NOT s.opens), (s, closed) ->
        (floor((s.n - 2 * closed) / {levels}), 2 * s.n, s.text AS col3))
)).col3, '')
""".format(levels=_MAX_DEPTH_PER_LAYER)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def preserve_number_literals(text: Column) -> Column:
    """Quote numbers when parsing could alter a literal such as 1.50, 1E3 or -0.

    Valid JSON stays valid and invalid JSON stays invalid. Most inputs skip the rewrite.
    """
    quoted = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return F.when(text.rlike(_LOSSY_MEMBER_PATTERN), quoted).otherwise(text)


def parse_with_checksum(text: Column) -> Column:
    """Parse `[text, checksum]`, using a hash of `text` as the checksum; see `unwrap_verified_value`."""
    values = F.concat(text, F.lit(","), F.xxhash64(text).cast("string"))
    may_exceed_limits = F.octet_length(text) >= _MIN_OVERSIZED_LENGTH
    values = F.when(may_exceed_limits, _fit_to_parser_limits(values)).otherwise(values)
    return F.try_parse_json(F.concat(F.lit("["), values, F.lit("]")))


def parse_array_elements(text: Column) -> Column:
    """Return the elements of `text` if it is a single JSON array without duplicate keys, else null.

    Each element is parsed as a separate variant, so the array may exceed the variant size limit.
    """

    def try_parse(values: Column) -> Column:
        wrapped = F.concat(F.lit("["), values, F.lit("]]"))
        return bind(
            F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
            unwrap_verified_elements,
        )

    def unwrap_verified_elements(parsed: Column) -> Column:
        checksum_matches = F.get(F.get(parsed, 1), 0).try_cast("bigint") == F.xxhash64(
            text
        )
        json_null = F.parse_json(F.lit("null"))
        return F.when(
            checksum_matches,
            F.transform(parsed[0], lambda value: F.coalesce(value, json_null)),
        )

    values = F.concat(text, F.lit(",["), F.xxhash64(text).cast("string"))
    may_exceed_limits = F.octet_length(text) >= _MIN_OVERSIZED_LENGTH
    return F.coalesce(
        try_parse(values),
        F.when(may_exceed_limits, try_parse(_fit_to_parser_limits(values))),
    )


def unwrap_verified_value(parsed: Column, text: Column) -> Column:
    """Return the parsed value if `text` is a single JSON value without duplicate keys, else null.

    Spark's parser stops after the first value and ignores trailing content. The checksum is the
    second array element only if `text` has no trailing content.
    """
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(checksum_matches, F.variant_get(parsed, "$[0]", "variant"))


def value_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_name = F.schema_of_variant(value)
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("OBJECT"), "object")
        .when(value.isNotNull(), "number")
    )


def lenient_to_strict(text: Column) -> Column:
    """Rewrite unquoted keys, single quotes and duplicate keys as strict JSON; other errors remain.

    Each key is prefixed with its ten-digit token position, which `select_last_members` strips.
    """

    def rewrite_token(token: Column, position: Column) -> Column:
        key = _to_json_string_body(F.regexp_replace(token, r"[ \t\r\n]*+:\z", ""))
        prefix = F.lpad(position.cast("string"), 10, "0")
        return (
            F.when(F.length(token) == 1, token)
            .when(token.endswith(":"), F.concat(F.lit('"'), prefix, key, F.lit('":')))
            .when(
                token.startswith("'"),
                F.concat(F.lit('"'), _to_json_string_body(token), F.lit('"')),
            )
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(text, F.lit(_LENIENT_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, rewrite_token), "")


def select_last_members(value: Column, names: Sequence[str]) -> Column:
    """Select `names` from a parsed `lenient_to_strict` object, keeping the last value per key."""
    entries = F.map_entries(value.try_cast("map<string,variant>"))

    def get_last_value(name: str) -> Column:
        matches = F.filter(
            entries, lambda entry: F.substr(entry["key"], F.lit(11)) == name
        )
        return F.try_element_at(matches, F.lit(-1))["value"].alias(name)

    members = F.to_variant_object(F.struct(*map(get_last_value, names)))
    return F.when(entries.isNotNull(), members).otherwise(value)


def _fit_to_parser_limits(values: Column) -> Column:
    """Rewrite JSON values that exceed the parser's size limits.

    Valid JSON stays valid and invalid JSON stays invalid. Oversized numbers are quoted, oversized
    keys are hashed, and strings over 20 MB become `[]`, which fails validation for every field.
    """
    result = F.array(values)
    for step in (
        _QUOTE_LONG_NUMBERS_SQL,
        _SHORTEN_STRINGS_SQL,
        _INDEX_SEGMENTS_SQL,
        _HOIST_NESTED_VALUES_SQL,
    ):
        result = F.call_function("transform", result, F.expr(step))
    return result[0]


def _to_json_string_body(token: Column) -> Column:
    """Convert an unquoted, single-quoted or double-quoted token to the body of a JSON string."""
    inner = token.substr(F.lit(2), F.length(token) - 2)
    unescaped = F.regexp_replace(inner, r"\G((?:[^\\]++|\\[^'])*+)\\'", "$1'")
    escaped = F.regexp_replace(unescaped, r'\G((?:[^"\\]++|\\.)*+)"', r'$1\\"')
    body = F.when(token.startswith("'"), escaped).when(token.startswith('"'), inner)
    return body.otherwise(token)
