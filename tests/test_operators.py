"""Test operators on small inputs. All names, keys and malformed text are synthetic."""

import json
import random
from contextlib import suppress
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.operators.components import connected_components
from adweir.operators.decode import (
    decode_database_rows,
    decode_messages,
    decode_responses,
    explode_responses,
)
from adweir.operators.deidentify import InspectionTemplate, Template
from adweir.operators.hosted import MAX_REQUEST_BYTES, HostedTemplate
from adweir.operators.json_records import get_tagged_deliveries
from adweir.operators.lookup import join_lookup
from adweir.operators.names import (
    extract_names_by_context,
    build_name_directory,
    redact_names,
)
from adweir.operators.requests import (
    RequestLimits,
    split_into_requests,
    transform_in_requests,
)
from adweir.schema import Field, FieldList
from adweir.session import default_settings
from adweir.sources.http import Response
from tests import brute_force as slow
from tests.awkward_tables import PAYLOADS
from tests.support import make_df, make_message, get_physical_plan, collect_rows, values


def generate_mutated_payloads(count):
    rng = random.Random(2)
    texts = [
        payload
        for payload in PAYLOADS
        if isinstance(payload, str) and "\\ud" not in payload
    ]
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            fragment = rng.choice([*"\"'\\,:{}[]0.-eE ", "", "", "10", "null"])
            text = text[:position] + fragment + text[position + rng.randint(0, 1) :]
        yield text


@pytest.mark.parametrize("lenient", [False, True])
def test_decoding_fuzzed_json_matches_python(spark, lenient):
    fields = FieldList.bundled("raw")
    deliveries = [
        make_message(index, text)
        for index, text in enumerate(generate_mutated_payloads(20_000))
    ]
    messages_df = make_df(spark, "bus_messages", deliveries).repartition(4)
    for row in collect_rows(decode_messages(messages_df, fields, lenient=lenient)):
        actual = row["reason"] or {n: row[n] for n in fields.names} | {
            "LastUpdatedTime": slow.RUN_CLOCK
        }
        assert actual == slow.message_record(deliveries[row["input_id"]], lenient), row[
            "content"
        ]


def test_payload_is_parsed_once_regardless_of_filters(spark):
    messages_df = make_df(spark, "bus_messages", [make_message(1, "{}")]).repartition(2)
    valid_df = decode_messages(messages_df, FieldList.bundled("raw")).filter(
        "reason IS NULL"
    )
    for result_df in (valid_df, get_tagged_deliveries(messages_df)):
        plan = get_physical_plan(result_df)
        assert (
            plan.count("parseJson") == 1
            and "Python" not in plan
            and "Arrow" not in plan
        )


def test_decode_accepts_any_field_name_except_reserved_columns(spark):
    messages_df = make_df(
        spark,
        "bus_messages",
        [make_message(1, {"Value": 1, "a.b c": "2", "a": {"b": 3}})],
    )
    fields = FieldList(
        (Field("Value", "STRING"), Field("a.b c", "INTEGER", required=True))
    )
    [row] = collect_rows(decode_messages(messages_df, fields))
    assert (row["Value"], row["a.b c"], row["reason"]) == ("1", 2, None)
    for name in ("Payload", "reason"):
        with pytest.raises(ConfigError, match="taken"):
            decode_messages(messages_df, FieldList((Field(name, "STRING"),)))


def get_request_sizes(row_sizes, limits, batch_rows=7):
    table = pa.table({"row_bytes": pa.array(row_sizes, pa.int32())})
    requests = split_into_requests(iter(table.to_batches(batch_rows)), limits)
    return [request["row_bytes"].to_pylist() for request in requests]


@settings(database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 15)),
    st.integers(1, 5),
    st.integers(1, 20),
    st.integers(1, 9),
)
def test_requests_preserve_all_rows_and_fill_to_limits(
    row_sizes, max_rows, max_bytes, batch_rows
):
    requests = get_request_sizes(
        row_sizes, RequestLimits(max_rows, max_bytes), batch_rows
    )
    assert sum(requests, []) == row_sizes
    for request in requests:
        assert 1 <= len(request) <= max_rows and (
            sum(request) <= max_bytes or len(request) == 1
        )
    for request, next_request in zip(requests, requests[1:]):
        assert len(request) == max_rows or sum(request) + next_request[0] > max_bytes


@pytest.mark.parametrize(
    "sizes, caps, lengths",
    [
        ([10] * 2500, RequestLimits(1000, 100_000), [1000, 1000, 500]),
        ([40_000] * 5, RequestLimits(1000, 100_000), [2, 2, 1]),
        ([1] * 100, RequestLimits(15, 524_000), [15] * 6 + [10]),
    ],
)
def test_request_lengths(sizes, caps, lengths):
    assert [len(request) for request in get_request_sizes(sizes, caps)] == lengths


@pytest.mark.parametrize("rows_lost", [0, 1])
def test_service_is_closed_on_success_and_row_count_mismatch(
    spark, tmp_path, rows_lost
):
    class FakeService:
        def __init__(self, log_path):
            self.log = log_path
            self.note("open")

        def note(self, event):
            with open(self.log, "a") as log_file:
                print(event, file=log_file)

        def transform(self, table):
            self.note(table.column_names)
            return table.slice(rows_lost)

        def close(self):
            self.note("close")

    df = (
        spark.range(0, 10, numPartitions=2)
        .filter("id < 5")
        .withColumn("text", F.lit("a"))
    )
    log_path = tmp_path / "log"
    result_df = transform_in_requests(
        df, ["text"], partial(FakeService, log_path), RequestLimits(3, 99)
    )
    with (
        pytest.raises(Exception, match="sent 3 rows but got 2")
        if rows_lost
        else suppress()
    ):
        assert values(result_df, "id") == [0, 1, 2, 3, 4]
    assert log_path.read_text().splitlines() == [
        "open",
        *["['text']"] * (2 - rows_lost),
        "close",
    ]


def test_hosted_template_sends_only_template_names_and_listed_columns(spark):
    def fake_transport(request):
        payload = json.loads(request.body)
        if (payload["template"], payload["inspect_template"], payload["headers"]) != (
            "t",
            "i",
            ["name"],
        ):
            return Response(404, b"")
        rows = [[cell and cell.upper()] for [cell] in payload["rows"]]
        return Response(200, json.dumps({"rows": rows}).encode())

    df = spark.createDataFrame([("zoë", "x"), (None, "y")], "name string, other string")
    make_template = partial(
        HostedTemplate, "https://service.example", transport=fake_transport
    )
    result_df = make_template("t", ["name"], 1, "i")(df)
    assert values(result_df, *result_df.columns) == [(None, "y"), ("ZOË", "x")]
    with pytest.raises(Exception, match="status 404"):
        make_template("unknown", ["name"], 1)(df).collect()
    with pytest.raises(ConfigError):
        make_template("t", ["name"], None)


def test_hosted_requests_respect_serialized_size_limit_and_retry_transient_failures(
    spark,
):
    failures = [429, None, 503]

    def fake_transport(request):
        if len(request.body) > MAX_REQUEST_BYTES:
            return Response(413, b"")
        if not failures:
            return Response(200, request.body)
        if status := failures.pop():
            return Response(status, b"")
        raise TimeoutError

    df = (
        spark.range(12_000)
        .coalesce(1)
        .selectExpr("repeat('\"é\\u0001', 7) a", "string(NULL) b")
    )
    template = HostedTemplate(
        "url", "t", ["a", "b"], 10_000, transport=fake_transport, backoff_seconds=0
    )
    assert values(template(df), "a", "b") == values(df, "a", "b")


def make_parser_limit_cases():
    """Map JSON members that the parser alone would reject to whether they are actually valid."""
    nested_prefix = '{"a":[' * 1_300
    long_key = "k" * 50_001
    return {
        f'"x": "{"s" * 21_000_000}"': True,
        f'"{long_key}1": 1, "{long_key}2" : 2': True,
        f'"{long_key}": 1, "{long_key}" : 2': False,
        f'"{long_key}\\q": 1': False,
        f'"x": [1.50, "[", {"7" * 1_001}]': True,
        f'"x": [0{"7" * 1_001}]': False,
        f'"x": {nested_prefix}"]}}\\"", 1{"]}" * 1_300}, "y": {"[" * 1_000}{"]" * 1_000}': True,
        f'"x": {nested_prefix}{{"b": 1, "b": 2}}{"]}" * 1_300}': False,
        f'"x": {nested_prefix}}}]{"]}" * 1_299}': False,
        f'"x": {nested_prefix}{"]}" * 1_299}': False,
    }


def test_json_is_not_marked_malformed_for_size_alone(spark):
    members = make_parser_limit_cases()
    fields = FieldList.bundled("raw")
    texts = [f'{{{member}, "SiteTag": "t"}}' for member in members]
    messages_df = make_df(
        spark, "bus_messages", [make_message(n, text) for n, text in enumerate(texts)]
    )
    responses = [
        {"response_id": n, "status_code": 200, "body": f"[{text}]"}
        for n, text in enumerate(texts)
    ]
    expected_by_validity = {True: ("t", None), False: (None, "malformed_json")}
    expected = [
        (n, *expected_by_validity[is_valid])
        for n, is_valid in enumerate(members.values())
    ]
    for decoded_df in (
        decode_messages(messages_df, fields),
        decode_responses(make_df(spark, "api_responses", responses), fields),
    ):
        assert values(decoded_df, "input_id", "SiteTag", "reason") == expected


def test_response_can_exceed_variant_size_limit(spark):
    element = F.concat(F.lit('{"x":"'), F.repeat(F.lit("y"), 70_000), F.lit('"},'))
    body = F.concat(
        F.lit("["), F.repeat(element, F.col("status_code") * 10), F.col("ending")
    )
    responses_df = spark.createDataFrame(
        [(200, "{}]"), (200, "{}")], "status_code int, ending string"
    )
    elements_df = explode_responses(responses_df.coalesce(1).withColumn("body", body))
    counts_df = elements_df.groupBy("ending", "failure").count()
    assert values(counts_df, *counts_df.columns) == [
        ("{}", "malformed_json", 1),
        ("{}]", None, 2_001),
    ]


def test_database_values_are_rejected_instead_of_truncated(spark):
    rows = [
        ("a", Decimal(2), "7", 1e-3),
        ("b", Decimal("1.5"), "7", 1.0),
        ("c", None, "x", 1.0),
    ]
    schema = (
        "site_tag string, click_count decimal(5,1), impressions string, revenue double"
    )
    decoded_df = decode_database_rows(
        spark.createDataFrame(rows, schema), FieldList.bundled("raw")
    )
    columns = ("SiteTag", "Clicks", "Impressions", "Revenue", "bad_field", "reason")
    assert values(decoded_df, *columns) == [
        ("a", 2, 7, Decimal("0.001"), None, None),
        ("b", None, 7, 1, "Clicks", "bad_value"),
        ("c", None, None, 1, "Impressions", "bad_value"),
    ]


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"name": {"rule": "shuffle"}}, "unknown rule"),
        ({"name": {"rule": "token", "key": "absent"}}, "no key"),
        ({"name": {"rule": "inspect", "template": "absent"}}, "cannot read"),
        ({"nome": {"rule": "mask"}}, "unknown or non-text"),
        ({"id": {"rule": "mask"}}, "unknown or non-text"),
        ({}, "no columns"),
    ],
)
def test_invalid_template_fails_before_reading_rows(
    spark, tmp_path, columns, complaint
):
    (tmp_path / "bad.json").write_text(json.dumps({"columns": columns}))
    with pytest.raises(ConfigError, match=complaint):
        Template.load("bad", {}, str(tmp_path))(
            spark.range(1).withColumn("name", F.lit("a"))
        )


def test_inspection_template_applies_custom_patterns_in_order(spark, tmp_path):
    detectors = [{"name": "DESK", "pattern": "desk-[0-9]+"}, "EMAIL"]
    (tmp_path / "own.json").write_text(json.dumps({"detectors": detectors}))
    (tmp_path / "notes.json").write_text(
        '{"columns": {"note": {"rule": "inspect", "template": "own"}}}'
    )
    df = spark.createDataFrame(
        [("desk-4@example.com or sam@example.com",)], "note string"
    )
    assert values(Template.load("notes", {}, str(tmp_path))(df), "note") == [
        "[DESK]@example.com or [EMAIL]"
    ]
    counts_df = InspectionTemplate.load("own", str(tmp_path)).count_findings(df, "note")
    assert values(counts_df, *counts_df.columns) == [("DESK", 1), ("EMAIL", 1)]


def test_names_are_detected_by_directory_and_context(spark):
    sellers = [
        'Zoë "Boss" van Example',
        "d'Sample, Mark <desk@mail.example>",
        "X. Ample",
        None,
    ]
    redactions = {
        "ask Zoë van Example, then MARK.": "ask #, then #.",
        "mark it for Z. Example and d'Sample": "mark it for # and #",
        "Mark's Boss is at the Desk in a Van": "#'s Boss is at the Desk in a Van",
        "Ample-Sample, Markup, Examples": "#, Markup, Examples",
        "Dr. Nobody Known and Mrs O'Hara-Test called": "Dr. # and Mrs # called",
        "ping @some.one. Mail Mark@mail.example": "ping #. Mail Mark@mail.example",
        "Please call Jonathan Whitfield about it": "Please call # about it",
        "On Monday Mark Whitfield met Sample Media": "On Monday # met # Media",
        "Then Jonathan Ample rang, so ask Ad Operations": "Then # rang, so ask Ad Operations",
        "": "",
        None: None,
    }
    directory = build_name_directory(
        spark.createDataFrame([(s,) for s in sellers], "n string"), "n"
    )
    notes_df = spark.createDataFrame(
        list(enumerate(redactions)), "id bigint, note string"
    )
    actual = [
        note
        for _, note in values(
            redact_names(notes_df, "id", "note", directory), "id", "note"
        )
    ]
    assert actual == [
        note and note.replace("#", "[PERSON_NAME]") for note in redactions.values()
    ]


def test_names_outside_directory_are_detected_with_95_percent_precision_and_recall(
    spark,
):
    rng = random.Random(5)

    def generate_word():
        return "".join(
            rng.choices(["ba", "ke", "lin", "mo", "rä", "su", "tho"], k=4)
        ).title()

    people = [f"{generate_word()} {generate_word()}" for _ in range(25)]
    companies = [
        f"{generate_word()}x {suffix}"
        for suffix in ("Media", "Foods", "Bank", "Motors")
    ]
    person_templates = [
        "Please call {} about it.",
        "Dear {},",
        "On Monday {} agreed.",
        "It is {}'s.",
    ]
    company_templates = [
        "{} wants a refund.",
        "The invoice for {} is held.",
        "Ask Finance about {}.",
    ]
    cases = [
        (rng.choice(person_templates), rng.choice(people), True) for _ in range(300)
    ]
    cases += [
        (rng.choice(company_templates), rng.choice(companies), False)
        for _ in range(300)
    ]
    texts = [
        (n, sentence.format(subject)) for n, (sentence, subject, _) in enumerate(cases)
    ]
    notes_df = spark.createDataFrame(texts, "id bigint, note string")
    directory = build_name_directory(extract_names_by_context(notes_df, "note"), "name")
    actual = [
        note
        for _, note in values(
            redact_names(notes_df, "id", "note", directory), "id", "note"
        )
    ]
    expected = [
        sentence.format("[PERSON_NAME]") for sentence, _, is_name in cases if is_name
    ]
    true_positives = sum(note == redacted for note, redacted in zip(actual, expected))
    assert true_positives >= 0.95 * 300 and true_positives >= 0.95 * "".join(
        actual
    ).count("[PERSON_NAME]")


def make_skewed_df(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 99 != 0, F.col("id"))
    return spark.range(4000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_standard_join(spark, no_broadcasts, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(0, 4000, 3).toDF("key")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert values(joined_df, "id", "key") == values(
        skewed_df.join(lookup_df, "key", how), "id", "key"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_hot_key_is_distributed_across_tasks(spark, no_broadcasts):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            make_skewed_df(spark), spark.range(4000).toDF("key"), ["key"]
        )
        task_assignments = values(
            joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
        )
    assert len({task for key, task in task_assignments if key == 0}) > 1


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(900, leaf) for leaf in range(400, 900)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert values(result_df, "node", "root") == expected
