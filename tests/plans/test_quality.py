import csv
import io
import math
import re
from codecs import BOM_UTF8
from collections import defaultdict
from datetime import timedelta
from itertools import zip_longest
from operator import itemgetter

from adweir.plans import quality
from tests import brute_force as slow
from tests.support import assert_same_rows, collect_rows

SERVED_ADS_FIELD_TYPES = {
    "SiteTag": "STRING",
    "Currency": "STRING",
    "Viewable": "INTEGER",
    "Revenue": "NUMERIC",
    "ServedAt": "TIMESTAMP",
}


def test_schema_file_conform(spark, tables):
    expected = []
    for delivery in tables["bus_messages"]:
        payload = slow.parse_json(delivery["payload"])
        if not isinstance(payload, dict):
            continue
        row = {}
        bad_fields = ["SiteTag"] if payload.get("SiteTag") is None else []
        for name, type_name in SERVED_ADS_FIELD_TYPES.items():
            try:
                row[name] = slow.cast_value(payload.get(name), type_name)
            except ValueError:
                row[name] = None
                bad_fields.append(name)
        expected.append(
            row
            | {
                "message_id": delivery["message_id"],
                "bad_field": next(iter(bad_fields), None),
            }
        )
    assert_same_rows(quality.schema_file_conform(spark, tables.folder), expected)


def test_message_quarantine(spark, tables):
    expected = []
    for delivery in tables["bus_messages"]:
        record = slow.message_record(delivery)
        if isinstance(record, str) or record["SiteTag"] is None:
            expected.append(
                {
                    "message_id": delivery["message_id"],
                    "delivered_at": delivery["delivered_at"],
                    "reason": record if isinstance(record, str) else "missing_tag",
                    "payload_bytes": len(delivery["payload"]),
                }
            )
    assert_same_rows(quality.message_quarantine(spark, tables.folder), expected)


def test_lenient_message_replay(spark, tables):
    expected = [
        record | {"message_id": delivery["message_id"]}
        for delivery in tables["bus_messages"]
        if isinstance(slow.message_record(delivery), str)
        for record in slow.filter_accepted(
            [slow.message_record(delivery, lenient=True)]
        )
    ]
    assert_same_rows(quality.lenient_message_replay(spark, tables.folder), expected)


def test_csv_file_gate(spark, tables):
    expected = []
    for file in tables["csv_files"]:
        records = list(slow.parse_csv_records(file))
        passed = records == slow.filter_accepted(records)
        expected.append(
            {
                "file_id": file["file_id"],
                "record_count": len(records),
                "wrong_width": records.count("wrong_width"),
                "bad_number": records.count("bad_value"),
                "passed": passed,
                "loaded_rows": len(records) if passed else 0,
            }
        )
    assert_same_rows(quality.csv_file_gate(spark, tables.folder), expected)


def test_ingest_reconciliation(spark, tables):
    table_by_feed = {
        "api": "api_responses",
        "messages": "bus_messages",
        "csv": "csv_files",
        "database": "partner_rows",
    }
    failed_count = sum(
        slow.parse_response_elements(response) is None
        for response in tables["api_responses"]
    )
    late_rows = slow.filter_accepted(
        slow.message_record(m) for m in tables["bus_messages"] if slow.is_late(m)
    )
    expected = []
    for feed, records in slow.parse_feed_records(tables).items():
        stored_rows = slow.filter_accepted(records)
        untagged_count = sum(row["SiteTag"] is None for row in stored_rows)
        late_count = (
            sum(row["SiteTag"] is not None for row in late_rows)
            if feed == "messages"
            else 0
        )
        expected.append(
            {
                "feed": feed,
                "inputs": len(tables[table_by_feed[feed]]),
                "failed_inputs": failed_count if feed == "api" else 0,
                "record_count": len(records),
                "rejected": len(records) - len(stored_rows),
                "stored": len(stored_rows),
                "untagged": untagged_count,
                "late": late_count,
                "counted": len(stored_rows) - untagged_count - late_count,
            }
        )
    assert_same_rows(quality.ingest_reconciliation(spark, tables.folder), expected)


def classify_field_name(name):
    known_fields = {*slow.CSV_FIELDS, "Products"}
    if name.encode().lower() not in {field.encode().lower() for field in known_fields}:
        return "unknown"
    return "known" if name in known_fields else "wrong_case"


def test_json_schema_drift(spark, tables):
    payloads = [
        ("messages", m["publish_time"], slow.parse_json(m["payload"]))
        for m in tables["bus_messages"]
    ]
    for response in tables["api_responses"]:
        payloads += [
            ("api", response["fetched_at"], e)
            for e in slow.parse_response_elements(response) or []
        ]
    fields = [
        (feed, name, slow.JSON_TYPE_NAMES[type(value)], time)
        for feed, time, payload in payloads
        if isinstance(payload, dict)
        for name, value in payload.items()
    ]
    expected = [
        {
            "feed": feed,
            "member_name": name,
            "value_kind": json_type,
            "record_count": len(group),
            "first_seen": min(group)[3],
            "last_seen": max(group)[3],
            "standing": classify_field_name(name),
        }
        for (feed, name, json_type), group in slow.group_rows(
            fields, itemgetter(0, 1, 2)
        ).items()
    ]
    assert_same_rows(quality.json_schema_drift(spark, tables.folder), expected)


def count_type_mismatches(values, type_name):
    count = 0
    for value in values:
        try:
            slow.cast_value(value, type_name)
        except ValueError:
            count += 1
    return count


def test_field_list_proposal(spark, tables):
    unknown_fields = defaultdict(list)
    for payload in slow.filter_accepted(
        slow.parse_json(m["payload"]) for m in tables["bus_messages"]
    ):
        for name, value in payload.items():
            if classify_field_name(name) == "unknown" and value not in (None, ""):
                unknown_fields[name].append(value)
    expected = []
    for name, values in unknown_fields.items():
        candidate_types = ("INTEGER", "NUMERIC", "TIMESTAMP")
        type_name = next(
            (
                t
                for t in candidate_types
                if 10 * count_type_mismatches(values, t) <= len(values)
            ),
            "STRING",
        )
        counts = {
            "value_count": len(values),
            "would_reject": count_type_mismatches(values, type_name),
        }
        expected.append({"name": name, "type": type_name} | counts)
    assert_same_rows(quality.field_list_proposal(spark, tables.folder), expected)


def parse_rows_by_header(files):
    field_by_header = {name.lower(): name for name in slow.CSV_FIELDS}
    field_by_header |= {
        "ad unit": "SiteTag",
        "rep": "Salesperson",
        "rep no": "SalespersonId",
    }
    records = []
    for file in files:
        content = file["file_bytes"]
        text = content.decode(
            "utf-8-sig" if content.startswith(BOM_UTF8) else "latin-1", "replace"
        )
        header, _, body = text.partition("\n")
        names = [
            field_by_header.get(name.strip(' "\r').lower())
            for name in header.split(",")
        ]
        is_default_order = len(names) == 10 and all(
            a in (b, None) for a, b in zip(names, slow.CSV_FIELDS)
        )
        columns = names if any(names) and not is_default_order else slow.CSV_FIELDS
        for cells in csv.reader(io.StringIO(body if any(names) else text, newline="")):
            if len(cells) == len(columns):
                row = dict(zip(columns[::-1], cells[::-1]))
                source = row.get("SourceSystem")
                records.append(slow.to_raw_record(row, source, file["arrived_at"]))
    return map(slow.with_tokens, slow.filter_accepted(records))


def test_csv_header_rebind(spark, tables):
    expected = parse_rows_by_header(tables["csv_files"])
    assert_same_rows(quality.csv_header_rebind(spark, tables.folder), expected)


def test_csv_export_ingest(spark, tables):
    expected = parse_rows_by_header(tables["csv_exports"])
    assert_same_rows(quality.csv_export_ingest(spark, tables.folder), expected)


def test_csv_header_audit(spark, tables):
    expected_names = [name.encode().lower() for name in slow.CSV_FIELDS]
    expected = []
    for file in tables["csv_files"]:
        content = file["file_bytes"].removeprefix(BOM_UTF8)
        header = re.split(b"[\r\n]", content)[0]
        names = [name.strip(b' "').lower() for name in header.split(b",")]
        mismatches = [
            n
            for n, (a, b) in enumerate(zip_longest(names, expected_names), 1)
            if a != b and header
        ]
        mismatch_type = (
            "reordered" if sorted(names) == sorted(expected_names) else "different"
        )
        status = mismatch_type if mismatches else "ok"
        expected.append(
            {
                "file_id": file["file_id"],
                "verdict": status if header else "empty",
                "first_mismatch": min(mismatches, default=None),
                "has_bom": content != file["file_bytes"],
            }
        )
    assert_same_rows(quality.csv_header_audit(spark, tables.folder), expected)


def test_delivery_delay_quantiles(spark, tables):
    def get_producer(delivery):
        producer_attrs = (
            e for e in delivery["attrs"] or [] if e and e["attr_name"] == "producer"
        )
        return next(producer_attrs, {}).get("attr_value")

    groups = slow.group_rows(tables["bus_messages"], get_producer)
    result = collect_rows(quality.delivery_delay_quantiles(spark, tables.folder))
    assert len(result) == len(groups)
    for row in result:
        group = groups[row["producer"]]
        delays = sorted(
            (m["delivered_at"] - m["publish_time"]) // timedelta.resolution
            for m in group
        )
        n = len(delays)
        assert (row["deliveries"], row["max_delay"]) == (n, delays[-1])
        for name, quantile in {
            "p50_delay": 0.5,
            "p95_delay": 0.95,
            "p99_delay": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n) + 1, n)
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]
