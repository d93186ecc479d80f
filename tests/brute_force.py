"""Pure-Python reference implementation of the load and count logic, used to verify Spark output."""

import bz2
import csv
import decimal
import gzip
import hmac
import io
import json
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.support import CSV_HEADER

RUN_CLOCK = datetime(2024, 2, 1)
WINDOW = timedelta(seconds=30)
TEXT_FIELDS = ["SiteTag", "Type", "Products", "Salesperson", "SalespersonId", "Date"]
FIELD_TYPES = dict.fromkeys(TEXT_FIELDS, "STRING") | {
    "Impressions": "INTEGER",
    "Clicks": "INTEGER",
    "Revenue": "NUMERIC",
}
CSV_FIELDS = CSV_HEADER.decode().strip().split(",")
DETECTORS = {
    "EMAIL": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "CARD": r"(?<![A-Za-z0-9])[0-9]{4}([ -]?[0-9]{4}){3}(?![A-Za-z0-9])",
    "IPV4": r"(?<![A-Za-z0-9])[0-9]{1,3}(\.[0-9]{1,3}){3}(?![A-Za-z0-9])",
    "PHONE": r"(?<![A-Za-z0-9])[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}(?![A-Za-z0-9])",
}
MALFORMED = object()


class JsonNumber(str):
    """A JSON number preserved as its source text."""


JSON_TYPE_NAMES = {
    JsonNumber: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def total(rows, column):
    non_null_values = [row[column] for row in rows if row[column] is not None]
    with decimal.localcontext(prec=60):
        return sum(non_null_values) if non_null_values else None


def floor_time(time, span=WINDOW):
    return time - (time - datetime(1970, 1, 1)) % span


def compute_token(text, key="test-key"):
    return hmac.digest(key.encode(), text.encode(), "sha256").hex() if text else text


def with_tokens(row):
    return row | {
        name: compute_token(row[name]) for name in ("Salesperson", "SalespersonId")
    }


def parse_json(text, lenient=False):
    def build_object(pairs):
        if not lenient and len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    if isinstance(text, bytes):
        text = text.decode(errors="replace")
    try:
        return json.loads(
            _normalize_json_quotes(text) if lenient else text or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
            object_pairs_hook=build_object,
        )
    except ValueError:
        return MALFORMED


def _normalize_json_quotes(text):
    def requote(match):
        if match["single"] is not None:
            escapes = {'"': '\\"', "\\'": "'"}
            return (
                '"'
                + re.sub(r'\\.|"', lambda m: escapes.get(m[0], m[0]), match["single"])
                + '"'
            )
        return f'"{match["bare"]}"' if match["bare"] else match[0]

    pattern = (
        r""""(?:\\.|[^"\\])*"|'(?P<single>(?:\\.|[^'\\])*)'|(?P<bare>\w+)(?=\s*:)"""
    )
    return re.sub(pattern, requote, text, flags=re.ASCII)


def cast_value(value, type_name):
    """Cast a value to a schema field type, raising ValueError if it is invalid for that type."""
    if isinstance(value, list | dict):
        raise ValueError("nested")
    text = json.dumps(value) if isinstance(value, bool) else value
    if text is None or type_name == "STRING":
        return text and str(text)
    if text == "":
        return None
    is_integer = re.fullmatch("[+-]?[0-9]+", text)
    if type_name == "INTEGER" and is_integer and -(2**63) <= int(text) < 2**63:
        return int(text)
    if type_name == "NUMERIC" and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
    ):
        context = decimal.Context(prec=38, rounding=decimal.ROUND_HALF_UP, traps=[])
        rounded = context.quantize(decimal.Decimal(text), decimal.Decimal("1e-9"))
        if rounded.is_finite():
            return rounded
    if type_name == "TIMESTAMP" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    raise ValueError("does not fit")


def to_raw_record(value, source, event_time):
    """Convert a parsed JSON value to a raw row, or return its rejection reason."""
    if not isinstance(value, dict):
        return "malformed_json" if value is MALFORMED else "not_object"
    try:
        row = {
            name: cast_value(value.get(name), dtype)
            for name, dtype in FIELD_TYPES.items()
        }
    except ValueError:
        return "bad_value"
    return row | {
        "SourceSystem": source,
        "LastUpdatedTime": RUN_CLOCK,
        "event_time": event_time,
    }


def message_record(delivery, lenient=False):
    return to_raw_record(
        parse_json(delivery["payload"], lenient),
        "ADAX_EVENTS",
        delivery["publish_time"],
    )


def get_response_failure(response):
    status = response["status_code"]
    body = parse_json(response["body"])
    if status not in range(200, 300):
        return "no_answer" if status is None else "http_error"
    if not isinstance(body, list):
        return "malformed_json" if body is MALFORMED else "not_array"
    return None


def parse_response_elements(response):
    """Return the JSON array elements of a valid response, or None if it is invalid."""
    return None if get_response_failure(response) else parse_json(response["body"])


def parse_csv_records(file):
    text = file["file_bytes"].decode("latin-1").partition("\n")[2]
    for fields in filter(None, csv.reader(io.StringIO(text, newline=""))):
        if len(fields) != len(CSV_FIELDS):
            yield "wrong_width"
        else:
            record = to_raw_record(
                dict(zip(CSV_FIELDS, fields)), fields[0], file["arrived_at"]
            )
            yield with_tokens(record) if isinstance(record, dict) else record


def decompress_file(file):
    suffix = file["file_name"].lower().split(".")[-1]
    codec = {"gz": gzip.decompress, "bz2": bz2.decompress}.get(suffix, bytes)
    try:
        is_empty_archive = codec is not bytes and not file["file_bytes"]
        return file | {
            "file_bytes": codec(file["file_bytes"]),
            "damaged": is_empty_archive,
        }
    except (OSError, EOFError, ValueError, zlib.error):
        return file | {"file_bytes": b"", "damaged": True}


def database_record(row):
    columns = [
        "site_tag",
        "ad_type",
        "products",
        "salesperson",
        "salesperson_id",
        "report_date",
    ]
    columns += ["impressions", "click_count", "revenue"]
    metadata = {
        "SourceSystem": "CloudSQL-DistrictM",
        "LastUpdatedTime": RUN_CLOCK,
        "event_time": RUN_CLOCK,
    }
    return {
        field: row[column] for field, column in zip(FIELD_TYPES, columns)
    } | metadata


def parse_feed_records(tables):
    """Return each record's raw row or rejection reason, grouped by feed."""
    return {
        "api": [
            to_raw_record(element, "CPAX_API", response["fetched_at"])
            for response in tables["api_responses"]
            for element in parse_response_elements(response) or []
        ],
        "messages": [message_record(delivery) for delivery in tables["bus_messages"]],
        "csv": [
            record for file in tables["csv_files"] for record in parse_csv_records(file)
        ],
        "database": [database_record(row) for row in tables["partner_rows"]],
    }


def filter_accepted(records):
    return [record for record in records if isinstance(record, dict)]


def get_raw_rows(tables):
    return [
        row
        for records in parse_feed_records(tables).values()
        for row in filter_accepted(records)
    ]


def window_counts(rows, time_column="event_time", **extra):
    counts = Counter((row["SiteTag"], floor_time(row[time_column])) for row in rows)
    return [
        {
            "SiteTag": tag,
            "window_start": start,
            "window_end": start + WINDOW,
            "TagCount": n,
            **extra,
        }
        for (tag, start), n in counts.items()
        if tag is not None
    ]


def is_late(delivery):
    return delivery["delivered_at"] >= floor_time(delivery["publish_time"]) + WINDOW


def get_relayed_messages(tables):
    return [
        {
            "file_id": file["file_id"],
            "line_no": line_no,
            "publish_time": file["arrived_at"],
            "payload": line.decode("latin-1").encode(),
        }
        for file in tables["relay_files"]
        for line_no, line in enumerate(file["file_bytes"].splitlines(), 1)
    ]


def get_tagged_deliveries(deliveries):
    """Return tagged deliveries in delivery order, adding `SiteTag` and `window_start`."""
    tagged_rows = []
    for delivery in sorted(
        deliveries, key=lambda row: (row["delivered_at"], row["message_id"])
    ):
        payload = parse_json(delivery["payload"])
        if isinstance(payload, dict) and isinstance(payload.get("SiteTag"), str | bool):
            tag = cast_value(payload["SiteTag"], "STRING")
            tagged_rows.append(
                delivery
                | {"SiteTag": tag, "window_start": floor_time(delivery["publish_time"])}
            )
    return tagged_rows


def with_watermarks(deliveries):
    """Return tagged deliveries with their period's watermark and its seconds past window end."""
    watermark, watermarked_rows = None, []
    rows_by_period = group_rows(
        get_tagged_deliveries(deliveries),
        lambda row: floor_time(row["delivered_at"], timedelta(minutes=10)),
    )
    for rows in rows_by_period.values():
        for row in rows:
            lateness = (
                watermark - row["window_start"] - WINDOW if watermark else timedelta.min
            )
            watermarked_rows.append(
                row | {"watermark_time": watermark, "overdue": lateness.total_seconds()}
            )
        watermark = max(row["publish_time"] for row in watermarked_rows)
    return watermarked_rows


def panes(deliveries):
    return compute_panes(get_tagged_deliveries(deliveries))


def arrivals(tables):
    """Return the accepted rows of all feeds, adding feed, publish and delivery times and window."""
    feeds = parse_feed_records(tables)
    delivery_times = [delivery["delivered_at"] for delivery in tables["bus_messages"]]
    return [
        row
        | {
            "feed": feed,
            "publish_time": row["event_time"],
            "delivered_at": (
                delivery_times[index] if feed == "messages" else row["event_time"]
            ),
            "window_start": floor_time(row["event_time"]),
        }
        for feed, rows in feeds.items()
        for index, row in enumerate(rows)
        if isinstance(row, dict)
    ]


def compute_panes(rows):
    sorted_rows = sorted(rows, key=lambda row: row["delivered_at"])
    windows = group_rows(sorted_rows, lambda row: (row["SiteTag"], row["window_start"]))
    for (tag, start), rows in windows.items():
        pending = [row["delivered_at"] for row in rows if not is_late(row)]
        firings, end = [], start + WINDOW
        if not pending:
            continue
        while pending and (trigger_time := pending[0] + timedelta(seconds=1)) < end:
            firings.append(
                ("EARLY", sum(time < trigger_time for time in pending), trigger_time)
            )
            pending = [time for time in pending if time >= trigger_time]
        firings.append(("ON_TIME", len(pending), end))
        for index, (timing, count, fired_at) in enumerate(firings):
            yield {
                "SiteTag": tag,
                "window_start": start,
                "pane_index": index,
                "pane_timing": timing,
                "TagCount": count,
                "fired_at": fired_at,
            }


def passes_luhn(text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def redact_text(text):
    """Apply all detectors and return the redacted text and the detector name for each finding."""
    findings = []
    for detector, pattern in DETECTORS.items() if text else ():

        def redact_match(match, detector=detector):
            if detector == "CARD" and not passes_luhn(match[0]):
                return match[0]
            findings.append(detector)
            return f"[{detector}]"

        text = re.sub(pattern, redact_match, text)
    return text, findings
