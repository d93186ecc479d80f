"""Small input tables covering edge cases.

All names, addresses, card numbers and corrupted text here are synthetic test data.
"""

import bz2
import gzip
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import (
    CSV_HEADER,
    SCHEMAS,
    make_arrow_table,
    timestamp_at,
    make_file_row,
    make_message,
)

PAYLOADS = [
    '{"SiteTag":"a","Type":"","Products":null,"Impressions":1,"Clicks":"2","Revenue":0.5}',
    ' \t\r\n{ "SiteTag" : 7 , "SalespersonId" : 7, "Salesperson": "Zoë" }\n',
    '{"SiteTag":"7","SalespersonId":"007","SourceSystem":["stale"],"LastUpdatedTime":{"x":1}}',
    '{"SiteTag":1.50,"Type":1E3,"Products":-0,"Date":-0.0,'
    '"Salesperson":true,"SalespersonId":false}',
    '{"SiteTag":0.00000001,"Type":123456789012345678901234567890123456789012345}',
    '{"SiteTag":"{not an object}","Type":"[1]","Products":":1.50,","Date":"x\\":1.50}"}',
    '{"SiteTag":"","Impressions":"","Clicks":"","Revenue":""}',
    '{"SiteTag":"null","Impressions":-0,"Clicks":"+5","Revenue":"007.50"}',
    '{"Site\\u0054ag":"\\u00e9\\ud83d\\udc4d\\n\\/\\u0000"}',
    '{"SiteTag":"a","Revenue":12345678901234567890.1234567895}',
    '{"SiteTag":"a","Revenue":1.2345678901234567890123E19}',
    '{"SiteTag":"a","Revenue":-0.0000000005}',
    '{"SiteTag":"a","Revenue":1e-999999999}',
    '{"SiteTag":"a","Revenue":0e999}',
    '{"SiteTag":"a","Revenue":1e29}',
    '{"SiteTag":"a","Revenue":"NaN"}',
    '{"SiteTag":"a","Revenue":NaN}',
    '{"SiteTag":"a","Revenue":".5"}',
    '{"SiteTag":"a","Revenue":"1.5\\n"}',
    '{"SiteTag":"a","Impressions":9223372036854775808}',
    '{"SiteTag":"a","Impressions":1.0}',
    '{"SiteTag":"a","Impressions":1e2}',
    '{"SiteTag":"a","Impressions":" 1"}',
    '{"SiteTag":"a","Impressions":"٣"}',
    '{"SiteTag":"a","Impressions":01}',
    '{"SiteTag":"a","Clicks":true}',
    '{"SiteTag":"a","Clicks":[]}',
    '{"SiteTag":"a","Products":["x"]}',
    '{"SiteTag":{"id":1}}',
    '{"SiteTag":null,"Clicks":1.5}',
    '{"sitetag":"a","Clic\u212as":1,"":2,"Device":{"SiteTag":"inner"}}',
    '{"sitetag":"lower","SiteTag":"a","SITETAG":"upper"}',
    '{"SiteTag":"a","Currency":5.10,"Viewable":"3","ServedAt":"2024-03-10 02:30:00"}',
    '{"SiteTag":"a","Currency":{},"ServedAt":"2023-02-29 00:00:00"}',
    '{"SiteTag":"a","ServedAt":"2024-01-01T00:00:00"}',
    '{"SiteTag":"a","ServedAt":"2024-01-01 24:00:00"}',
    '{"SiteTag":"a","ServedAt":""}',
    "{}",
    '{"SiteTag":"a","SiteTag":"b"}',
    '{"SiteTag":"a","Clicks":"bad","Clicks":null,"Type":1.50}',
    '{"SiteTag":"a","Device":{"Os":1,"Os":2}}',
    "{SiteTag:'it\\'s \"so\"',_x9 : 1,7:2,'Type':'a\\\\',Products:\"b:'c'\"}",
    "{'SiteTag':'{x}','Revenue':1.50,'Date':'\\\"q\\\"'}",
    "{SiteTag:'a',Clicks:1.5}",
    "{SiteTag:'a',Products:['x']}",
    "{SiteTag:bare}",
    "{Site-Tag:'a'}",
    "{$id:1,SiteTag:'a'}",
    "{'SiteTag':'a'}{'SiteTag':'b'}",
    "{'SiteTag':'a",
    "'text'",
    '{"SiteTag":"a"}{"SiteTag":"b"}',
    '{"SiteTag":"a"},{"SiteTag":"b"}',
    '{"SiteTag":"a"},0]',
    '{"SiteTag":"a"} x',
    '{"SiteTag":"a",}',
    '{"SiteTag":"tab\tinside"}',
    '{"SiteTag":"a"/* note */}',
    '\ufeff{"SiteTag":"a"}',
    '{"SiteTag":"cut',
    '[{"SiteTag":"a"}]',
    '"{\\"SiteTag\\":\\"a\\"}"',
    "null",
    "1.50",
    " ",
    "",
    b'{"SiteTag":"b\xfccher \xed\xa0\x80 \xf0\x9f\x91"}',
]

CSV_RECORDS = [
    b"east,old,2024-01-01,a,Zo\xeb Example,7,120,3,1.25,view",
    b'east,old,2024-01-01,7,"Example, Sam",007,80,1,0.50,"click"',
    b'CPAX_API,old,n/a, a ,"Al ""Q"" Example",,10,0,1e2,',
    b",,,,,,,,,",
    b'"","","","","","","","","",""',
    b'east,old,d,"two\nlines","and\r\nmore",back\\,"1","+2","0.0000000005","x\\"',
    b'#east,old,d,5" banner,\x85next\x00,\\N,-1,,,null',
    b"east,old,2024-01-01,short",
    b"east,old,d,a,n,1,1,1,1,view,extra",
    b"east,old,d,a,n,1,1,1,1,view,",
    b"east,old,d,a,n,1,1.5,1,1,view",
    b"east,old,d,a,n,1,1, 1,1,view",
    b'east,old,d,a,n,1,1,1,"1,204",view',
    CSV_HEADER.strip(),
    b" ",
    b'""',
]
VALID_CSV = CSV_HEADER + b"\n".join(CSV_RECORDS[:7]) + b"\n"
CSV_FILES = [
    VALID_CSV,
    CSV_HEADER + b"\n\n".join(CSV_RECORDS),
    CSV_HEADER.strip() + b"\r\n\r\n" + b"\r\n".join(CSV_RECORDS) + b"\r\n",
    VALID_CSV,
    b"",
    b"",
    b"\xef\xbb\xbf",
    CSV_HEADER,
    CSV_HEADER.strip().upper(),
    b"\xef\xbb\xbf" + CSV_HEADER + "east,old,d,météo,Zoë,1,1,1,1,view".encode(),
    b"\n" + CSV_RECORDS[0],
    b'odd "header\n' + CSV_RECORDS[1] + b"\n",
    b"\n".join(CSV_RECORDS[:2]),
    CSV_HEADER.replace(b"Impressions,Clicks", b' "Clicks" ,Impressions')
    + CSV_RECORDS[0],
    CSV_HEADER.replace(b",Type", b"") + CSV_RECORDS[0],
    CSV_HEADER.replace(b",Type", b",Type,"),
    VALID_CSV,
]
EXPORTS = [
    '\ufeff Ad Unit ,"COMMENT",rep,Clicks,SiteTag\r\n'.encode()
    + 'météo,"two\nlines",Zoë,3,second\r\n'.encode() * 9
    + b"short,row\r\n",
    b"\n".join(CSV_RECORDS[:2] * 5),
    b"Revenue\n1.5\nnone\n",
    b"",
]
NOTES = ["Ms. Nobody Known rang.", "Moved from Known to Finance on Monday.", "", None]
ARCHIVES = {
    "plain.csv": VALID_CSV,
    "_hidden name é.csv.gz": gzip.compress(CSV_FILES[1]),
    "members.CSV.GZ": gzip.compress(VALID_CSV[:150]) + gzip.compress(VALID_CSV[150:]),
    "sub/folder.Bz2": bz2.compress(CSV_FILES[2]),
    "x" * 300 + ".gz": gzip.compress(VALID_CSV),
    "cut.gz": gzip.compress(VALID_CSV)[:-4],
    "second-cut.gz": gzip.compress(VALID_CSV) + gzip.compress(VALID_CSV)[:30],
    "cut.bz2": bz2.compress(VALID_CSV)[:-4],
    "mislabelled.gz": VALID_CSV,
    "empty.gz": b"",
}
LINE_FILES = [
    b'{"SiteTag":"a"}\r{"SiteTag":"\xe9\x85\x0b\x0c"}\r\n\n\r{"SiteTag":"a"}',
    b"",
    b"\n",
    b"\r\n\r\n",
    b'\xef\xbb\xbf{"SiteTag":"marked"}\n{"SiteTag":"\xc3\xa9"}\n',
    b"x\n" * 2500,
    b"\n".join([b"\xe9" * 20_000] * 5 + [b"", b"y" * 100_001, b"", b"z" * 100_000]),
    gzip.compress(b'{"SiteTag":"zipped"}\n', mtime=0),
    b"\n".join(p if isinstance(p, bytes) else p.encode() for p in PAYLOADS),
    b"\n",
]
REMARKS = [
    None,
    "",
    "Ab-12 Éß 確認 👍 𝐀𝐛𝟗 ǅ ٣",
    "mail sam@example.com,sue@example.org.x_y@a.b.example or a@b.c",
    "a@b.com1x@c.org",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and x4111111111111111 and 41111111111111111",
    "0001 4111 1111 1111 1111",
    "4111111111111111",
    "from 198.51.100.7\nor 1.2.3.4.5, v1.2.3.4 and 555.010.0199 or 555-010 0199x",
    "555.010.0199@example.com é555-010-0199",
    "w" * 3000 + " " + "long text " * 60_000 + "sam@example.com",
]
REPORT_DATES = [
    *(
        None,
        "",
        "2024-02-29",
        "02/29/2024",
        "20240229",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
    ),
    *("2024-02-29 ", "2024-02-29\n", "13/01/2024", "2024", "1582-10-10"),
]
TAGS = ["hot"] * 6 + [
    "Hot",
    " hot ",
    "hot\t",
    "",
    " ",
    None,
    "7",
    "Été",
    "été",
    "天気",
    "😀",
    "ｚ",
]


def write(folder, seed=11):
    rng = random.Random(seed)
    prior_rows = [_make_partner_row(rng, row_id) for row_id in [-5, *range(60), 10**15]]
    tables = {
        "api_responses": _make_responses(),
        "bus_messages": _make_deliveries(rng),
        "csv_files": [
            make_file_row(50 - n, body, arrived=n // 2 * 800.000001)
            for n, body in enumerate(CSV_FILES)
        ],
        "csv_archives": [
            make_file_row(-n, body, name)
            for n, (name, body) in enumerate(ARCHIVES.items())
        ],
        "relay_files": [
            make_file_row(n, body, "lines.gz", 29.999999 * n)
            for n, body in enumerate(LINE_FILES)
        ],
        "csv_exports": [make_file_row(n, body) for n, body in enumerate(EXPORTS)],
        "account_notes": [
            {"note_id": n, "note_text": text} for n, text in enumerate(NOTES)
        ],
        "partner_rows_prior": prior_rows,
        "partner_rows": _make_updated_snapshot(rng, prior_rows),
        "ad_history": _make_history(rng),
        "tag_count_log": _make_count_log(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def write_empty(folder):
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), folder / f"{name}.parquet")


def _make_responses():
    texts = [payload for payload in PAYLOADS if isinstance(payload, str)]
    valid = "[" + ",".join(texts[:16] + ["null", "3.0", "[]", '"x"']) + "]"
    responses = [(200, f"[{text}]") for text in texts]
    responses += [(status, valid) for status in (199, 200, 200, 299, 300, 500, None)]
    responses += [
        (200, body)
        for body in (None, "", valid[:-1], valid + valid, texts[0], "<html>")
    ]
    return [
        {
            "response_id": response_id,
            "request_url": f"https://reports.example/{response_id % 3}",
            "fetched_at": timestamp_at(response_id),
            "status_code": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(responses)
    ]


def _make_deliveries(rng):
    rows = [
        make_message(message_id, payload, message_id * 0.25, producer="steady")
        for message_id, payload in enumerate(PAYLOADS)
    ]
    for message_id in range(1000, 1900):
        publish_offset = (
            rng.choice([0, 570, 1170, 1500, 3590, 5400]) + rng.randrange(240) / 4
        )
        delay = rng.choice(
            [0, 0, 0, 0.000001, 0.25, 1, 29, 30, 120, 300, 600, 3600, -45]
        )
        producer = rng.choice(
            ["steady", "steady", "Steady", "", None, f"rare-{message_id % 9}"]
        )
        payload = {"SiteTag": rng.choice(TAGS)}
        rows.append(
            make_message(
                message_id, payload, publish_offset, publish_offset + delay, producer
            )
        )
    for row in rows[::17]:
        row["attrs"] = rng.choice(
            [
                None,
                [],
                [None, *row["attrs"]],
                [{"attr_name": "producer", "attr_value": None}, *row["attrs"]],
            ]
        )
    redelivery_delay = timedelta(minutes=70)
    redelivered = [
        row
        | {
            "delivered_at": row["delivered_at"] + gap,
            "payload": b'{"SiteTag":"changed"}',
        }
        for row in rows[::13]
        for gap in (timedelta(microseconds=1), redelivery_delay)
    ]
    return rows + rows[::7] + redelivered


def _record(rng):
    return {
        "site_tag": rng.choice(TAGS),
        "ad_type": rng.choice(["video", "Video", "", None]),
        "products": rng.choice(
            [
                None,
                "",
                " | ",
                "a",
                "a|b| a |B",
                "a\t|c (call 555-010-0199 or 555-010-0198)",
            ]
        ),
        "source_system": rng.choice(["east", "east", "East", "é", "", None]),
        "impressions": rng.choice([None, 0, -3, 7, 2000, 2**40]),
        "revenue": rng.choice(
            [None, Decimal(0), Decimal("-0.0001"), Decimal("12.3457")]
        ),
        "salesperson": rng.choice(
            [None, "", " Zoë ", "Sam <sam@example.com>", "f" * 64, "F" * 64]
        ),
        "salesperson_id": rng.choice([None, "", "7", "007", " é ", "f" * 64 + "\n"]),
        "click_count": rng.choice([None, 0, -1, 3]),
        "report_date": rng.choice(REPORT_DATES),
    }


def _make_partner_row(rng, row_id):
    updated_at = rng.choice(
        [None, datetime(2023, 3, 12, 2, 30), timestamp_at(-5.000001), timestamp_at(0)]
    )
    remarks = REMARKS[row_id] if 0 <= row_id < len(REMARKS) else rng.choice(REMARKS[:4])
    return _record(rng) | {
        "row_id": row_id,
        "last_updated_time": updated_at,
        "remarks": remarks,
    }


def _make_updated_snapshot(rng, prior_rows):
    rows = [dict(row) for row in prior_rows[:45] + prior_rows[55:]]
    for row in rows[15:40]:
        new_values = _make_partner_row(rng, row["row_id"])
        row.update(
            {name: new_values[name] for name in rng.sample(sorted(new_values), 3)}
        )
    return (
        rows
        + [_make_partner_row(rng, row_id) for row_id in range(100, 110)]
        + [{"row_id": 200}]
    )


def _make_history(rng):
    rows = []
    for index in range(1500):
        day = rng.choice([day for day in range(30) if day != 15] + [9] * 12)
        event_time = datetime(2024, 1, 1) + timedelta(
            days=day, seconds=rng.randrange(40) * 2145
        )
        rows.append(
            _record(rng)
            | {
                "insert_id": index,
                "event_time": rng.choice([event_time] * 9 + [None]),
                "last_updated_time": event_time
                + timedelta(seconds=rng.choice([0, 5, 90_000])),
            }
        )
    # Build one connected chain of randomly ordered salesperson IDs; adjacent IDs share a name.
    linked_ids = rng.sample(range(1000), 40)
    for index, row in enumerate(rows[:78]):
        row.update(
            salesperson=f"name {index // 2}",
            salesperson_id=str(linked_ids[(index + 1) // 2]),
        )
    hour = timedelta(hours=1)
    reinserted = [row | {"insert_id": -1 - row["insert_id"]} for row in rows[::19]]
    restated = [
        row
        | {
            "insert_id": row["insert_id"] + 5000,
            "revenue": None,
            "last_updated_time": row["last_updated_time"] + hour,
        }
        for row in rows[::23]
    ]
    return rows + rows[::11] + reinserted + restated


def _make_count_log(rng):
    return [
        {
            "site_tag": rng.choice(["hot", "", "gone"]),
            "tag_count": rng.choice([0, 0, 5]),
            "last_updated_timestamp": timestamp_at(rng.choice([0, 3599, 3600, 90_000])),
        }
        for _ in range(40)
    ] + [
        {"site_tag": "zero", "tag_count": 0, "last_updated_timestamp": timestamp_at(0)}
    ]
