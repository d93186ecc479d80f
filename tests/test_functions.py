"""Test column functions against plain Python. All names, keys and malformed text are synthetic."""

import csv
import io
import math
import random
import time
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adweir.functions import crypto, delimited, times, typed
from adweir.functions.detectors import BUILT_IN_DETECTORS, Detector
from adweir.functions.rates import compute_rounded_rpm
from tests import brute_force as slow
from tests.support import from_arrow, collect_rows

fast_hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, inputs, arrow_type=pa.string()):
    df = from_arrow(spark, pa.table({"value": pa.array(inputs, arrow_type)}))
    return [
        row["out"]
        for row in collect_rows(df.select(function(F.col("value")).alias("out")))
    ]


def generate_random_texts(fragments, fragment_limit, count=3000):
    rng = random.Random(5)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("type_name", ["INTEGER", "NUMERIC"])
def test_numeric_parsing_matches_python(spark, type_name):
    def parse_or_none(text):
        try:
            return slow.cast_value(text, type_name)
        except ValueError:
            return None

    texts = generate_random_texts(
        [*"00159-+.eE \n٣", "e-", "499999999", "999999999"], 7
    )
    texts = [text for text in texts if len(text.lower().partition("e")[2]) < 18]
    texts += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9" * 29 + ".9999999995",
        "9" * 29,
    ]
    actual = apply_column_function(
        spark, lambda text: typed.parse_as_type(text, type_name), texts
    )
    assert dict(zip(texts, actual)) == {text: parse_or_none(text) for text in texts}


def test_numeric_parsing_handles_exponent_overflow(spark):
    exponent = "9" * 40
    assert apply_column_function(
        spark, typed.as_numeric, [f"1e{exponent}", f"1e-{exponent}", f"0e{exponent}"]
    ) == [None, 0, 0]


def test_floor_time_ignores_session_time_zone_and_handles_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 29, 999_999),
        datetime(2024, 11, 3, 1, 30, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    actual = apply_column_function(
        spark,
        lambda t: times.floor_time(t, 30),
        [*timestamps, None],
        pa.timestamp("us"),
    )
    assert actual == [*map(slow.floor_time, timestamps), None]


def test_load_timestamp_defaults_to_current_utc_second(spark):
    [now] = apply_column_function(spark, lambda _: times.get_load_timestamp(), [""])
    assert now.microsecond == 0
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=1)


@fast_hypothesis_settings
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\\r\né', max_size=5), min_size=1), max_size=30
    ),
    ending=st.sampled_from(["\n", "\r\n", "\n\r\n"]),
)
def test_csv_round_trip(spark, records, ending):
    def format_csv_row(cells):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    def parse(text):
        return F.transform(delimited.extract_csv_records(text), delimited.csv_cells)

    assert apply_column_function(
        spark, parse, [ending.join(map(format_csv_row, records))]
    ) == [records]


def test_large_quoted_cell_does_not_overflow_stack(spark):
    cell = 'a""b,\n' * 200_000
    actual = apply_column_function(
        spark,
        lambda t: delimited.csv_cells(delimited.extract_csv_records(t)[0]),
        [f'x,"{cell}"'],
    )
    assert actual == [["x", cell.replace('""', '"')]]


def test_text_lines_splits_only_on_lf_cr_and_crlf(spark):
    texts = generate_random_texts("a\r\n\x85\x0b\x0c", 7, count=500)
    expected = [
        [line.decode("latin-1") for line in t.encode("latin-1").splitlines()]
        for t in texts
    ]
    assert apply_column_function(spark, delimited.text_lines, texts) == expected


@pytest.mark.parametrize("key", ["k", "é" * 32, "long" * 40])
def test_tokens_are_standard_hmacs(spark, key):
    texts = [None, "", " Zoë ", "天気👍"]
    expected = [slow.compute_token(text, key) for text in texts]
    assert (
        apply_column_function(spark, lambda text: crypto.token(text, key), texts)
        == expected
    )


def test_encryption_is_deterministic_and_reversible(spark):
    texts = [None, "", "007", "007", "7", " é👍\n" * 100]
    ciphertexts = apply_column_function(
        spark, lambda text: crypto.encrypt(text, "k"), texts
    )
    assert (
        ciphertexts[:2] == [None, ""]
        and ciphertexts[2] == ciphertexts[3] != ciphertexts[4]
    )
    assert (
        apply_column_function(
            spark, lambda ciphertext: crypto.decrypt(ciphertext, "k"), ciphertexts
        )
        == texts
    )


def test_decrypt_raises_for_wrong_key_or_tampered_ciphertext(spark):
    [ciphertext] = apply_column_function(
        spark, lambda text: crypto.encrypt(text, "k"), ["secret"]
    )
    tampered = ciphertext[:-1] + ("1" if ciphertext[-1] == "0" else "0")
    for key, text in [
        ("other", ciphertext),
        ("k", tampered),
        ("k", ciphertext[:8]),
        ("k", "not hex"),
    ]:
        with pytest.raises(
            Exception, match="AES_CRYPTO_ERROR|CONVERSION_INVALID_INPUT|buffer"
        ):
            apply_column_function(
                spark, lambda column, key=key: crypto.decrypt(column, key), [text]
            )


def test_detectors_match_reference_patterns(spark):
    def redact(text):
        for detector in BUILT_IN_DETECTORS.values():
            text = detector.redact(text)
        return text

    fragments = [
        *"a1.-@ ",
        "a@b.co",
        ".org",
        "4111",
        "1111",
        "1111 1111 1111",
        "555-010",
        "1.2.",
    ]
    texts = generate_random_texts(fragments, 9)
    assert apply_column_function(spark, redact, texts) == [
        slow.redact_text(text)[0] for text in texts
    ]


def test_email_detector_runs_in_linear_time_on_long_word(spark):
    start_time = time.monotonic()
    assert apply_column_function(
        spark, BUILT_IN_DETECTORS["EMAIL"].count, ["w" * 2_000_000]
    ) == [0]
    assert time.monotonic() - start_time < 30


def test_redaction_inserts_detector_name_literally(spark):
    assert apply_column_function(spark, Detector("$1\\", "(x)").redact, ["axa"]) == [
        "a[$1\\]a"
    ]


def test_rpm_is_rounded_exactly_once(spark):
    rng = random.Random(3)
    cases = [
        (149_999_999_999, 10**9),
        (150, 1),
        (-150, 1),
        (50, 1),
        (49, 1),
        (10**37 + 50, 1),
    ]
    for _ in range(1000):
        magnitude = 10 ** rng.randrange(1, 38)
        cases.append(
            (
                rng.randrange(-magnitude, magnitude),
                rng.randrange(1, 2 ** rng.randrange(1, 64)),
            )
        )
    df = spark.createDataFrame(
        [
            (Decimal(f"{revenue_nanos}e-9"), impressions)
            for revenue_nanos, impressions in cases
        ],
        "revenue decimal(38,9), impressions bigint",
    )
    rpm = compute_rounded_rpm(F.col("revenue"), F.col("impressions"))
    for (revenue_nanos, impressions), row in zip(
        cases, collect_rows(df.withColumn("rate", rpm))
    ):
        unscaled_rpm = math.floor(
            Fraction(abs(revenue_nanos), 100 * impressions) + Fraction(1, 2)
        )
        assert row["rate"] == Decimal(
            f"{'-' * (revenue_nanos < 0)}{unscaled_rpm}e-4"
        ), row
