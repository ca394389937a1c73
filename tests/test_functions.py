"""Tests for value parsing and exact arithmetic against Python's Decimal, date and Fraction."""

import json
import math
import sys
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.functions import measures, values
from claimloom.functions.images import read_image, serialize_image
from claimloom.functions.terms import timestamp_ntz_literal
from claimloom.schema import CLAIMS, MONEY, SMALLINT
from tests import support

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, inputs, expression):
    df = spark.createDataFrame(pa.table({"text": pa.array(inputs, pa.string())}))
    return [value for (value,) in df.select(expression).collect()]


def to_cents(number):
    """Round a fraction to two decimal places, with ties away from zero (HALF_UP)."""
    cents = math.floor(abs(number) * 100 + Fraction(1, 2))
    return Decimal(cents if number >= 0 else -cents).scaleb(-2)


NUMERIC_STRINGS = st.from_regex(
    r"[+-]?[0459]{1,9}(\.[0459]{0,40})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)


@few_large_examples
@given(st.lists(NUMERIC_STRINGS, min_size=40, max_size=40))
@example(
    [
        "29." + "9" * 50,
        "2" + "9" * 45 + "e-44",
        "0.004" + "9" * 50,
        "0e99",
        "0" * 50 + "7",
    ]
)
@example(
    [
        "99999999.994",
        "99999999.995",
        "32767.9",
        "32768",
        "-32768.9",
        "-.005",
        "5.",
        "1e-400",
    ]
)
def test_parse_number_rounds_or_truncates_exactly_and_returns_null_on_overflow(
    spark, texts
):
    numbers = [Fraction(Decimal(text)) for text in texts]
    expected_amounts = [
        amount if abs(amount) < 10**8 else None for amount in map(to_cents, numbers)
    ]
    expected_ints = [
        value if -32768 <= value <= 32767 else None
        for value in map(math.trunc, numbers)
    ]
    assert (
        evaluate(spark, texts, values.parse_number("text", MONEY, default=1))
        == expected_amounts
    )
    assert (
        evaluate(spark, texts, values.parse_number("text", SMALLINT, default=1))
        == expected_ints
    )


def test_extreme_exponents_do_not_fail_or_hang(spark):
    texts = ["1e-999999999", "1e999999999", "0e99999999999999", "1e-99999999999999"]
    assert evaluate(spark, texts, values.parse_number("text", MONEY, 1)) == [
        0,
        None,
        0,
        0,
    ]


@pytest.mark.parametrize("number_type", [MONEY, SMALLINT])
def test_non_numeric_text_returns_default(spark, number_type):
    texts = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "12d",
        "1,5",
        "$3",
        "1e",
        ".",
        "--1",
        "1 2",
        "٣",
        "1_0",
    ]
    assert set(evaluate(spark, texts, values.parse_number("text", number_type, 7))) == {
        7
    }
    assert not any(evaluate(spark, texts, F.expr(values.is_number_sql("text"))))


def test_parse_date_accepts_only_complete_valid_iso_dates(spark):
    valid = ["2024-02-29", "\t2024-02-29\x85", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        None,
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024",
        "2024-01-05T10:00",
        "12024-01-05",
    ]
    expected = [date.fromisoformat(text.strip()) for text in valid] + [None] * len(
        invalid
    )
    assert evaluate(spark, valid + invalid, values.parse_date("text")) == expected


def test_strip_whitespace_trims_all_unicode_whitespace_and_nothing_else(spark):
    separators = range(0x1C, 0x20)
    spaces = [
        chr(c)
        for c in range(sys.maxunicode)
        if chr(c).isspace() and c not in separators
    ]
    padded = [f"{space}a{space}b{space}{space}" for space in spaces]
    assert evaluate(spark, padded, values.strip_whitespace("text")) == [
        text.strip() for text in padded
    ]
    unchanged = ["\N{ZERO WIDTH SPACE}a", "\x00a", ""]
    assert evaluate(spark, unchanged, values.strip_whitespace("text")) == unchanged


def test_null_if_missing_requires_exact_marker_match(spark):
    assert set(
        evaluate(spark, list(values.MISSING_MARKERS), values.null_if_missing("text"))
    ) == {None}
    non_markers = [" NA", "na", "none", " ", "0"]
    assert evaluate(spark, non_markers, values.null_if_missing("text")) == non_markers


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(-400, 400)), min_size=40
    )
)
@example([(2300, 160), (10000, 20001), (-1, 2), (5, 0)])
def test_ratio_and_percentage_round_half_up_without_double_rounding(spark, pairs):
    amounts = pa.array(
        [Decimal(cents).scaleb(-2) for cents, _ in pairs], pa.decimal128(20, 2)
    )
    df = spark.createDataFrame(
        pa.table({"a": amounts, "b": [divisor for _, divisor in pairs]})
    )
    assert df.select(
        measures.ratio("a", "b"), measures.percentage("a", "b")
    ).collect() == [
        (
            (
                to_cents(Fraction(cents, 100 * divisor)),
                to_cents(Fraction(cents, divisor)),
            )
            if divisor
            else (None, None)
        )
        for cents, divisor in pairs
    ]


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    with support.settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, [""], timestamp_ntz_literal(dst_gap_timestamp)) == [
            dst_gap_timestamp
        ]


def test_row_image_round_trip_preserves_all_columns(spark):
    edge_case_claim = {
        "claim_id": "007",
        "denial_reason": 'é "\\\n',
        "paid_amount_usd": "99999999.99",
    }
    claims = support.stored(
        spark, CLAIMS, [edge_case_claim, {"created_at": "2024-01-01T00:00:00.000001"}]
    )
    images = claims.select(serialize_image(F.struct("*")).alias("json"))
    assert [list(json.loads(row.json)) for row in images.collect()] == [
        CLAIMS.columns
    ] * 2
    parsed_df = read_image(images, "json", "claim", CLAIMS.fields).select("claim.*")
    assert parsed_df.collect() == claims.collect()


def test_read_image_returns_null_for_type_mismatches_and_malformed_json(spark):
    # The malformed JSON is synthetic test data.
    all_nulls = (None, None, None, None)
    cases = {
        '{"claim_id": "5", "paid_amount_usd": 1e2, "days_supply": 30.0}': (
            "5",
            "100.00",
            30,
            None,
        ),
        '{"claim_id": 5, "paid_amount_usd": "1", "days_supply": 30.5, "service_date": 1}': all_nulls,
        '{"claim_id": true, "paid_amount_usd": 1e9, "days_supply": 40000}': all_nulls,
        '{"claim_id": "C", "days_supply": [1], "service_date": "2024"} \n': (
            "C",
            None,
            None,
            None,
        ),
        '[{"claim_id": "C"}]': all_nulls,
        '{"claim_id": "C"} more': all_nulls,
        '{"claim_id": "C", ': all_nulls,
        "{'claim_id': 'C'}": all_nulls,
        None: all_nulls,
    }
    field_names = ("claim_id", "paid_amount_usd", "days_supply", "service_date")
    images = spark.createDataFrame(pa.table({"json": list(cases)}))
    parsed_df = read_image(
        images, "json", "claim", [CLAIMS.field(name) for name in field_names]
    )
    assert support.shown(parsed_df, "claim.*") == list(cases.values())
