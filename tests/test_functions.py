"""Tests for column expressions: timestamps, numbers, strict JSON parsing and array scans."""

import json
import random
from datetime import UTC, date, datetime
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from chargetide.functions import clock, numeric, strict_json
from chargetide.functions.arrays import scan
from chargetide.settings import Settings
from tests.support import table, values


def apply_column_function(spark, function, inputs, data_type="string"):
    df = table(spark, f"place int, x {data_type}", enumerate(inputs))
    return values(df.withColumn("y", function(F.col("x"))), "y", by="place")


def test_parse_instant_accepts_iso_8601_and_rfc_1123(spark):
    expected = datetime(2024, 10, 9, 8, 15, 30, tzinfo=UTC)
    cases = {
        "2024-10-09T08:15:30": expected,
        "2024-10-09 08:15:30Z": expected,
        " 2024-10-09T13:45:30+05:30  ": expected,
        "2024-10-09T07:45:30-00:30": expected,
        "2024-10-10T07:15:30+23:00": expected,
        "2024-10-09T08:15:30.25": expected.replace(microsecond=250_000),
        "2024-10-09T01:15:30.000001-07:00": expected.replace(microsecond=1),
        "Wed, 09 Oct 2024 08:15:30 GMT": expected,
        "Sun, 09 Oct 2024 08:15:30 GMT": expected,
        "2024-10-06 02:30:00": datetime(2024, 10, 6, 2, 30, tzinfo=UTC),
        "Thu, 29 Feb 2024 00:00:00 GMT": datetime(2024, 2, 29, tzinfo=UTC),
    }
    assert apply_column_function(spark, clock.parse_instant, cases) == list(
        cases.values()
    )


def test_parse_instant_returns_null_for_unsupported_formats_and_invalid_dates(spark):
    invalid_inputs = [
        None,
        "",
        "n/a",
        "1728329198",
        "45572.28215",
        "2024",
        "2024-10-09",
        "2024-10-09T08:15",
        "2024-11-31T10:15:00Z",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-10-09T24:00:00",
        "2024-10-09T08:15:60",
        "2024-10-09T08:15:30.1234567",
        "2024-10-09  08:15:30",
        "2024-10-09T08:15:30\n",
        "2024-10-09T08:15:30+0530",
        "Wed, 31 Nov 2024 08:15:30 GMT",
        "Wed, 09 Oct 2024 08:15:30 PST",
    ]
    assert apply_column_function(spark, clock.parse_instant, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_utc_slots_start_on_monday_including_before_epoch(spark):
    timestamps = [
        datetime(2025, 3, 24, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 28, 23, 59, 59, 999, tzinfo=UTC),
    ]
    assert apply_column_function(
        spark,
        lambda x: array(*clock.utc_slot_columns(x).values()),
        timestamps,
        "timestamp",
    ) == [[0, 0], [23, 6]]
    assert apply_column_function(spark, clock.utc_date, timestamps, "timestamp") == [
        date(2025, 3, 24),
        date(1969, 12, 28),
    ]


def test_decimal_number_parses_only_decimal_strings(spark):
    valid_cases = {
        "1": 1.0,
        "-2.5": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1.2e2": 120.0,
        "5E-1": 0.5,
    }
    invalid_cases = dict.fromkeys(
        [None, "", ".", "NaN", "inf", "1d", "1f", "0x1p3", "1,5", "5%", "1e", "٣"]
    )
    assert apply_column_function(
        spark, numeric.decimal_number, valid_cases | invalid_cases
    ) == list((valid_cases | invalid_cases).values())


def test_non_finite_values_become_null_and_clip_preserves_nulls(spark):
    inputs = [None, float("nan"), float("inf"), float("-inf"), -3.0, 0.5, 1e308]
    clipped = apply_column_function(
        spark,
        lambda x: numeric.clip(numeric.finite_or_null(x), 0.0, 1.0),
        inputs,
        "double",
    )
    assert clipped == [None, None, None, None, 0.0, 0.5, 1.0]


def test_format_fixed_point_rounds_half_up_without_negative_zero(spark):
    numbers = [0.125, 2.675 - 1e-12, -0.001, 1234567, None]
    formatted = apply_column_function(
        spark, lambda x: numeric.format_fixed_point(x, 2, "%"), numbers, "double"
    )
    assert formatted == ["0.13%", "2.68%", "0.00%", "1234567.00%", None]


def test_floor_fraction_tolerates_floating_point_error(spark):
    assert apply_column_function(
        spark, lambda x: numeric.floor_fraction(x, 0.7), [0, 1, 90], "bigint"
    ) == [0, 0, 63]


def is_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant) is not None
    except ValueError:
        return False


def test_strict_json_validation_matches_python_on_malformed_documents(spark):
    # All documents and their corruptions are synthetic.
    documents = ["", " ", "{} {}", "{},{}", "[1,]", "{'a':1}", "[NaN]", "[01]", "[1] x"]
    documents += ['1,"end"]', '"end"', "\ufeff[]", '["\t"]']
    valid_json = '{"a": [1, -2.5e3, "x\\"y\\\\", null, true], "a": {"~b": "\\u00e9"}}'
    rng = random.Random(7)
    for _ in range(3000):
        pos = rng.randrange(len(valid_json))
        documents.append(
            valid_json[:pos]
            + rng.choice(["", *'"\\{}[],: 0.e-/\n'])
            + valid_json[pos + rng.randrange(3) :]
        )
    valid_flags = apply_column_function(
        spark, lambda x: strict_json.parse_document(x).isNotNull(), documents
    )
    assert [
        text
        for text, is_valid in zip(documents, valid_flags)
        if is_valid != is_strict_json(text)
    ] == []


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    contents=st.lists(
        st.text() | st.floats(allow_nan=False, allow_infinity=False) | st.booleans(),
        min_size=100,
    )
)
def test_json_members_preserve_type_and_value(spark, contents):
    def extract_member(text):
        value = strict_json.get_member(
            strict_json.get_members(strict_json.parse_document(text)), "k"
        )
        return struct(
            strict_json.as_text(value).alias("text"),
            strict_json.as_number(value).alias("number"),
        )

    documents = [
        f'{{"k": "earlier", "K": 1, "k": {json.dumps(content)}}}'
        for content in contents
    ]
    for content, actual in zip(
        contents, apply_column_function(spark, extract_member, documents)
    ):
        assert actual["text"] == (content if isinstance(content, str) else None)
        if not isinstance(content, str):
            assert actual["number"] == (content if isinstance(content, float) else None)


def test_very_long_json_string_is_not_truncated(spark):
    content = 'a "quoted" word\n' * 100_000
    assert apply_column_function(
        spark,
        lambda x: strict_json.as_text(strict_json.parse_document(x)),
        [json.dumps(content)],
    ) == [content]


def test_scan_returns_all_intermediate_states_for_any_length(spark):
    arrays = [list(range(length)) for length in (1, 2, 3, 4, 15, 16, 17, 500)]
    states = apply_column_function(
        spark,
        lambda col: scan(col, lit(1), lambda acc, x: (3 * acc + x) % 101),
        arrays,
        "array<int>",
    )
    assert states == [
        list(accumulate(items, lambda acc, x: (3 * acc + x) % 101, initial=1))
        for items in arrays
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"price_floor": 0},
        {"price_floor": 23},
        {"baseline_tariff": 25},
        {"discount_threshold": 0.48},
        {"epsilon": 0.09},
        {"alpha": 10.5},
        {"revenue_weight": float("nan")},
        {"train_ratio": 1},
        {"convergence_window": 1},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="Invalid settings"):
        Settings(**wrong)
