"""Unit tests for column functions. All malformed text is synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import copysign, inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, transform, when

from tablewright.functions import csv_records, dates, nested, numbers, text, values
from tests.tables import table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark, configure):
    """Return a helper that applies a column function to values, with ANSI mode on or off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def apply(function, inputs, dtype="string") -> list:
        input_df = table(spark, f"x {dtype}", [(value,) for value in inputs])
        return [row[0] for row in input_df.select(function(col("x"))).collect()]

    return apply


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            text.capitalize,
            {"old NORSE": "Old norse", "éLF": "Élf", " A": " a", "": "", None: None},
        ),
        (
            text.first_number,
            {"8.0H": 8.0, "7,5h": 7.0, "-1h": 1.0, ".5": 5.0, "none": None},
        ),
        (
            text.parse_stars,
            {"4.5 out of 5 stars": 4.5, "about 4": None, "Not rated yet": None},
        ),
        (
            text.parse_rating_count,
            {"5 stars1,204 ratings": 1204.0, "1 rating": 1.0, "5": None},
        ),
        (
            text.parse_price,
            {"1,156.00": 1156.0, "Free": 0.0, "free": None, "1e3": None, "": None},
        ),
        (
            text.parse_minutes,
            {"2 hrs and 5 mins": 125, "Less than 1 minute": 1, "?": 0, None: 0},
        ),
        (
            dates.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-02-01 ": None},
        ),
        (
            dates.parse_short_date,
            {
                "01-02-69": date(1969, 2, 1),
                "01-02-68": date(2068, 2, 1),
                "31-04-20": None,
            },
        ),
        (
            nested.is_json_object,
            {
                '\n{"a": {"a": 1, "a": 2}} ': True,
                '{"a": 1}}': False,
                '{"a": 1}, "b": 2': False,
                '{"a": 1}, {"seal": "0"}': False,
                '{"a": NaN}': False,
                '{"a": 01}': False,
                '{"a": "\t"}': False,
                '{"a": 1,}': False,
                None: False,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_parsers(evaluate, function, expected):
    assert evaluate(function, expected) == list(expected.values())


def test_replacement_is_literal(evaluate):
    assert evaluate(lambda x: text.replace_text(x, ".", "_"), ["a.b.", "ab"]) == [
        "a_b_",
        "ab",
    ]


def test_strict_parsing_error_includes_invalid_value(evaluate):
    def parse_strict(x):
        return values.require_parsed(dates.parse_iso_date(x), x, "Not a day")

    assert evaluate(parse_strict, ["2024-01-31", None]) == [date(2024, 1, 31), None]
    with pytest.raises(SparkRuntimeException, match="Not a day: soon"):
        evaluate(parse_strict, ["soon"])


def test_date_from_parts(evaluate):
    def build_date(month):
        return dates.date_from_parts(lit(2022), month, lit(31))

    months = ["mAy", "jun", "may ", "05", None]
    assert evaluate(build_date, months) == [date(2022, 5, 31), None, None, None, None]


def test_start_of_hour_ignores_session_time_zone_dst_gap(evaluate):
    timestamps = [datetime(2024, 9, 8, 0, 59, 59, 999)]
    assert evaluate(dates.start_of_hour, timestamps, "timestamp_ntz") == [
        datetime(2024, 9, 8)
    ]


def test_bucket_upper_bounds_are_inclusive(evaluate):
    def assign_bucket(x):
        return values.bucketize(x, [(17, "young"), (inf, "old")], "unknown")

    labels = evaluate(assign_bucket, [-inf, 17.0, 17.01, inf, nan, None], "double")
    assert labels == ["young", "young", "old", "old", "unknown", "unknown"]


def test_null_safe_comparisons_and_sentinel_replacement_handle_nulls(evaluate):
    answers = ["yes", "Yes", None]
    assert evaluate(lambda x: values.null_safe_equals(x, "yes"), answers) == [
        True,
        False,
        False,
    ]
    assert evaluate(lambda x: values.null_safe_not_equals(x, "yes"), answers) == [
        False,
        True,
        True,
    ]
    assert evaluate(lambda x: values.sentinel_to_null(x, "yes"), answers) == [
        None,
        "Yes",
        None,
    ]


def test_rounded_ratio_equals_decimal_arithmetic(evaluate):
    rng = random.Random(1)
    pairs = [
        [201, 200],
        [-201, 200],
        [-1, 1000],
        [4_999_999_999, 10**12],
        [9 * 10**18, 10**9],
    ]
    pairs += [
        [rng.randint(-(10**6), 10**6), rng.choice([8, 40, 200, 7])] for _ in range(300)
    ]
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    ratios = evaluate(
        lambda x: numbers.rounded_ratio(x[0], x[1]), [*pairs, [1, 0]], "array<long>"
    )
    assert ratios == [*expected, None]


def test_half_even_and_half_away_rounding(evaluate):
    inputs = [0.125, 0.375, -0.125, -0.001]
    assert evaluate(numbers.round_half_even, inputs, "double") == [
        0.12,
        0.38,
        -0.12,
        0.0,
    ]
    assert evaluate(numbers.round_half_away, inputs, "double") == [
        0.13,
        0.38,
        -0.13,
        0.0,
    ]
    assert copysign(1, evaluate(numbers.round_half_even, [-0.001], "double")[0]) == 1


def test_csv_fields_round_trip_through_stdlib_writer(evaluate):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a,"\\ \n', k=n)) for n in (0, 3, 6)] for _ in range(100)
    ]
    records.append(['"' * 50_000, "," * 50_000, ""])

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def parse_fields(line):
        fields = transform(csv_records.split_csv_record(line), csv_records.unquote)
        return when(csv_records.is_csv_record(line, 3), fields)

    assert evaluate(parse_fields, map(to_csv_line, records)) == records


def test_map_first_value_uses_document_order(evaluate):
    def get_first_value(document):
        return nested.map_first_value(
            nested.parse_json_as(document, "map<string,string>")
        )

    documents = ['{"z": "1", "a": "2"}', '{"z": null, "a": "2"}', "{}", None]
    assert evaluate(get_first_value, documents) == ["1", None, None, None]
    assert evaluate(get_first_value, ['{"z": {"name": "Zed"}}', '{"z": {"a": 1}}']) == [
        "Zed",
        '{"a":1}',
    ]


@pytest.mark.parametrize(
    "pattern, text, moment, unfit",
    [
        (
            "yyyy-MM-dd HH:mm:ss",
            "2024-09-08 00:30:59",
            (2024, 9, 8, 0, 30, 59),
            "2024-09-08",
        ),
        (
            "yyyy-MM-dd HH:mm:ss",
            "0001-01-01 23:00:00",
            (1, 1, 1, 23),
            "2024-09-08 24:00:00",
        ),
        ("dd/MM/yyyy", "29/02/2024", (2024, 2, 29), "29/02/2023"),
        ("yyyyMMdd", "99991231", (9999, 12, 31), "00000101"),
        ("dd-MM-yy", "01-02-69", (1969, 2, 1), "01-02-٦٩"),
        ("yyyy-MMM-d", "2022-MAY-4", (2022, 5, 4), "2022-Mai-4"),
        (
            "yyyy.M'T'H:mm:ss.SSS",
            "2024.3T7:05:00.250",
            (2024, 3, 1, 7, 5, 0, 250_000),
            "2024x3",
        ),
    ],
)
def test_parse_timestamp_requires_exact_format_match(
    evaluate, pattern, text, moment, unfit
):
    inputs = [text, unfit, f" {text}", f"{text}\n", "", None]
    parsed = evaluate(lambda value: dates.parse_timestamp(value, pattern), inputs)
    assert parsed == [datetime(*moment), *[None] * 5]


@pytest.mark.parametrize("pattern", ["MM-dd", "yyyy-QQ", "yyyy-yy"])
def test_parse_timestamp_rejects_unsupported_format(spark, pattern):
    with pytest.raises(ValueError, match=pattern):
        dates.parse_timestamp(lit(""), pattern)
