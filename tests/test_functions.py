"""Tests for column expressions on synthetic text, both valid and deliberately malformed."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from macroloom import functions
from tests.inputs import day


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each tuple of arguments."""

    def run(function, arguments, *dtypes):
        column_names = [f"c{index}" for index in range(len(dtypes))]
        df = spark.createDataFrame(
            arguments,
            ", ".join(f"{name} {dtype}" for name, dtype in zip(column_names, dtypes)),
        )
        return [
            row[0] for row in df.select(function(*map(F.col, column_names))).collect()
        ]

    return run


@pytest.fixture
def assert_reads(evaluate):
    def check(function, valid: dict, invalid: list):
        expected = valid | dict.fromkeys([*invalid, "", " ", None])
        assert (
            dict(
                zip(
                    expected,
                    evaluate(function, [(text,) for text in expected], "string"),
                )
            )
            == expected
        )

    return check


def test_parses_iso_dates(assert_reads):
    valid = {
        "2024-02-29": day("2024-02-29"),
        "2024-03": day("2024-03-01"),
        "2024-03 ": day("2024-03-01"),
        "\xa0 2024-03-05\t\r\n": day("2024-03-05"),
        "2024-03-05T23:59:59-03:00": day("2024-03-05"),
        "2024-03-05 01:00:00": day("2024-03-05"),
        "0001-01-01": day("0001-01-01"),
    }
    invalid = [
        "2023-02-29",
        "2024-13",
        "2024",
        "2024-3-5",
        "05-03-2024",
        "2024-03-05x",
        "2024-03 10:00",
        "0000-01-01",
    ]
    assert_reads(functions.parse_date, valid, invalid)


def test_parses_dates_with_custom_patterns(assert_reads):
    def make_parser(*patterns):
        return lambda text: functions.parse_any_date(text, patterns)

    valid = {
        "05/01/2025": day("2025-01-05"),
        "\xa05/1/2025 ": day("2025-01-05"),
        "29/2/2024": day("2024-02-29"),
    }
    assert_reads(
        make_parser("D/M/YYYY"),
        valid,
        ["31/02/2025", "01/13/2025", "5/1/25", "5-1-2025", "2025-01-05", "1/1/0000"],
    )
    valid = {
        "01.05.2025": day("2025-01-05"),
        "13.05.2025": day("2025-05-13"),
        "20250105": day("2025-01-05"),
    }
    assert_reads(
        make_parser("MM.DD.YYYY", "DD.MM.YYYY", "YYYYMMDD"),
        valid,
        ["1.5.2025", "01x05x2025", "2025015"],
    )
    assert_reads(make_parser(), {}, ["2025-01-05"])


@pytest.mark.parametrize(
    "pattern", ["", "D/M/YY", "M/YYYY", "D/D/YYYY", "D MMM YYYY", "d/m/yyyy"]
)
def test_date_pattern_requires_each_field_exactly_once(pattern):
    with pytest.raises(ValueError, match="date pattern"):
        functions.parse_date_as("text", pattern)


def test_strict_date_parsing_raises_on_invalid_text_but_allows_null(evaluate):
    def parse_strict(text):
        return functions.parse_date(text, strict=True)

    assert evaluate(parse_strict, [("2024-03-05",), (None,)], "string") == [
        day("2024-03-05"),
        None,
    ]
    with pytest.raises(PySparkException, match="not an ISO date: soon"):
        evaluate(parse_strict, [("soon",)], "string")


def test_parses_day_first_dates(assert_reads):
    valid = dict.fromkeys(["05-01-2024", "5-1-2024", " 05-1-2024\n"], day("2024-01-05"))
    invalid = [
        "31-02-2024",
        "05/01/2024",
        "2024-01-05",
        "5-1-24",
        "05-01-2024 10:00",
        "1-1-0000",
    ]
    assert_reads(functions.parse_date_dmy, valid, invalid)


def test_parses_plain_numbers(assert_reads):
    valid = {
        "12": 12.0,
        " +1.5\xa0": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "2.5E-1": 0.25,
        "1e308": 1e308,
    }
    invalid = [
        "1d",
        "1f",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "12 %",
        "0x1p3",
        "-",
        ".",
        "+-1",
        "1 2",
        "s/d",
    ]
    assert_reads(functions.coerce_number, valid, invalid)


def test_parses_decimal_comma_numbers(assert_reads):
    valid = {"1.234,56": 1234.56, "1.500": 1500.0, "12.5": 125.0, " -0,5\n": -0.5}
    assert_reads(functions.parse_locale_number, valid, ["-", "1,2,3", "$ 5"])


def test_non_finite_numbers_become_null(evaluate):
    numbers = [0.0, -1.5, 5e-324, 1.7e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(functions.nan_to_null, [(n,) for n in numbers], "double") == [
        *numbers[:4],
        None,
        None,
        None,
        None,
    ]


def test_converts_year_and_month_name_to_date(evaluate):
    cases = [
        (2024.0, "Dec"),
        (2024.5, "Jan"),
        (999.0, "Jan"),
        (1e300, "Jan"),
        (2024.0, "JAN"),
        (None, "Jan"),
    ]
    assert (
        evaluate(functions.year_month_to_date, cases, "double", "string")
        == [day("2024-12")] + [None] * 5
    )


def test_period_keys(evaluate):
    def build_period_keys(date):
        return F.struct(
            functions.month_bucket(date),
            *(functions.format_period(date, g) for g in ("month", "day")),
        )

    assert evaluate(build_period_keys, [(day("2024-12-31"),)], "date") == [
        (day("2024-12"), "2024-12", "2024-12-31")
    ]


@pytest.mark.parametrize(
    ("mode", "pattern", "expected"),
    [
        ("exact", "ITCRM", [True, False, False]),
        ("equals", "itcrm", [True, True, False]),
        ("contains", "japón", [False, False, True]),
        ("contains", "japon", [False, False, False]),
        ("prefix", "itcrm ", [False, False, True]),
        ("suffix", "crm", [True, True, False]),
    ],
)
def test_label_matching(evaluate, mode, pattern, expected):
    labels = [("ITCRM",), ("\titcrm\xa0",), ("ITCRM JAPÓN\n",)]
    assert (
        evaluate(
            lambda label: functions.match_label(label, pattern, mode), labels, "string"
        )
        == expected
    )


def test_rejects_unknown_match_mode(spark):
    with pytest.raises(ValueError, match="unknown match mode"):
        functions.match_label("header", "x", "regex")


def test_price_arithmetic_returns_null_on_zero_divisor_or_null_input(evaluate):
    pairs = [(1500.0, 1000.0), (1.0, 0.0), (None, 1.0)]
    assert evaluate(functions.premium_pct, pairs, "double", "double") == [
        50.0,
        None,
        None,
    ]
    assert evaluate(functions.deflate, pairs, "double", "double") == [1.5, None, None]
    assert evaluate(
        functions.real_rate, [(50.0, 25.0), (5.0, -100.0)], "double", "double"
    ) == [20.0, None]


@pytest.mark.parametrize(
    "first",
    [
        lambda text: functions.json_at(functions.parse_json(text), "$[0]", "string"),
        lambda text: F.get(functions.parse_json_as(text, "array<string>"), 0),
    ],
    ids=["variant", "typed"],
)
def test_malformed_json_is_not_partially_parsed(assert_reads, first):
    invalid = [
        "[1, 2",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        '[1],"a":2',
        "['a']",
        "[NaN]",
        "[1,]",
        "<html>",
    ]
    assert_reads(first, {" [ 1 ,\n2 ] ": "1", '["a", {}]': "a"}, invalid)


def test_parses_json_number_arrays(assert_reads):
    def parse_numbers(text):
        items = functions.json_numbers(
            functions.json_at(
                functions.parse_json(text, allow_nan=True), "$", "variant"
            )
        )
        return F.transform(items, lambda item: functions.nan_to_null(item))

    valid = {
        "[1, 0.1, null, NaN, -Infinity, 1e400]": [1.0, 0.1, None, None, None, None],
        '[1, " 2.5", "1d", true, [3], ""]': [1.0, 2.5, None, None, None, None],
        "[0.30000000000000004, 1.2345678901234567e-300]": [
            0.30000000000000004,
            1.2345678901234567e-300,
        ],
        "[]": [],
    }
    assert_reads(parse_numbers, valid, ['"[1]"', "{}", "1", "null"])
