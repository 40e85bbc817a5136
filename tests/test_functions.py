"""Test column expressions on hand-picked values."""

import sys
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import functions as F

from pricecrate.functions.amounts import WEIGHT_PARSING_STEPS, amount, per_kilogram
from pricecrate.functions.cards import chunks
from pricecrate.functions.text import (
    clean_text,
    collapse_spaces,
    is_blank,
    product_words,
    strip_text,
)
from pricecrate.functions.times import seconds_between, utc_day, utc_month, utc_week
from tests.support.compare import assert_rows_equal


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(index, value) for index, (value, _) in enumerate(cases)],
            f"at int, value {data_type}",
        )
        assert_rows_equal(
            input_df.select("at", column_fn(F.col("value"))),
            [(index, expected) for index, (_, expected) in enumerate(cases)],
        )

    return assert_cases


def test_whitespace_handling_matches_python(check):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    non_whitespace = [
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\x00",
        "\x1b",
    ]
    texts = [f"{char}{char}a{char} b{char}" for char in whitespace + non_whitespace]
    check(strip_text, [(text, text.strip()) for text in texts])
    check(collapse_spaces, [(text, " ".join(text.split())) for text in texts])
    check(clean_text, [(" N/A\n", None), ("\t", None), (None, None), ("n/a", "n/a")])
    check(
        is_blank,
        [
            (f"{char}N/A{char}", char in whitespace)
            for char in whitespace + non_whitespace
        ]
        + [("", True), (None, True)],
    )


def test_amount_parsing(check):
    cases = {
        "Rs. 1,240.5 - 1,300": "1240.50",
        "₹1,,2": "1.00",
        "-3.": "3.00",
        "1.005": "1.01",
        "0" * 50 + "7": "7.00",
    }
    cases |= {"9999999999.994": "9999999999.99", "2." + "4" * 60: "2.44", ".5": "5.00"}
    invalid_inputs = [
        "0.004",
        "9999999999.995",
        "1" * 50,
        "1," * 20_000,
        "NR",
        "१२",
        "",
        None,
    ]
    check(
        amount,
        [(text, Decimal(value)) for text, value in cases.items()]
        + [(text, None) for text in invalid_inputs],
    )


def test_weight_parsing(check):
    cases = {
        "2 x 250 g": 500,
        "1 pc (400-600 g)": 600,
        "3X1.5Kg": 4500,
        "500gm, 1 kg": 500,
        "0.5 g": 1,
        "1000 kg": 10**6,
    }
    cases |= {
        "1.5 x 200 g": 1000,
        "2  x 5 g": 5,
        "2 x 3 x 4 g": 12,
        "5 grams or 7 g.": 7,
        "1,500 g": 500,
    }
    cases |= dict.fromkeys(
        [
            "1 bunch",
            "0.4 g",
            "0 x 5 kg",
            "1000.001 kg",
            "5  kg",
            "9" * 40 + " g",
            "9" * 40 + "x1g",
            None,
        ]
    )
    check(
        lambda text: reduce(
            lambda value, step: step(value), WEIGHT_PARSING_STEPS, text
        ),
        list(cases.items()),
    )


def test_price_per_kilogram_rounds_half_up(check):
    cases = [
        (2000, Decimal("0.01")),
        (2001, Decimal("0.00")),
        (3, Decimal("3.33")),
        (None, None),
    ]
    check(
        lambda grams: per_kilogram(F.lit(Decimal("0.01")).cast("decimal(12,2)"), grams),
        cases,
        "bigint",
    )


def test_product_words(check):
    check(
        product_words,
        [
            ("RED onion-Red 2 x 250g", ["onion", "red"]),
            ("प्याज़ (Jalapeño)", ["jalapeño", "प्याज़"]),
            ("1 kg", []),
        ],
    )


def test_chunks(check):
    check(
        lambda cells: chunks(cells, 2),
        [([], []), ([1], []), ([1, 2, 3, 4, 5], [[1, 2], [3, 4]])],
        "array<int>",
    )


def test_time_functions_use_utc_regardless_of_session_timezone(check):
    sunday_night = datetime(2024, 3, 31, 23, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 12, tzinfo=UTC)
    check(
        lambda timestamp: F.array(
            utc_day(timestamp), utc_week(timestamp), utc_month(timestamp)
        ),
        [
            (sunday_night, [date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1)]),
            (before_epoch, [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)]),
        ],
        "timestamp",
    )
    duration_cases = [
        (sunday_night + timedelta(microseconds=micros), Decimal(expected))
        for micros, expected in ((5000, "0.01"), (4999, "0"), (-5000, "-0.01"))
    ]
    check(
        lambda timestamp: seconds_between(F.lit(sunday_night), timestamp),
        duration_cases,
        "timestamp",
    )
