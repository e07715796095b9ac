"""Tests for the strict parsing, text and date column expressions."""

import hashlib
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.sessions import changed_settings
from tillhouse.functions import dates, text
from tillhouse.functions.parsing import parse
from tillhouse.operators.frames import create_literal_df
from tillhouse.schema import Bounds

# The malformed numbers and dates below are synthetic test data.
PARSING_CASES = {
    "int": {
        **dict.fromkeys(
            ("7", "007", "+7", " 7 ", "\t7\r\n", "\v7\f", "0" * 50 + "7"), 7
        ),
        "-2147483648": -(2**31),
        **dict.fromkeys(
            (None, "", " ", "7.0", "7.", "1e2", "1,200", "+", "+ 7", "2147483648"), None
        ),
        **dict.fromkeys(("٧", "\x017", "7\x7f", "7\xa0", "7\x85", "7\u2028"), None),
    },
    "decimal(12,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" + "9" * 60: Decimal("1.00"),
        " .5 ": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "1.25E+2": Decimal("125.00"),
        "-0." + "0" * 200_000 + "125e200001": Decimal("-1.25"),
        "7" + "0" * 200_000 + "e-200000": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            ("-0.004", "1e-400", "1e-999999999", "0e999", "0.0e99999999999"), Decimal(0)
        ),
        **dict.fromkeys(
            (
                "9999999999.995",
                "1e10",
                "1e999999999",
                "NaN",
                "Infinity",
                "1,5",
                "$1",
                ".",
                "1e",
            ),
            None,
        ),
    },
    "date": {
        **dict.fromkeys(("1/3/2021", "01/03/2021", " 1/3/2021\n"), date(2021, 1, 3)),
        "2/29/2000": date(2000, 2, 29),
        "1/1/0001": date(1, 1, 1),
        "10/9/1582": date(1582, 10, 9),
        "12/30/2011": date(2011, 12, 30),
        **dict.fromkeys(
            ("2/29/1900", "2/30/2021", "25/3/2021", "0/1/2021", "1/1/0000", "5/4/21"),
            None,
        ),
        **dict.fromkeys(
            ("001/3/2021", "1/3/02021", "2021-01-03", "1/3/2021 0:00", ""), None
        ),
    },
}


def evaluate(spark, values, expression, data_type="string") -> dict:
    """Evaluate an expression over column ``x`` and map each input value to its result."""
    df = create_literal_df(spark, ([value] for value in values), f"x {data_type}")
    return dict(
        zip(values, (row[0] for row in df.select(expression).collect()), strict=True)
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", PARSING_CASES)
def test_parse_accepts_only_documented_formats(spark, data_type, ansi):
    # This time zone skipped 30 December 2011, which must still parse as a valid date.
    with changed_settings(
        spark,
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"},
    ):
        assert (
            evaluate(spark, PARSING_CASES[data_type], parse("x", data_type))
            == PARSING_CASES[data_type]
        )


def test_bounds_apply_after_rounding(spark):
    expected = {
        "5.04": Decimal("5.0"),
        "5.05": None,
        "-0.04": Decimal(0),
        "-0.05": None,
        "100": None,
    }
    assert (
        evaluate(spark, expected, parse("x", "decimal(3,1)", Bounds(0, 5))) == expected
    )


def test_parse_matches_python_decimal_on_random_strings(spark):
    def reference_parse(value: str):
        stripped = value.strip(" ")
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", stripped)
            or Decimal(stripped).copy_abs() > 1000
        ):
            return None
        number = Decimal(stripped).quantize(Decimal("0.1"), ROUND_HALF_UP)
        return number if abs(number) < 100 else None

    rng = random.Random(1)
    values = {
        "".join(rng.choices("0045599.+-e ", k=rng.randrange(1, 9))) for _ in range(5000)
    }
    assert evaluate(spark, values, parse("x", "decimal(3,1)")) == {
        value: reference_parse(value) for value in values
    }


def test_parse_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="double"):
        parse("x", "double")


def test_blank_is_null_or_empty_but_not_whitespace(spark):
    assert evaluate(spark, (None, "", " "), text.non_blank("x")) == {
        None: False,
        "": False,
        " ": True,
    }
    assert evaluate(spark, (None, "", " "), text.blank_to_null("x")) == {
        None: None,
        "": None,
        " ": " ",
    }


def test_normalisation_affects_only_spaces_and_ascii_letters(spark):
    expected = {" A@B ": "a@b", "\tA": "\ta", "ÉİK": "Éİk", "  ": None, None: None}
    assert evaluate(spark, expected, text.normalise_for_matching("x")) == expected


def test_natural_key_treats_null_as_empty_and_does_not_escape_delimiters(spark):
    df = create_literal_df(
        spark,
        [(None, "é"), ("", "é"), ("A|B", "C"), ("A", "B|C")],
        "a string, b string",
    )
    keys = [row[0] for row in df.select(text.natural_key(["a", "b"])).collect()]
    assert keys == [
        hashlib.md5(joined.encode()).hexdigest()
        for joined in ("|é", "|é", "A|B|C", "A|B|C")
    ]


def test_calendar_attributes_for_a_sunday(spark):
    date_df = create_literal_df(spark, [[date(2021, 1, 3)]], "d date").withColumn(
        "index", dates.month_index("d")
    )
    row = date_df.select(
        dates.date_key("d"),
        *dates.calendar_parts("d", "year", "quarter", "month", "day", "day_of_week"),
        dates.week_start("d"),
        dates.month_start("index"),
        *dates.year_and_month("index"),
    ).first()
    assert tuple(row) == (
        20210103,
        2021,
        1,
        1,
        3,
        7,
        date(2020, 12, 28),
        date(2021, 1, 1),
        2021,
        1,
    )


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = evaluate(spark, timestamps, dates.utc_date("x"), "timestamp")
    assert actual == {timestamp: timestamp.date() for timestamp in timestamps}


def test_check_status_fails_on_null_condition(spark):
    assert evaluate(spark, (0, 1, None), text.check_status(F.col("x") == 0), "int") == {
        0: "PASS",
        1: "FAIL",
        None: "FAIL",
    }
