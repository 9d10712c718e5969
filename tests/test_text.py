"""Test parsing of numbers, dates and null markers from source strings. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from creaseline.functions import text
from creaseline.session import create_sibling_session, create_local_frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Return a function that maps each input string to the result of a SQL expression over ``value``."""
    session = create_sibling_session(spark, {"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(sql, values):
        return dict(
            create_local_frame(session, [(value,) for value in values], "value string")
            .selectExpr("value", sql)
            .collect()
        )

    return evaluate_expression


def test_parse_integer_accepts_only_signed_ascii_digits_in_range(evaluate):
    valid_cases = {
        "7": 7,
        "007": 7,
        "+5": 5,
        "-1": -1,
        " \t12\r\n": 12,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_values = [
        "2147483648",
        "12.0",
        "1e3",
        "1,0",
        "1_0",
        "7 runs",
        "- 1",
        "\u00a07",
        "\x017",
        "٣",
        "NULL",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_values)
    assert evaluate(text.parse_integer("value", "int"), expected) == expected


def test_parse_date_accepts_only_valid_month_day_year_dates(evaluate):
    valid_cases = {
        "4/8/1990": date(1990, 4, 8),
        "04/08/1990": date(1990, 4, 8),
        "2/29/2016": date(2016, 2, 29),
    }
    invalid_values = [
        "2/29/2015",
        "13/1/2015",
        "0/1/2015",
        "1990-04-08",
        "4/8/90",
        "4/8/1990 0:00",
        "4/8/1990\n",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_values)
    assert evaluate(text.parse_date("value"), expected) == expected


def test_null_marker_detection_trims_whitespace_and_is_case_sensitive(evaluate):
    padded_markers = [
        f"{space}{marker}{space}"
        for marker in text.NULL_MARKERS
        for space in ("", *text.WHITE_SPACE)
    ]
    expected = dict.fromkeys([*padded_markers, "NA\u3000\t"], True) | {None: None}
    expected |= dict.fromkeys(
        ["na", "Null", "NAN", "N A", "NULLS", "\u200bNA", "é", " x"], False
    )
    assert evaluate(text.is_null_marker("value"), expected) == expected


def test_quoting_preserves_special_characters_in_identifiers_and_literals(spark):
    value = "it's a `b`\\c.d"
    assert spark.sql(
        f"SELECT {text.literal(value)} AS {text.quoted(value)}"
    ).first().asDict() == {value: value}


def test_parse_number_accepts_integers_with_zero_fractional_part(spark):
    values = [
        "4.0",
        " -4.00\t",
        "4.",
        "4.5",
        "99999999999",
        "1e3",
        "NaN",
        "inf",
        "1d",
        None,
    ]
    df = create_local_frame(spark, [(value,) for value in values], "value string")
    int_expr, double_expr = (
        text.parse_number("value", dtype) for dtype in ("int", "double")
    )
    parsed_rows = df.selectExpr(int_expr, f"string({double_expr})").collect()
    assert [int_value for int_value, _ in parsed_rows] == [4, -4, *[None] * 8]
    expected_doubles = [
        "4.0",
        "-4.0",
        "4.0",
        "4.5",
        "9.9999999999E10",
        "1000.0",
        "NaN",
        None,
        None,
        None,
    ]
    assert [double_value for _, double_value in parsed_rows] == expected_doubles
