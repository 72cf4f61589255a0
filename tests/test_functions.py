"""Tests for the datetime, numeric and JSON column functions."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import array, col, lit

from haulyard.functions.json_text import object_keys, parse_string_array
from haulyard.functions.numbers import percent, safe_divide
from haulyard.functions.times import (
    last_date_before,
    parse_iso_timestamp,
    build_period_filters,
    utc_date,
)
from tests.support import assert_rows_equal, create_df, parse_utc


def evaluate_column(spark, column, values, data_type="string"):
    return create_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select("value", column)


def test_parse_iso_timestamp_returns_utc_or_null_if_invalid(spark):
    cases = {
        "2025-03-09T02:30:00Z": parse_utc("2025-03-09T02:30"),
        "2025-03-09T02:30:00": parse_utc("2025-03-09T02:30"),
        "2025-03-09 02:30": parse_utc("2025-03-09T02:30"),
        "2025-03-09": parse_utc("2025-03-09"),
        "20250309T023000+0130": parse_utc("2025-03-09T01:00"),
        "2025-03-09T20:30:00-06:00": parse_utc("2025-03-10T02:30"),
        "2025-03-09T20:30-06": parse_utc("2025-03-10T02:30"),
        "2025-03-09T02:30:00,25Z": parse_utc("2025-03-09T02:30:00.25"),
        "2025-03-09T02:30:00.123456789Z": parse_utc("2025-03-09T02:30:00.123456"),
        "2024-02-29T23:59:59Z": parse_utc("2024-02-29T23:59:59"),
        "2025-02-29T00:00:00Z": None,
        "2025-13-01T00:00:00Z": None,
        "2025-03-09T25:00:00Z": None,
        "31/02/2025 10:15": None,
        "10:15": None,
        "now": None,
        "": None,
        None: None,
    }
    assert_rows_equal(
        evaluate_column(spark, parse_iso_timestamp("value"), cases), cases.items()
    )


def test_date_functions_use_utc_including_before_epoch(spark):
    cases = {
        parse_utc("2025-01-01"): [date(2025, 1, 1), date(2024, 12, 31)],
        parse_utc("2025-01-01T00:00:00.000001"): [date(2025, 1, 1), date(2025, 1, 1)],
        parse_utc("1969-12-31T23:59:59.5"): [date(1969, 12, 31), date(1969, 12, 31)],
    }
    dates = array(utc_date("value"), last_date_before("value"))
    assert_rows_equal(evaluate_column(spark, dates, cases, "timestamp"), cases.items())


def test_each_timestamp_matches_exactly_one_period_filter(spark):
    cases = {
        parse_utc("2024-12-31T23:59:59.999999"): [True, False, False],
        parse_utc("2025-01-01"): [False, True, False],
        parse_utc("2025-02-01"): [False, False, True],
    }
    conditions = array(
        *build_period_filters("value", [date(2025, 1, 1), date(2025, 2, 1)])
    )
    assert_rows_equal(
        evaluate_column(spark, conditions, cases, "timestamp"), cases.items()
    )


def test_ratios_are_null_for_zero_or_null_denominator(spark):
    cases = {4: [0.25, 25.0], 0: [None, None], None: [None, None]}
    ratios = array(safe_divide(lit(1), "value"), percent(lit(1), "value"))
    assert_rows_equal(evaluate_column(spark, ratios, cases, "int"), cases.items())


def test_object_keys_requires_valid_json_object(spark):
    # The invalid inputs are synthetic.
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1},{"b":2}',
        '{"a":1}]}',
        "{'a':1}",
        '[{"a":1}]',
        "",
    ]
    invalid += ['{"a":1},"b":{"c":2}', '{"a":1},"closed":true}', '{"a":[NaN],"b":1}']
    cases = {
        ' {"a":{"b":1},"a":2,"c.d":null} ': ["a", "c.d"],
        "{}": [],
        **dict.fromkeys(invalid),
    }
    assert_rows_equal(
        evaluate_column(spark, object_keys(col("value")), cases), cases.items()
    )


def test_parse_string_array_requires_json_array_of_strings(spark):
    invalid = ['["a",1]', '["a",null]', '["a"]]', '"a"', "a"]
    cases = {'[ "a\\"]", "\\u00e9" ]': ['a"]', "é"], "[]": [], **dict.fromkeys(invalid)}
    assert_rows_equal(
        evaluate_column(spark, parse_string_array(col("value")), cases), cases.items()
    )
