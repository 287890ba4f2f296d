"""Cast rules on small hand-made values, failures included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cadence.functions import coerce


def _cast(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_strict_integer_truncates_toward_zero(spark):
    assert _cast(spark, ["7", "7.0", "-1.9", "1e3", "+5"], coerce.cast_int_strict) == [7, 7, -1, 1000, 5]


def test_integers_are_cut_not_rounded(spark):
    values = ["-1.99999999999999999999", "0.99999999999999999999", ".9", "-.5", "9223372036854775807.9", "3."]
    assert _cast(spark, values, coerce.cast_int_strict) == [-1, 0, 0, 0, 9223372036854775807, 3]


def test_integers_with_an_exponent_are_cut_exactly(spark):
    values = {
        "1.9999999999999999999e0": 1, "-19.99999999999999999999e-1": -1, "9.223372036854775807E18": 9223372036854775807,
        "12345e-2": 123, ".9e1": 9, "-.5e0": 0, "0e999999999999": 0, "1e-999999999999": 0, "+0.00000000000000000000000012e26": 12, "3.e2": 300,
    }
    assert _cast(spark, list(values), coerce.cast_int_strict) == list(values.values())
    for bad in ("1e19", "1e999999999999", "9223372036854775808e0"):
        with pytest.raises(PySparkException):
            _cast(spark, [bad], coerce.cast_int_strict)


@pytest.mark.parametrize("bad", [None, "x", "100000000000000000000", "1,234", "12.5.0", " 7"])
def test_strict_integer_fails_on_missing_or_junk(spark, bad):
    with pytest.raises(PySparkException):
        _cast(spark, ["1", bad], coerce.cast_int_strict)


def test_nullable_integer_keeps_null_and_whole_numbers(spark):
    assert _cast(spark, ["274.0", None, "290", "2.9e2", "2740.0e-1"], coerce.cast_int_nullable) == [274, None, 290, 290, 274]


@pytest.mark.parametrize("bad", ["274.5", "274.00000000000000000001", "2.7400000000000000000001e2", "2.745e2", "x", "100000000000000000000"])
def test_nullable_integer_fails_on_fraction_junk_or_excess(spark, bad):
    with pytest.raises(PySparkException):
        _cast(spark, [bad], coerce.cast_int_nullable)


def test_lenient_decimal(spark):
    got = _cast(
        spark,
        ["1.5", "1e3", "1,234", "NaN", "$19.99", "12.5.0", ".5", "-3", "12.34565", None],
        coerce.cast_decimal_lenient,
    )
    assert got == [
        Decimal("1.5000"), Decimal("1000.0000"), None, None, None, None,
        Decimal("0.5000"), Decimal("-3.0000"), Decimal("12.3457"), None,
    ]


def test_lenient_double_never_nan_or_infinite(spark):
    assert _cast(spark, ["1.5", "NaN", "Infinity", "1e400", "x"], coerce.cast_double_lenient) == [
        1.5, None, None, None, None,
    ]


def test_truthy_flag(spark):
    values = ["True", "1", "2", "no", None, "yes", "False", "FALSE", "0", "0.0", "-0"]
    assert _cast(spark, values, coerce.cast_bool_truthy) == [
        True, True, True, True, True, True, False, False, False, False, False,
    ]


def test_string_keeps_leading_zeros_and_null(spark):
    assert _cast(spark, ["007", None], coerce.cast_string) == ["007", None]


def test_mixed_dates(spark):
    got = _cast(
        spark,
        ["2021-06", "6/15/2021", "2021/6/5", "20210615", "2021-06-15 13:45:00", "2021-06-15", None],
        coerce.parse_date_mixed,
    )
    assert got == [
        dt.datetime(2021, 6, 1), dt.datetime(2021, 6, 15), dt.datetime(2021, 6, 5),
        dt.datetime(2021, 6, 15), dt.datetime(2021, 6, 15, 13, 45), dt.datetime(2021, 6, 15), None,
    ]


@pytest.mark.parametrize("bad", ["junk", "2023-02-30", "2021-13", "2021-06-15 junk", "2021"])
def test_mixed_dates_fail_on_junk_or_impossible_dates(spark, bad):
    with pytest.raises(PySparkException):
        _cast(spark, [bad], coerce.parse_date_mixed)


def test_lenient_dates_null_junk(spark):
    got = _cast(spark, ["2021-06-15", "2021-02-30", "junk", "TBD", "00/00/0000"], coerce.parse_date_lenient)
    assert got == [dt.datetime(2021, 6, 15), None, None, None, None]


def test_date_format_kinds(spark):
    got = _cast(
        spark,
        ["2021-06-15", "2021-06-15 00:00:00", "2021-06", "6/5/2021", "2021/6/5", "20210605",
         "2023-02-30", "TBD", None],
        coerce.date_format_kind,
    )
    assert got == [
        "date", "datetime", "year_month", "month_day_year", "year_month_day_slash", "compact",
        "invalid", "invalid", "null",
    ]


def test_typed_strict_column_only_checks_null(spark):
    df = spark.createDataFrame([(5,), (None,)], "v bigint")
    with pytest.raises(PySparkException):
        df.select(coerce.cast_int_strict("v", typed=True)).collect()
