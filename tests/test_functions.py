"""Scalar casts and names on small invented values, including the ones that must fail."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import (
    fallback,
    is_decimal_text,
    is_int_text,
    is_iso_timestamp_text,
    iso_timestamp,
    missing_to_null,
    month_name,
    strict_decimal,
    strict_int,
    weekday_name,
)


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("x")).first().x


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-10-02 10:56:33", dt.datetime(2017, 10, 2, 10, 56, 33)),
        ("2017-06-17T04:37:27", dt.datetime(2017, 6, 17, 4, 37, 27)),
        ("not-a-date", None),
        ("20170110", None),
        ("10/01/2017 14:00", None),
        ("2017-02-30 10:00:00", None),
        ("2017-01-10", None),
        (" 2017-01-10 10:00:00", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_timestamps_are_lenient(spark, text, expected):
    assert one(spark, text, iso_timestamp) == expected
    assert bool(one(spark, text, is_iso_timestamp_text)) == (expected is not None)


def test_no_time_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert one(spark, "2017-10-15 00:30:00", iso_timestamp) == dt.datetime(2017, 10, 15, 0, 30)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("text, expected", [("19.995", Decimal("20.00")), ("-0.005", Decimal("-0.01")), ("7", Decimal("7.00")), (None, None)])
def test_money_rounds_half_up(spark, text, expected):
    assert one(spark, text, lambda c: strict_decimal(c, "price")) == expected


@pytest.mark.parametrize("text", ["x", "100000000", "99999999.995", "NaN"])
def test_bad_money_stops_the_job(spark, text):
    assert not one(spark, text, is_decimal_text)
    with pytest.raises(Exception):
        one(spark, text, lambda c: strict_decimal(c, "price"))


@pytest.mark.parametrize("text", ["1.0", "x", "99999999999", " 2"])
def test_bad_integers_stop_the_job(spark, text):
    assert not one(spark, text, is_int_text)
    with pytest.raises(Exception):
        one(spark, text, lambda c: strict_int(c, "order_item_id"))


def test_integers_and_nulls(spark):
    assert one(spark, "12", lambda c: strict_int(c, "n")) == 12
    assert one(spark, None, lambda c: strict_int(c, "n")) is None


def test_ansi_setting_does_not_matter(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            one(spark, "x", lambda c: strict_decimal(c, "price"))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("text, expected", [("NA", None), (" NA", " NA"), ("", None), ("null", None), ("Na", "Na")])
def test_missing_value_tokens(spark, text, expected):
    assert one(spark, text, missing_to_null) == expected


def test_names_and_fallback(spark):
    row = spark.createDataFrame([(dt.date(2016, 1, 1), None, "b")], "d date, a string, b string").select(
        month_name("d").alias("m"), weekday_name("d").alias("w"), fallback("a", "b", default="z").alias("f"),
        fallback("a", default="z").alias("g"),
    ).first()
    assert (row.m, row.w, row.f, row.g) == ("January", "Friday", "b", "z")


def test_trailing_line_breaks_are_not_part_of_a_number_or_time(spark):
    rows = spark.createDataFrame([("5\n", "2018-01-01 10:00:00\n")], "n string, t string")
    found = rows.select(is_int_text("n").alias("n"), iso_timestamp("t").alias("t")).first()
    assert found.n is False and found.t is None
