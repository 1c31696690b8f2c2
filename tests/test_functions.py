"""Scalar expressions: lenient conversion, calendar parts, exact means, collation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.functions import scalars as X
from emporium.operators.aggregates import greatest_ci


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_lenient_timestamp(spark):
    c = F.col("v")
    assert _one(spark, X.lenient_timestamp(c), "2017-02-03 10:11:12") == dt.datetime(2017, 2, 3, 10, 11, 12)
    for bad in ["0000-00-00 00:00:00", "2017-02-30 10:00:00", "2017-01-01 24:00:00", "2017-01-01", "x"]:
        assert _one(spark, X.lenient_timestamp(c), bad) is None, bad


def test_lenient_numbers(spark):
    c = F.col("v")
    assert _one(spark, X.lenient_int(c), "12") == 12
    for bad in ["12x", "5 estrelas", "1.5", "99999999999"]:
        assert _one(spark, X.lenient_int(c), bad) is None, bad
    assert _one(spark, X.lenient_decimal(c, 10, 2), "1.005") == Decimal("1.01")
    assert _one(spark, X.lenient_decimal(c, 10, 2), "-1.005") == Decimal("-1.01")
    assert _one(spark, X.lenient_decimal(c, 12, 8), "-23.545298615") == Decimal("-23.54529862")
    for bad in ["12,50", "-4O.12", "12x"]:
        assert _one(spark, X.lenient_decimal(c, 10, 2), bad) is None, bad


def test_empty_policies(spark):
    c = F.col("v")
    money = S.ColumnSpec("m", S.DECIMAL, S.ZERO)
    weight = S.ColumnSpec("w", S.INT, S.NULL)
    city = S.ColumnSpec("c", S.TEXT, S.BLANK)
    assert _one(spark, X.convert(c, money), "") == Decimal("0.00")
    assert _one(spark, X.convert(c, money), None) == Decimal("0.00")
    assert _one(spark, X.convert(c, weight), "") is None
    assert _one(spark, X.convert(c, city), None) == ""


def test_trim_only_spaces(spark):
    assert _one(spark, X.trim_spaces(F.col("v")), "\t a \t ") == "\t a \t"
    assert _one(spark, X.trim_spaces(F.col("v")), "  a  ") == "a"


def test_date_parts(spark):
    d = F.col("v")
    assert _one(spark, X.date_key(d), dt.date(2016, 1, 1), "v date") == 20160101
    assert _one(spark, X.month_name(d), dt.date(2016, 1, 1), "v date") == "January"
    assert _one(spark, X.day_name(d), dt.date(2016, 1, 1), "v date") == "Friday"
    assert _one(spark, F.dayofweek(d), dt.date(2016, 1, 1), "v date") == 6
    assert _one(spark, F.weekofyear(d), dt.date(2016, 1, 1), "v date") == 53


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("30.00"),), (Decimal("10.01"),)], "v decimal(12,2)")
    assert df.agg(X.exact_mean(F.col("v"), 2, 2)).first()[0] == Decimal("20.01")
    neg = spark.createDataFrame([(Decimal("-30.00"),), (Decimal("-10.01"),)], "v decimal(12,2)")
    assert neg.agg(X.exact_mean(F.col("v"), 2, 2)).first()[0] == Decimal("-20.01")
    ints = spark.createDataFrame([(1,), (2,)], "v int")
    assert ints.agg(X.exact_mean(F.col("v"), 1)).first()[0] == Decimal("1.5")
    none = spark.createDataFrame([(None,)], "v int")
    assert none.agg(X.exact_mean(F.col("v"), 1)).first()[0] is None


def test_greatest_ci_shows_binary_smallest_spelling(spark):
    # Made-up city spellings of one zip prefix.
    rows = [("z", "água"), ("z", "zebra"), ("y", "São Paulo"), ("y", "sao paulo"), ("y", "SAO PAULO"),
            ("x", "b "), ("x", "B")]
    df = spark.createDataFrame(rows, "zip string, city string")
    got = dict((r[0], r[1]) for r in greatest_ci(df, ["zip"], "city", "best").collect())
    assert got == {"z": "zebra", "y": "SAO PAULO", "x": "b "}
