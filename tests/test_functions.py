import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktake.functions import (
    choose, compact_to_date, format_dollars, money_text,
    month_label, month_name, parse_month_label,
)
from stocktake.functions.sql import register_sql_functions


def test_dollars_round_half_away_from_zero(spark):
    values = ["18", "1234.5", "0", "-5", "2.675", "1.0050", "0.0049", None,
              "-2.675", "1234567.891", "123456789012345.6789"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.col("v").cast("decimal(19,4)").alias("p"))
    got = [r[0] for r in df.select(format_dollars("p")).collect()]
    assert got == ["$18.00", "$1234.50", "$0.00", "$-5.00", "$2.68", "$1.01",
                   "$0.00", None, "$-2.68", "$1234567.89",
                   "$123456789012345.68"]
    texts = [r[0] for r in df.select(money_text("p")).collect()]
    assert [None if t is None else "$" + t for t in texts] == got


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT toDollars(2.675) AS d, parseDate(DATE'2017-01-31') AS l").first()
    assert row.d == "$2.68" and row.l == "January, 2017"


def test_month_label_and_names(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 31),), (dt.date(999, 12, 1),), (None,)],
                               "d date")
    got = df.select(month_label("d"), month_name("d")).collect()
    assert [tuple(r) for r in got] == [("January, 2017", "January"),
                                       ("December, 999", "December"), (None, None)]


def test_compact_dates_are_strict(spark):
    texts = ["20170101", "20171301", "20190230", "2017-03-01", "", " 20180401",
             "2018041", None, "20200229"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(compact_to_date("t")).collect()]
    assert got == [dt.date(2017, 1, 1), None, None, None, None, None, None, None,
                   dt.date(2020, 2, 29)]


def test_choose_out_of_range_is_null(spark):
    df = spark.createDataFrame([(i,) for i in (-1, 0, 1, 2, 3, None)], "i int")
    assert [r[0] for r in df.select(choose("i", "a", "b")).collect()] == [
        None, None, "a", "b", None, None]


def test_parse_month_label_any_case_and_fails_on_bad_text(spark):
    df = spark.createDataFrame([("March, 2017",), ("march, 2017",)], "l string")
    got = [r[0] for r in df.select(parse_month_label("l")).collect()]
    assert got == [dt.datetime(2017, 3, 1)] * 2
    bad = spark.createDataFrame([("Smarch, 2017",)], "l string")
    with pytest.raises(Exception):
        bad.select(parse_month_label("l")).collect()


def test_money_text_decimal_input_keeps_digits(spark):
    df = spark.createDataFrame([(Decimal("99999999999.9950"),)], "p decimal(19,4)")
    assert df.select(money_text("p")).first()[0] == "100000000000.00"
