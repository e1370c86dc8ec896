"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from staymart.functions.dates import calendar_attributes, month_number, parse_ymd, safe_date
from staymart.functions.measures import bucketize, room_revenue, total_nights
from staymart.functions.numbers import exact_round, lenient_decimal, lenient_unsigned, unsigned_cast
from staymart.operators.staging import children_text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_lenient_unsigned_takes_leading_number_rounds_and_clamps(spark):
    values = ["5", " 7 ", "12.5", "12.4", "-0.4", "-0.5", "-3", "70000", "n/a", "", "12,50", "+4", "9" * 45, None]
    out = one_col(spark, values).select(lenient_unsigned("x", 65535, T.IntegerType()).alias("v")).collect()
    assert [r.v for r in out] == [5, 7, 13, 12, 0, 0, 0, 65535, 0, 0, 12, 4, 65535, None]


def test_lenient_decimal_rounds_to_four_places_and_keeps_sign(spark):
    values = ["97.456789", "97.45675", "-6.38", "5400.00", "12,50", "abc", "1234567.5", None]
    out = one_col(spark, values).select(lenient_decimal("x", 10, 4, "999999.9999").alias("v")).collect()
    assert [r.v for r in out] == [
        Decimal("97.4568"),
        Decimal("97.4568"),
        Decimal("-6.3800"),
        Decimal("5400.0000"),
        Decimal("12.0000"),
        Decimal("0.0000"),
        Decimal("999999.9999"),
        None,
    ]


def test_children_null_tokens_and_unsigned_cast(spark):
    values = ["NA", "", " n/a ", "NaN", "null", None, "\\N", " 2 ", "1.0", "2.7", "abc", "300", "-1"]
    df = one_col(spark, values).select(children_text("x").alias("t"))
    out = df.select("t", unsigned_cast("t").alias("c")).collect()
    assert [r.t for r in out][:7] == [None] * 7
    assert [r.c for r in out][7:] == [2, 1, 2, 0, 255, 255]


def test_month_number_ignores_case_and_outer_spaces(spark):
    values = ["July", " JULY ", "july", "Jul", "Smarch", None, "december"]
    out = one_col(spark, values).select(month_number("x").alias("m")).collect()
    assert [r.m for r in out] == [7, 7, 7, None, None, None, 12]


def test_safe_date_is_null_for_impossible_dates(spark):
    rows = [(2017, 2, 30), (2016, 2, 29), (2017, 2, 29), (2019, 4, 31), (2019, 1, 0), (None, 1, 1), (0, 1, 1), (2020, 13, 1), (2000, 2, 29), (1900, 2, 29)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    out = [r.v for r in df.select(safe_date("y", "m", "d").alias("v")).collect()]
    assert out == [None, dt.date(2016, 2, 29), None, None, None, None, None, None, dt.date(2000, 2, 29), None]


def test_parse_ymd_accepts_unpadded_and_rejects_other_layouts(spark):
    values = ["2019-3-7", "2019-03-07", "07/03/2019", "2019-02-30", "19-3-7", "2019-3-7x", None]
    out = [r.v for r in one_col(spark, values).select(parse_ymd("x").alias("v")).collect()]
    assert out == [dt.date(2019, 3, 7), dt.date(2019, 3, 7), None, None, None, None, None]


def test_calendar_attributes_examples(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2018, 12, 31),), (dt.date(1900, 1, 1),)], "d date")
    out = df.select(*calendar_attributes("d")).collect()
    assert [(r.day_of_week, r.week_of_year, r.week_mode1) for r in out] == [(7, 53, 0), (1, 1, 53), (1, 1, 1)]
    assert [r.month_name for r in out] == ["Jan", "Dec", "Jan"]


def test_bucket_edges(spark):
    values = [6, 7, 29, 30, 89, 90, 179, 180, None, -3]
    out = [r.b for r in one_col(spark, values, "int").select(bucketize("x").alias("b")).collect()]
    assert out == ["<1w", "1w–1m", "1w–1m", "1–3m", "1–3m", "3–6m", "3–6m", "6m+", "6m+", "<1w"]


def test_total_nights_counts_missing_as_zero(spark):
    df = spark.createDataFrame([(1, 2), (None, 3), (None, None)], "a smallint, b smallint")
    assert [r.t for r in df.select(total_nights("a", "b").alias("t")).collect()] == [3, 3, 0]


def test_room_revenue_only_flag_one_is_cancelled(spark):
    df = spark.createDataFrame(
        [(1, Decimal("100.0000"), 2), (2, Decimal("100.0000"), 2), (0, None, 3), (0, Decimal("-6.3800"), 1)],
        "f smallint, adr decimal(10,4), n int",
    )
    out = [r.r for r in df.select(room_revenue("f", "adr", "n").alias("r")).collect()]
    assert out == [Decimal("0.0000"), Decimal("200.0000"), Decimal("0.0000"), Decimal("-6.3800")]


def test_exact_round_breaks_ties_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (-1, 8), (5, 0)], "s long, n long")
    out = df.select(exact_round(F.col("s") * 100, F.col("n"), 0, 2, 7).alias("p")).collect()
    assert [r.p for r in out] == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67"), Decimal("-12.50"), None]
