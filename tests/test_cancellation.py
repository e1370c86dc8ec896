"""Learned cancellation risks.  The bookings are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staymart.operators import cancellation
from staymart.session import new_work_dir


@pytest.fixture(scope="module")
def star(spark):
    """Hotel 1 loses a fifth of its bookings and hotel 2 three fifths; odd rows come last."""
    number = lambda name, of: of.cast("int").alias(name)
    key = F.col("id")
    fact = spark.range(4000).select(
        key.alias("booking_key"), (key % 2 + 1).alias("hotel_key"), (F.floor(key / 2) % 40 + 1).alias("arrival_date_key"),
        F.lit(1).alias("market_key"), (key % 3).alias("customer_key"), F.lit(1).alias("booking_attr_key"),
        number("is_canceled", F.pmod(F.xxhash64("id"), F.lit(5)) < F.when(key % 2 == 0, 1).otherwise(3)),
        *(number(c, key % 7) for c in cancellation.NUMBERS),
    )
    odd = fact.limit(1).drop("booking_key", "is_canceled", "arrival_date_key", "adr")
    for booking, day, flag in ((-1, 41, 1), (-2, 99, 1), (-3, 40, None), (-4, 40, 7)):
        row = odd.withColumns({"booking_key": F.lit(booking), "arrival_date_key": F.lit(day), "is_canceled": F.lit(flag), "adr": F.lit(None)})
        fact = fact.unionByName(row)
    days = [(i + 1, dt.date(2020, 1, 1) + dt.timedelta(days=i), 1) for i in range(40)] + [(41, dt.date(1900, 1, 1), 1)]
    dims = {
        "dim_date": spark.createDataFrame(days, "date_key long, full_date date, month_num int"),
        "dim_market": spark.createDataFrame([(1, "a", None), (1, "b", "x")], "market_key long, market_segment string, distribution_channel string"),
        "dim_customer": spark.createDataFrame([(1, "PRT", None, 0)], "customer_key long, country string, customer_type string, is_repeated_guest int"),
        "dim_booking_attr": spark.createDataFrame([], "booking_attr_key long, meal string, reserved_room_type string, deposit_type string"),
    }
    return fact, dims


def test_risk_follows_the_hotel_and_not_the_outcome(spark, star):
    bookings = cancellation.known_beforehand(*star)
    assert bookings.count() == 4002  # neither the unknown day nor a missing one, and no doubled member
    path, split = f"{new_work_dir(spark, 'risk')}/model", F.lit(dt.date(2020, 1, 31))
    cancellation.learn(bookings.where(F.col("full_date") < split), path)
    coming = bookings.where(F.col("full_date") >= split)
    got = {r.booking_key: r for r in cancellation.risk(coming, path).collect()}
    assert len(got) == coming.count() and got[-3].is_canceled is None and got[-4].is_canceled == 7
    for hotel, share in ((0, 0.2), (1, 0.6)):
        risks = [r.risk for k, r in got.items() if k >= 0 and k % 2 == hotel]
        assert abs(sum(risks) / len(risks) - share) < 0.05
    flipped = cancellation.risk(coming.withColumn("is_canceled", F.lit(1)), path)
    assert {r.booking_key: r.risk for r in flipped.collect()} == {k: r.risk for k, r in got.items()}


def test_nothing_to_learn_from_is_an_error(spark, star):
    with pytest.raises(ValueError, match="no past bookings"):
        cancellation.learn(cancellation.known_beforehand(*star).where("false"), new_work_dir(spark, "risk"))
