"""Business scope and KPI reports over a booking fact and its dimensions.

Every report is a partial + final hash aggregate; the only shuffle is the
one of the small per-group partials.  Ratios are rounded half away from zero
on exact integers (see ``exact_round``), never on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import bucketize, room_revenue
from staymart.functions.numbers import exact_round
from staymart.schemas import RESORT_HOTEL, UNKNOWN_DATE


def scope(fact: DataFrame, dim_hotel: DataFrame, code: str = RESORT_HOTEL) -> DataFrame:
    """Fact rows of the hotel whose code is exactly ``code``; fact columns only.

    A semi join: a fact row appears at most once even if the code were
    repeated, and NULL or orphan hotel keys are out.  The filtered dimension
    is tiny, so the planner broadcasts it and the fact is not shuffled.
    """
    keys = dim_hotel.filter(F.col("hotel_code") == F.lit(code)).select("hotel_key")
    return fact.join(keys, "hotel_key", "left_semi").select(*fact.columns)


def active(scoped: DataFrame) -> DataFrame:
    """Bookings whose cancellation flag is exactly 0."""
    return scoped.filter(F.col("is_canceled") == 0)


def enrich(fact: DataFrame, dim: DataFrame, fk: str, pk: str, cols: list[str]) -> DataFrame:
    """Bring dimension attributes back onto fact rows by surrogate key (inner join)."""
    d = dim.select(F.col(pk).alias("_pk"), *cols)
    return fact.join(d, F.col(fk) == F.col("_pk"), "inner").drop("_pk")


def with_revenue(fact: DataFrame) -> DataFrame:
    """Estimated room revenue per booking from the flag, rate and nights."""
    return fact.withColumn("revenue", room_revenue("is_canceled", "adr", "total_nights"))


def with_bucket(df: DataFrame, col: str = "lead_time") -> DataFrame:
    return df.withColumn("bucket", bucketize(col))


def _adr_aggregates() -> list:
    return [
        F.sum(F.col("adr") * F.col("total_nights")).alias("_num"),
        F.sum("total_nights").alias("_den"),
        F.count(F.lit(1)).alias("bookings"),
    ]


def _adr_value():
    return exact_round(F.col("_num"), F.col("_den"), num_scale=4, places=2, precision=12)


def adr_by_month(active_rows: DataFrame, dim_date: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Night-weighted average daily rate per arrival month ``ym``.

    sum(adr x nights) / sum(nights): a NULL rate adds nothing to the top but
    its nights still count below; NULL when the nights sum to 0.  Rows whose
    date key has no calendar row are left out.  Also returns ``bookings``.
    """
    days = dim_date.select(F.col("date_key"), F.date_format("full_date", "yyyy-MM").alias("ym"))
    joined = active_rows.join(days, F.col("arrival_date_key") == F.col("date_key"), "inner")
    grouped = joined.groupBy(*by, "ym").agg(*_adr_aggregates())
    return grouped.select(*by, "ym", _adr_value().alias("adr"), "bookings")


def _cancel_aggregates() -> list:
    return [F.sum(F.col("is_canceled").cast("long")).alias("_canceled"), F.count(F.lit(1)).alias("bookings")]


def _cancel_pct():
    return exact_round(F.col("_canceled") * 100, F.col("bookings"), num_scale=0, places=2, precision=7)


def cancel_rate(scoped: DataFrame, dim_market: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cancellation percentage and bookings per distribution channel (NULL is a group).

    cancel_pct = 100 x sum(flag) / bookings, so a flag of 2 counts twice.
    """
    markets = dim_market.select(F.col("market_key").alias("_mk"), "distribution_channel")
    joined = scoped.join(markets, F.col("market_key") == F.col("_mk"), "inner")
    grouped = joined.groupBy(*by, "distribution_channel").agg(*_cancel_aggregates())
    return grouped.select(*by, "distribution_channel", _cancel_pct().alias("cancel_pct"), "bookings")


def cancel_subtotals(fact: DataFrame, dim_hotel: DataFrame, dim_market: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Cancellation percentage per hotel, channel and country, and for every subtotal.

    ``summed`` names the columns that a row sums over, joined by commas; it tells a subtotal
    from a member that is NULL.  The fact is aggregated once, to one row per combination, and
    the subtotals are made from those.
    """
    sides = (
        ("hotel_key", dim_hotel.select("hotel_key", "hotel_code")),
        ("market_key", dim_market.select("market_key", "distribution_channel")),
        ("customer_key", dim_customer.select("customer_key", "country")),
    )
    by_key = fact.groupBy(*(key for key, _ in sides)).agg(*_cancel_aggregates())
    for key, dim in sides:
        by_key = by_key.join(dim, key)
    names = ("hotel_code", "distribution_channel", "country")
    grouped = by_key.cube(*names).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 1, F.lit(c)) for c in names)).alias("summed"),
        F.sum("_canceled").alias("_canceled"),
        F.sum("bookings").alias("bookings"),
    )
    return grouped.select(*names, "summed", _cancel_pct().alias("cancel_pct"), "bookings")


def lead_time_histogram(active_rows: DataFrame) -> DataFrame:
    """Bookings per booking-window bucket; empty buckets are absent."""
    return with_bucket(active_rows).groupBy("bucket").agg(F.count(F.lit(1)).alias("bookings"))


def revenue_profile(fact: DataFrame) -> DataFrame:
    """Bookings and stored revenue (2 places, half away from zero) per cancellation flag."""
    return fact.groupBy("is_canceled").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.round(F.sum("est_room_revenue"), 2).alias("revenue"),
    )


def with_hotel_code(fact: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    hotels = dim_hotel.select(F.col("hotel_key").alias("_hk"), "hotel_code")
    return fact.join(hotels, F.col("hotel_key") == F.col("_hk"), "inner").drop("_hk")


def adr_by_hotel_month(fact: DataFrame, dim_hotel: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The monthly rate for every hotel: active rows with both dimension rows present."""
    rows = with_hotel_code(active(fact), dim_hotel)
    return adr_by_month(rows, dim_date, by=("hotel_code",)).select("hotel_code", "ym", "adr")


def cancel_by_hotel_channel(fact: DataFrame, dim_hotel: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Cancellation percentage and bookings per hotel and channel across the chain."""
    rows = with_hotel_code(fact, dim_hotel)
    return cancel_rate(rows, dim_market, by=("hotel_code",))


def stacked_reports(adr: DataFrame, cancel: DataFrame, buckets: DataFrame) -> DataFrame:
    """The three resort reports as (report, label, metric decimal(20,2), bookings)."""
    metric = "decimal(20,2)"
    return (
        adr.select(
            F.lit("adr_month").alias("report"),
            F.col("ym").alias("label"),
            F.col("adr").cast(metric).alias("metric"),
            F.col("bookings").cast("long").alias("bookings"),
        )
        .unionByName(
            cancel.select(
                F.lit("cancel_by_channel").alias("report"),
                F.col("distribution_channel").alias("label"),
                F.col("cancel_pct").cast(metric).alias("metric"),
                F.col("bookings").cast("long").alias("bookings"),
            )
        )
        .unionByName(
            buckets.select(
                F.lit("lead_time_buckets").alias("report"),
                F.col("bucket").alias("label"),
                F.col("bookings").cast(metric).alias("metric"),
                F.col("bookings").cast("long").alias("bookings"),
            )
        )
    )


def ordered(cancel: DataFrame, buckets: DataFrame) -> DataFrame:
    """Channel and bucket reports in published order: metric descending, label ascending.

    The window is partitioned by report and each report has one row per
    channel or bucket, so it never holds booking rows.
    """
    metric = "decimal(20,2)"
    rows = cancel.select(
        F.lit("cancel_by_channel").alias("report"),
        F.col("distribution_channel").alias("label"),
        F.col("cancel_pct").cast(metric).alias("metric"),
        F.col("bookings").cast("long").alias("bookings"),
    ).unionByName(
        buckets.select(
            F.lit("lead_time_buckets").alias("report"),
            F.col("bucket").alias("label"),
            F.col("bookings").cast(metric).alias("metric"),
            F.col("bookings").cast("long").alias("bookings"),
        )
    )
    w = Window.partitionBy("report").orderBy(F.col("metric").desc(), F.col("label").asc_nulls_first())
    return rows.select("report", F.row_number().over(w).cast("int").alias("position"), "label", "metric", "bookings")


def occupancy(fact: DataFrame, dim_hotel: DataFrame, dim_date: DataFrame) -> DataFrame:
    """hotel_code, night, rooms, revenue: stays that were not cancelled, spread over their nights.

    Stays are first summed per hotel, arrival and length, so a busy hotel sends a few
    rows per day to the later steps instead of every booking.
    """
    stays = fact.filter((F.col("is_canceled") == 0) & (F.col("total_nights") > 0))
    rate = F.coalesce(F.col("adr"), F.lit(0)).cast("decimal(20,4)")
    alike = stays.groupBy("hotel_key", "arrival_date_key", "total_nights").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(rate).alias("rates")
    )
    days = dim_date.filter(F.col("full_date") != F.lit(UNKNOWN_DATE).cast("date"))
    placed = alike.join(days.select(F.col("date_key").alias("arrival_date_key"), "full_date"), "arrival_date_key")
    placed = placed.join(dim_hotel.select("hotel_key", "hotel_code"), "hotel_key")
    last = F.date_add("full_date", F.col("total_nights") - 1)
    nights = placed.select("hotel_code", "stays", "rates", F.explode(F.sequence("full_date", last)).alias("night"))
    return nights.groupBy("hotel_code", "night").agg(
        F.sum("stays").alias("rooms"), F.sum("rates").cast("decimal(20,4)").alias("revenue")
    )
