"""Resolving cleaned bookings against the dimensions: the booking fact.

Each lookup is an equi-join whose match rule reproduces the warehouse load:
plain equality drops a booking with a NULL part, the customer type matches
with NULL read as '' (which can double a booking), and agent and company
match NULL-safely.  Dimensions are broadcast only when their row count is
known and fits the broadcast budget; otherwise the join is a shuffle join
and adaptive execution may still turn it into a broadcast at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import room_revenue
from staymart.schemas import BOOKING_ATTR_NATURAL_KEY, FACT_COLUMNS
from staymart.session import lookup_table


# Attributes that a booking needs to get a fact row, in the order they are reported.
REQUIRED_ATTRIBUTES = (
    "hotel",
    "market_segment",
    "distribution_channel",
    "country",
    "meal",
    "reserved_room_type",
    "assigned_room_type",
    "deposit_type",
)


@dataclass
class Dimensions:
    """The five dimensions a fact build resolves against.

    ``rows`` holds known row counts (for the broadcast decision) and
    ``unknown_date_key`` the calendar key that stands for a missing date.
    """

    hotel: DataFrame
    date: DataFrame
    market: DataFrame
    customer: DataFrame
    booking_attr: DataFrame
    unknown_date_key: int
    rows: dict[str, int]

    def side(self, name: str) -> DataFrame:
        return lookup_table(getattr(self, name), self.rows.get(name))


def _eq(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else a == b


def lookup_hotel(cleaned: DataFrame, dim: DataFrame, rows: int | None = None, null_safe: bool = False) -> DataFrame:
    """Attach hotel_key by exact name; a booking without a hotel drops out."""
    d = lookup_table(dim.select("hotel_key", "hotel_code"), rows).alias("dh")
    cond = _eq(F.col("dh.hotel_code"), F.col("c.hotel"), null_safe)
    return cleaned.alias("c").join(d, cond, "inner").select("c.*", "dh.hotel_key")


def lookup_date(cleaned: DataFrame, dim: DataFrame, unknown_key: int, rows: int | None = None) -> DataFrame:
    """Attach arrival_date_key; a missing or unknown date takes the unknown member's key."""
    d = lookup_table(dim.select("date_key", "full_date"), rows).alias("dd")
    joined = cleaned.alias("c").join(d, F.col("dd.full_date") == F.col("c.arrival_date"), "left")
    key = F.coalesce(F.col("dd.date_key"), F.lit(unknown_key).cast("long")).alias("arrival_date_key")
    return joined.select("c.*", key)


def lookup_market(cleaned: DataFrame, dim: DataFrame, rows: int | None = None, null_safe: bool = False) -> DataFrame:
    """Attach market_key by segment and channel (plain equality unless ``null_safe``)."""
    d = lookup_table(dim.select("market_key", "market_segment", "distribution_channel"), rows).alias("dm")
    cond = _eq(F.col("dm.market_segment"), F.col("c.market_segment"), null_safe) & _eq(
        F.col("dm.distribution_channel"), F.col("c.distribution_channel"), null_safe
    )
    return cleaned.alias("c").join(d, cond, "inner").select("c.*", "dm.market_key")


def lookup_customer(cleaned: DataFrame, dim: DataFrame, rows: int | None = None, null_safe: bool = False) -> DataFrame:
    """Attach customer_key.

    Default rule: country by plain equality, type with NULL read as '' on
    both sides, flag with NULL read as 0 - so a NULL or '' type whose country
    and flag have both a NULL and a '' member matches twice.  ``null_safe``
    compares all three as stored, NULL equal to NULL.
    """
    d = lookup_table(dim.select("customer_key", "country", "customer_type", "is_repeated_guest"), rows).alias("dc")
    if null_safe:
        cond = (
            F.col("dc.country").eqNullSafe(F.col("c.country"))
            & F.col("dc.customer_type").eqNullSafe(F.col("c.customer_type"))
            & F.col("dc.is_repeated_guest").eqNullSafe(F.col("c.is_repeated_guest"))
        )
    else:
        cond = (
            (F.col("dc.country") == F.col("c.country"))
            & (F.coalesce(F.col("dc.customer_type"), F.lit("")) == F.coalesce(F.col("c.customer_type"), F.lit("")))
            & (F.col("dc.is_repeated_guest") == F.coalesce(F.col("c.is_repeated_guest"), F.lit(0).cast("smallint")))
        )
    return cleaned.alias("c").join(d, cond, "inner").select("c.*", "dc.customer_key")


def lookup_booking_attr(cleaned: DataFrame, dim: DataFrame, rows: int | None = None, null_safe: bool = False) -> DataFrame:
    """Attach booking_attr_key: four attributes by plain equality, agent and company NULL-safe."""
    d = lookup_table(dim.select("booking_attr_key", *BOOKING_ATTR_NATURAL_KEY), rows).alias("db")
    cond = None
    for c in BOOKING_ATTR_NATURAL_KEY:
        part = _eq(F.col(f"db.{c}"), F.col(f"c.{c}"), null_safe or c in ("agent", "company"))
        cond = part if cond is None else cond & part
    return cleaned.alias("c").join(d, cond, "inner").select("c.*", "db.booking_attr_key")


def with_hotel_unknown(dim_hotel: DataFrame) -> DataFrame:
    """dim_hotel plus one member with NULL code and the highest key."""
    extra = dim_hotel.agg(
        (F.coalesce(F.max("hotel_key"), F.lit(0)) + 1).alias("hotel_key"), F.lit(None).cast("string").alias("hotel_code")
    )
    return dim_hotel.select("hotel_key", "hotel_code").unionByName(extra)


def resolve_keys(cleaned: DataFrame, dims: Dimensions, null_safe: bool = False) -> DataFrame:
    """Cleaned bookings with the five dimension keys attached (measures untouched).

    With ``null_safe`` the hotel dimension must hold its unknown member.
    """
    r = dims.rows
    f = lookup_hotel(cleaned, dims.hotel, r.get("hotel"), null_safe)
    f = lookup_date(f, dims.date, dims.unknown_date_key, r.get("date"))
    f = lookup_market(f, dims.market, r.get("market"), null_safe)
    f = lookup_customer(f, dims.customer, r.get("customer"), null_safe)
    return lookup_booking_attr(f, dims.booking_attr, r.get("booking_attr"), null_safe)


def load_exceptions(cleaned: DataFrame, dims: Dimensions, booking: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Bookings that the lookups drop or double.

    ``booking`` names the columns that identify one.  Returns them with fact_rows (0, or
    2 and more) and missing: the required attributes that are NULL, joined by commas.
    """
    absent = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_ATTRIBUTES])
    all_bookings = cleaned.select(*booking, F.lit(0).alias("n"), F.nullif(absent, F.lit("")).alias("missing"))
    matches = resolve_keys(cleaned, dims).select(*booking, F.lit(1).alias("n"), F.lit(None).cast("string").alias("missing"))
    counted = all_bookings.unionByName(matches).groupBy(*booking)
    return counted.agg(F.sum("n").alias("fact_rows"), F.max("missing").alias("missing")).where("fact_rows <> 1")


def fact_measures(resolved: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns (without the booking key) from key-resolved cleaned rows, after those named in ``keep``."""
    return resolved.select(
        *keep,
        "hotel_key",
        "arrival_date_key",
        "market_key",
        "customer_key",
        "booking_attr_key",
        "is_canceled",
        "lead_time",
        F.col("stays_in_weekend_nights").alias("stays_weekend_nights"),
        F.col("stays_in_week_nights").alias("stays_week_nights"),
        "total_nights",
        "adults",
        "children",
        "babies",
        "adr",
        room_revenue("is_canceled", "adr", "total_nights").alias("est_room_revenue"),
    )


def build_fact(cleaned: DataFrame, dims: Dimensions, null_safe: bool = False) -> DataFrame:
    """The booking fact: keys, carried measures, estimated revenue and a unique booking_key.

    booking_key comes from ``monotonically_increasing_id`` (unique, positive,
    no shuffle); it is stable once the fact is written.
    """
    measures = fact_measures(resolve_keys(cleaned, dims, null_safe))
    keyed = measures.withColumn("booking_key", F.monotonically_increasing_id() + 1)
    return keyed.select(*FACT_COLUMNS)
