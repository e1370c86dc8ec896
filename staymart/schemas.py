"""Column specifications of the booking warehouse.

The raw feed is 32 positional text fields.  The staging layer types each
field against a declared width: text columns are cut to a character length,
unsigned integers are clamped to the range of their column, and the rate is a
signed DECIMAL(10,4).  Spark has no unsigned types, so each integer widens by
one step (TINYINT UNSIGNED -> smallint, SMALLINT UNSIGNED -> int,
INT UNSIGNED -> bigint).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Field names of the booking CSV, in file order (the header line).
RAW_COLUMNS = (
    "hotel",
    "is_canceled",
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "meal",
    "country",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "reserved_room_type",
    "assigned_room_type",
    "booking_changes",
    "deposit_type",
    "agent",
    "company",
    "days_in_waiting_list",
    "customer_type",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
    "reservation_status",
    "reservation_status_date",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Largest value of each unsigned width.
TINY_MAX = 255
SMALL_MAX = 65535
INT_MAX = 4294967295

# Signed DECIMAL(10,4) bound of the rate column.
ADR_MAX = "999999.9999"


@dataclass(frozen=True)
class Field:
    """How one raw field is typed in staging.

    kind is 'text' (cut to ``length`` characters), 'int' (leading number,
    rounded, clamped to 0..``max_value``), 'flag' (as 'int', NULL becomes 0),
    'children' (null tokens, then the lenient unsigned cast) or 'decimal'
    (the signed rate, 4 places).
    """

    name: str
    kind: str
    dtype: T.DataType
    length: int | None = None
    max_value: int | None = None


def _text(name: str, length: int) -> Field:
    return Field(name, "text", T.StringType(), length=length)


def _tiny(name: str, kind: str = "int") -> Field:
    return Field(name, kind, T.ShortType(), max_value=TINY_MAX)


def _small(name: str) -> Field:
    return Field(name, "int", T.IntegerType(), max_value=SMALL_MAX)


def _uint(name: str) -> Field:
    return Field(name, "int", T.LongType(), max_value=INT_MAX)


# Staging declaration of every raw field, in file order.
STAGING_FIELDS = (
    _text("hotel", 30),
    _tiny("is_canceled", "flag"),
    _small("lead_time"),
    _small("arrival_date_year"),
    _text("arrival_date_month", 15),
    _tiny("arrival_date_week_number"),
    _tiny("arrival_date_day_of_month"),
    _tiny("stays_in_weekend_nights"),
    _tiny("stays_in_week_nights"),
    _tiny("adults"),
    Field("children", "children", T.ShortType(), max_value=TINY_MAX),
    _tiny("babies"),
    _text("meal", 20),
    _text("country", 10),
    _text("market_segment", 50),
    _text("distribution_channel", 50),
    _tiny("is_repeated_guest", "flag"),
    _tiny("previous_cancellations"),
    _tiny("previous_bookings_not_canceled"),
    _text("reserved_room_type", 5),
    _text("assigned_room_type", 5),
    _tiny("booking_changes"),
    _text("deposit_type", 20),
    _uint("agent"),
    _uint("company"),
    _small("days_in_waiting_list"),
    _text("customer_type", 30),
    Field("adr", "decimal", T.DecimalType(10, 4)),
    _tiny("required_car_parking_spaces"),
    _tiny("total_of_special_requests"),
    _text("reservation_status", 20),
    _text("reservation_status_date", 10),
)

FIELDS_BY_NAME = {f.name: f for f in STAGING_FIELDS}

STAGING_SCHEMA = T.StructType([T.StructField(f.name, f.dtype, True) for f in STAGING_FIELDS])

# Staging columns the cleaned layer does not carry.
DROPPED_IN_CLEANING = (
    "arrival_date_week_number",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "booking_changes",
    "days_in_waiting_list",
    "required_car_parking_spaces",
    "total_of_special_requests",
)

CLEANED_COLUMNS = (
    "hotel",
    "is_canceled",
    "lead_time",
    "arrival_date",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "total_nights",
    "adults",
    "children",
    "babies",
    "meal",
    "country",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "reserved_room_type",
    "assigned_room_type",
    "deposit_type",
    "agent",
    "company",
    "customer_type",
    "adr",
    "reservation_status",
    "reservation_status_date",
)

FACT_COLUMNS = (
    "booking_key",
    "hotel_key",
    "arrival_date_key",
    "market_key",
    "customer_key",
    "booking_attr_key",
    "is_canceled",
    "lead_time",
    "stays_weekend_nights",
    "stays_week_nights",
    "total_nights",
    "adults",
    "children",
    "babies",
    "adr",
    "est_room_revenue",
)

# Natural keys of the extracted dimensions.
HOTEL_NATURAL_KEY = ("hotel_code",)
MARKET_NATURAL_KEY = ("market_segment", "distribution_channel")
CUSTOMER_NATURAL_KEY = ("country", "customer_type", "is_repeated_guest")
BOOKING_ATTR_NATURAL_KEY = (
    "meal",
    "reserved_room_type",
    "assigned_room_type",
    "deposit_type",
    "agent",
    "company",
)

# The hotel the resort reports are scoped to (compared exactly).
RESORT_HOTEL = "Resort Hotel"

# Calendar used when no booking has an arrival date.
FALLBACK_MIN_DATE = "2015-01-01"
FALLBACK_MAX_DATE = "2017-12-31"

# Calendar member that stands for a missing arrival date.
UNKNOWN_DATE = "1900-01-01"
