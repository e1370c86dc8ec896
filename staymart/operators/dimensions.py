"""Dimensions of the booking star schema.

Extracted dimensions are a distinct projection of the cleaned bookings (one
shuffle, de-duplicated map-side first) numbered by their natural key.  The
calendar is generated: ``spark.range`` spreads the days over partitions and
its id is already the dense date key, so no window is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.dates import calendar_attributes
from staymart.operators.keys import with_dense_key
from staymart.schemas import (
    BOOKING_ATTR_NATURAL_KEY,
    FALLBACK_MAX_DATE,
    FALLBACK_MIN_DATE,
    MARKET_NATURAL_KEY,
    UNKNOWN_DATE,
)


def build_dimension(
    df: DataFrame,
    natural_key: Sequence[str | Column],
    key_name: str,
    drop_null: bool = False,
    known: DataFrame | None = None,
    after: int = 0,
) -> DataFrame:
    """Distinct natural-key rows of ``df`` with a dense key in natural-key order.

    ``natural_key`` entries may be expressions with aliases; NULL is a value
    of its own unless ``drop_null`` removes rows with a NULL part.  To extend a dimension,
    give its members as ``known``, which get no new key, and in ``after`` the highest key in use.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in natural_key]
    members = df.select(*cols)
    names = members.columns
    if drop_null:
        members = members.dropna(how="any")
    members = members.distinct()
    if known is not None:
        same = [members[c].eqNullSafe(known[c]) for c in names]
        members = members.join(known, same, "left_anti")
    return with_dense_key(members, key_name, names).withColumn(key_name, F.col(key_name) + after)


def dim_hotel(cleaned: DataFrame, **extending) -> DataFrame:
    """One member per distinct non-NULL hotel name, compared exactly."""
    return build_dimension(cleaned, [F.col("hotel").alias("hotel_code")], "hotel_key", drop_null=True, **extending)


def dim_market(cleaned: DataFrame, **extending) -> DataFrame:
    """Distinct (segment, channel) pairs, NULL parts kept."""
    return build_dimension(cleaned, MARKET_NATURAL_KEY, "market_key", **extending)


def dim_customer(cleaned: DataFrame, **extending) -> DataFrame:
    """Distinct (country, type, repeat flag); a missing flag counts as 0."""
    cols = [
        "country",
        "customer_type",
        F.coalesce(F.col("is_repeated_guest"), F.lit(0).cast("smallint")).alias("is_repeated_guest"),
    ]
    return build_dimension(cleaned, cols, "customer_key", **extending)


def dim_booking_attr(cleaned: DataFrame, **extending) -> DataFrame:
    """Distinct meal, room types, deposit type, agent and company."""
    return build_dimension(cleaned, BOOKING_ATTR_NATURAL_KEY, "booking_attr_key", **extending)


def date_bounds(
    cleaned: DataFrame,
    col: str = "arrival_date",
    fallback: tuple[str, str] = (FALLBACK_MIN_DATE, FALLBACK_MAX_DATE),
) -> DataFrame:
    """One row: earliest and latest date, or the fallback when there is none."""
    has = F.max(F.col(col)).isNotNull()
    return cleaned.agg(
        F.when(has, F.min(col)).otherwise(F.lit(fallback[0]).cast("date")).alias("min_date"),
        F.when(has, F.max(col)).otherwise(F.lit(fallback[1]).cast("date")).alias("max_date"),
    )


def date_spine(spark: SparkSession, min_date: dt.date, max_date: dt.date) -> DataFrame:
    """Every day from ``min_date`` to ``max_date`` inclusive, with its 1-based position.

    Built from ``spark.range``, so a long range is spread over partitions and
    there is no recursion depth to hit.
    """
    days = (max_date - min_date).days + 1
    start = F.lit(min_date.isoformat()).cast("date")
    return spark.range(0, max(days, 0)).select(
        (F.col("id") + 1).alias("date_key"),
        F.date_add(start, F.col("id").cast("int")).alias("full_date"),
    )


def collect_bounds(bounds: DataFrame) -> tuple[dt.date, dt.date]:
    row = bounds.first()
    return row["min_date"], row["max_date"]


def calendar(spine: DataFrame, bounds: tuple[dt.date, dt.date], unknown: str = UNKNOWN_DATE) -> DataFrame:
    """Calendar attributes for the spine, plus the unknown day with the highest key.

    The unknown day is added only when it lies outside the spine's bounds.
    """
    lo, hi = bounds
    days = spine.select("date_key", "full_date")
    if not lo <= dt.date.fromisoformat(unknown) <= hi:
        extra = spine.sparkSession.range(1).select(
            F.lit((hi - lo).days + 2).cast("long").alias("date_key"), F.lit(unknown).cast("date").alias("full_date")
        )
        days = days.unionByName(extra)
    return days.select("date_key", "full_date", *calendar_attributes("full_date"))


def dim_date(cleaned: DataFrame) -> DataFrame:
    """Calendar dimension over the arrival range plus the unknown member."""
    lo, hi = collect_bounds(date_bounds(cleaned))
    return calendar(date_spine(cleaned.sparkSession, lo, hi), (lo, hi))


def new_days(dim_date: DataFrame, cleaned: DataFrame, after: int) -> DataFrame:
    """Days that a calendar lacks to reach from its own bounds to the earliest and latest arrival.

    They get the keys from ``after`` + 1 on, in the order of the days.  The unknown day is
    among them only if the calendar has none.
    """
    unknown = F.lit(UNKNOWN_DATE).cast("date")
    lo, hi, has_unknown = dim_date.agg(
        *(bound(F.when(F.col("full_date") != unknown, F.col("full_date"))) for bound in (F.min, F.max)),
        F.coalesce(F.max(F.col("full_date") == unknown), F.lit(False)),
    ).first()
    first, last = cleaned.where(F.col("arrival_date") != unknown).agg(F.min("arrival_date"), F.max("arrival_date")).first()
    day, spans = dt.timedelta(days=1), []
    if first is not None:
        spans = [(first, last)] if lo is None else [(first, lo - day), (hi + day, last)]
    if not has_unknown:
        spans.append((dt.date.fromisoformat(UNKNOWN_DATE),) * 2)
    days = date_spine(cleaned.sparkSession, dt.date.min + day, dt.date.min)  # none
    for start, end in spans:
        days = days.unionByName(date_spine(cleaned.sparkSession, start, end).withColumn("date_key", F.col("date_key") + after))
        after += max((end - start).days + 1, 0)
    return days.select("date_key", "full_date", *calendar_attributes("full_date"))


def dim_hotel_case_insensitive(cleaned: DataFrame, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Hotel dimension where names equal up to case and accents are one member.

    Spaces still matter.  hotel_code is the class's smallest spelling by code
    point and ``spellings`` counts its distinct exact spellings.  Grouping on
    a collated string lets Spark compare collation keys in the hash
    aggregate, so the classes are formed in one distributed shuffle.
    """
    names = cleaned.select(F.col("hotel")).dropna().distinct()
    classes = names.groupBy(F.collate(F.col("hotel"), collation).alias("_class")).agg(
        F.min("hotel").alias("hotel_code"),
        F.count(F.lit(1)).cast("int").alias("spellings"),
    )
    keyed = with_dense_key(classes.select("hotel_code", "spellings"), "hotel_key", ["hotel_code"])
    return keyed.select("hotel_key", "hotel_code", "spellings")


def spelling_variants(staged_hotels: DataFrame, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Exact hotel spellings whose trimmed, case- and accent-folded form has 2+ spellings.

    Input: one column ``hotel``.  Output: spelling, group_name (the group's
    smallest trimmed spelling by code point) and rows (rows with that exact
    spelling).  The per-spelling counts are a partial aggregate, so only the
    distinct spellings reach the window.
    """
    per_spelling = (
        staged_hotels.filter(F.col("hotel").isNotNull())
        .groupBy(F.col("hotel").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    group = Window.partitionBy(F.collate(F.trim(F.col("spelling")), collation))
    return (
        per_spelling.withColumn("group_name", F.min(F.trim(F.col("spelling"))).over(group))
        .withColumn("_n", F.count(F.lit(1)).over(group))
        .filter(F.col("_n") >= 2)
        .select("spelling", "group_name", "rows")
    )
