"""Profiles of the raw and cleaned feed, each computed in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.operators.quality import count_true
from staymart.schemas import (
    BOOKING_ATTR_NATURAL_KEY,
    FALLBACK_MAX_DATE,
    FALLBACK_MIN_DATE,
    MARKET_NATURAL_KEY,
    RAW_COLUMNS,
    UNKNOWN_DATE,
)

# Subject that stands for a NULL hotel in the long profile.
NULL_HOTEL_LABEL = "(null)"

# Size of the distinct-count sketches: 2^14 registers estimate within about one percent.
SKETCH_BITS = 14


def feed_profile(cleaned: DataFrame) -> DataFrame:
    """Rows, per-hotel counts, missing values and arrival range as (check, subject, value, first_date, last_date).

    The counts are taken per hotel, and the totals are summed over these few rows, so
    an empty feed still lists every total.
    The cleaned layer carries the staging hotel, children, agent and company
    unchanged, so one input covers both layers.
    """
    g = cleaned.groupBy("hotel").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_true(F.col("children").isNull()).alias("null_children"),
        count_true(F.col("agent").isNull() | (F.col("agent") == 0)).alias("null_agent"),
        count_true(F.col("company").isNull() | (F.col("company") == 0)).alias("null_company"),
        count_true(F.col("arrival_date").isNull()).alias("null_arrival"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
    )
    no_dates = [F.lit(None).cast("date").alias("first_date"), F.lit(None).cast("date").alias("last_date")]
    hotels = g.select(
        F.lit("hotel").alias("check"),
        F.coalesce(F.col("hotel"), F.lit(NULL_HOTEL_LABEL)).alias("subject"),
        F.col("_rows").alias("value"),
        *no_dates,
    )
    counted = {"psa_rows": "_rows", "dwh_rows": "_rows"} | {c: c for c in ("null_children", "null_agent", "null_company", "null_arrival")}
    total = g.agg(
        *(F.coalesce(F.sum(source), F.lit(0)).alias(name) for name, source in counted.items()),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    stacked = total.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"), F.col(subject).cast("long").alias("value"), *dates)
                    for check, subject, dates in (
                        ("rows", "psa_rows", no_dates),
                        ("rows", "dwh_rows", no_dates),
                        ("missing", "null_children", no_dates),
                        ("missing", "null_agent", no_dates),
                        ("missing", "null_company", no_dates),
                        ("arrival", "null_arrival", [F.col("first_date"), F.col("last_date")]),
                    )
                ]
            )
        ).alias("f")
    ).select("f.*")
    return hotels.unionByName(stacked)


def _row_digest(cols: Sequence[str]) -> Column:
    """SHA-256 of a row of texts written as JSON, which leaves NULL fields out and keeps the others apart."""
    return F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))


def repeated_rows(feed: DataFrame) -> DataFrame:
    """rows, distinct_rows (NULL equal to NULL), repeated_groups and surplus over all 32 columns.

    The group-by is partially aggregated in every task, so a row repeated
    many times is collapsed before it is shuffled.  Rows are compared by SHA-256
    digests, as a task would need several GB to hold the different rows of a large file.
    """
    groups = feed.groupBy(_row_digest(RAW_COLUMNS).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    counts = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
    )
    return counts.withColumn("surplus", F.col("rows") - F.col("distinct_rows"))


def _encoded(cols) -> Column:
    """One string per tuple in which NULL differs from every value, for distinct counting."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(F.concat(F.lit("v"), col.cast("string")), F.lit("n")))
    return F.concat_ws("\u001f", *parts)


def approx_dimension_sizes(cleaned: DataFrame) -> DataFrame:
    """Estimated member count of each dimension from one aggregate over the cleaned feed.

    Four HyperLogLog sketches estimate the extracted dimensions; each task sends only
    its sketches.  The calendar size is exact from the arrival bounds.
    """
    flag = F.coalesce(F.col("is_repeated_guest"), F.lit(0).cast("smallint"))
    keys = {
        "dim_hotel": F.col("hotel"),
        "dim_market": _encoded(MARKET_NATURAL_KEY),
        "dim_customer": _encoded(["country", "customer_type", flag]),
        "dim_booking_attr": _encoded(BOOKING_ATTR_NATURAL_KEY),
    }
    has = F.max("arrival_date").isNotNull()
    lo = F.when(has, F.min("arrival_date")).otherwise(F.lit(FALLBACK_MIN_DATE).cast("date"))
    hi = F.when(has, F.max("arrival_date")).otherwise(F.lit(FALLBACK_MAX_DATE).cast("date"))
    unknown = F.lit(UNKNOWN_DATE).cast("date")
    days = F.datediff(hi, lo) + 1 + F.when(unknown.between(lo, hi), 0).otherwise(1)
    sizes = {dim: F.hll_sketch_estimate(F.hll_sketch_agg(key, SKETCH_BITS)) for dim, key in keys.items()} | {"dim_date": days}
    wide = cleaned.agg(*(F.coalesce(size, F.lit(0)).cast("double").alias(dim) for dim, size in sizes.items()))
    return wide.unpivot([], list(sizes), "dim", "approx_rows")
