"""Booking measures: nights, estimated revenue and the booking-window bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymart.functions.text import col_of

# Booking-window buckets: (exclusive upper bound in days, label); the last label
# takes everything else, a missing lead time included.  The dashes are U+2013.
LEAD_TIME_EDGES = ((7, "<1w"), (30, "1w–1m"), (90, "1–3m"), (180, "3–6m"))
LEAD_TIME_LAST = "6m+"
LEAD_TIME_LABELS = tuple(label for _, label in LEAD_TIME_EDGES) + (LEAD_TIME_LAST,)


def total_nights(weekend: str | Column, week: str | Column) -> Column:
    """Weekend plus week nights, a missing part counting as 0; never NULL."""
    return (F.coalesce(col_of(weekend), F.lit(0)) + F.coalesce(col_of(week), F.lit(0))).cast("int")


def room_revenue(is_canceled: str | Column, adr: str | Column, nights: str | Column) -> Column:
    """0 when the flag is exactly 1, otherwise rate x nights with NULL as 0; decimal(14,4)."""
    zero_rate = F.lit(0).cast("decimal(10,4)")
    value = F.coalesce(col_of(adr), zero_rate) * F.coalesce(col_of(nights), F.lit(0)).cast("decimal(10,0)")
    return (
        F.when(col_of(is_canceled) == 1, F.lit(0).cast("decimal(14,4)"))
        .otherwise(value)
        .cast("decimal(14,4)")
    )


def bucketize(c: str | Column, edges=LEAD_TIME_EDGES, last: str = LEAD_TIME_LAST) -> Column:
    """Label of the first edge the value is below; ``last`` otherwise (NULL included)."""
    c = col_of(c)
    out = None
    for bound, label in edges:
        out = F.when(c < bound, label) if out is None else out.when(c < bound, label)
    return out.otherwise(last)
