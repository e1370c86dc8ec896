"""How the books change over time: what differs between two exports, and how bookings build up before arrival.

Bookings have no id.  Both jobs therefore work on counts of equal rows, by partial
aggregates, and never compare or pair single rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What may change on a booking after it was made; unknown until it happens.
STATUS_COLUMNS = ("is_canceled", "reservation_status", "reservation_status_date")


def export_of_day(cleaned: DataFrame, day: dt.date) -> DataFrame:
    """The bookings that a full export of ``day`` holds: made by then, and not yet departed.

    A status that came later, or has no date, isn't known yet.
    """
    today = F.lit(day)
    made = F.date_sub("arrival_date", F.col("lead_time"))
    leaves = F.date_add("arrival_date", F.col("total_nights"))
    known = F.coalesce(F.col("reservation_status_date") <= today, F.lit(False))
    return cleaned.where((made <= today) & (today < leaves)).withColumns(
        {
            "is_canceled": F.when(known, F.col("is_canceled")).otherwise(F.lit(0).cast("smallint")),
            "reservation_status": F.when(known, F.col("reservation_status")),
            "reservation_status_date": F.when(known, F.col("reservation_status_date")),
        }
    )


def compare_exports(earlier: DataFrame, later: DataFrame, changing: Sequence[str] = STATUS_COLUMNS) -> DataFrame:
    """Bookings added, withdrawn and changed between two exports with the same columns.

    Rows that are equal in all but the ``changing`` columns form a group.  In it, rows equal in
    every column cancel out.  Of the rest, an earlier and a later row make a changed booking
    as long as there are both.  Returns one row for each group in which something differs.
    """
    lasting = [c for c in earlier.columns if c not in changing]
    rows = earlier.withColumn("_gain", F.lit(-1)).unionByName(later.withColumn("_gain", F.lit(1)))
    left = rows.groupBy(*earlier.columns).agg(F.sum("_gain").alias("_gain")).where("_gain <> 0")
    came, went = F.sum(F.greatest("_gain", F.lit(0))), F.sum(F.greatest(-F.col("_gain"), F.lit(0)))
    groups = left.groupBy(*lasting).agg(came.alias("_came"), went.alias("_went"))
    changed = F.least("_came", "_went")
    return groups.select(
        *lasting, (F.col("_came") - changed).alias("added"), (F.col("_went") - changed).alias("withdrawn"), changed.alias("changed")
    )


def booking_pace(cleaned: DataFrame) -> DataFrame:
    """Bookings on the books of each hotel and arrival month, by days before arrival.

    A booking comes on the books ``lead_time`` days before arrival and goes off on the day
    it is cancelled.  Only days on which that happens are listed: booked came on,
    cancelled went off, and on_books holds until the next listed day.  Bookings without
    a hotel, arrival date or lead time are left out, and so are cancelled ones without a date.
    """
    off = F.when(F.col("is_canceled") == 1, F.datediff("arrival_date", "reservation_status_date"))
    never = (F.col("is_canceled").eqNullSafe(1)) & (off.isNull() | (off >= F.col("lead_time")))
    known = cleaned.where(F.col("hotel").isNotNull() & F.col("arrival_date").isNotNull() & F.col("lead_time").isNotNull() & ~never)
    came = F.struct(F.col("lead_time").cast("int").alias("days_before"), F.lit(1).alias("booked"), F.lit(0).alias("cancelled"))
    went = F.when(off >= 0, F.struct(off.alias("days_before"), F.lit(0).alias("booked"), F.lit(1).alias("cancelled")))
    events = known.select(
        "hotel", F.date_format("arrival_date", "yyyy-MM").alias("ym"), F.inline(F.filter(F.array(came, went), lambda e: e.isNotNull()))
    )
    days = events.groupBy("hotel", "ym", "days_before").agg(F.sum("booked").alias("booked"), F.sum("cancelled").alias("cancelled"))
    so_far = Window.partitionBy("hotel", "ym").orderBy(F.desc("days_before"))
    return days.withColumn("on_books", F.sum(F.col("booked") - F.col("cancelled")).over(so_far))
