"""Deriving the cleaned booking layer from staging.

Only projections, no filter and no de-duplication: the cleaned table has a
row for every staging row.  The month name is looked up once and reused for
both the month number and the arrival date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.dates import month_number, parse_ymd, safe_date
from staymart.functions.measures import total_nights
from staymart.schemas import CLEANED_COLUMNS


def clean(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned bookings: month number, arrival date, total nights and status date.

    ``keep`` names extra staging columns (row id, load time) carried in front.
    """
    staging = staging.withColumn("arrival_date_month", month_number("arrival_date_month"))
    derived = {
        "arrival_date": safe_date("arrival_date_year", "arrival_date_month", "arrival_date_day_of_month"),
        "total_nights": total_nights("stays_in_weekend_nights", "stays_in_week_nights"),
        "reservation_status_date": parse_ymd("reservation_status_date"),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in CLEANED_COLUMNS]
    return staging.select(*keep, *cols)
