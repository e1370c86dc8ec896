"""Date expressions: month names, safe date construction and calendar attributes.

Under ANSI mode ``make_date`` raises on an impossible date and Spark has no
``try_make_date``.  ``safe_date`` validates the parts arithmetically and only
builds the date from valid parts, so no input can raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymart.functions.text import col_of, try_cast

# Full English month names, January first, as compared after lower-casing.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# A four-digit year, a one- or two-digit month and day, separated by '-'.
YMD_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def month_number(c: str | Column) -> Column:
    """1-12 for a full English month name (case and outer spaces ignored), else NULL."""
    pos = F.find_in_set(F.lower(F.trim(col_of(c))), F.lit(",".join(MONTH_NAMES)))
    return F.when(pos > 0, pos).cast("smallint")


def _is_leap(y: Column) -> Column:
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_month(y: Column, m: Column) -> Column:
    return (
        F.when(m == 2, F.when(_is_leap(y), 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def safe_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date with these parts; NULL if a part is NULL or the date does not exist.

    The parts are used several times, so give stored columns rather than long expressions.
    """
    y, m, d = (col_of(c).cast("int") for c in (year, month, day))
    valid = (
        y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= days_in_month(y, m))
    )
    # Only built from valid parts, so this never raises.
    return F.when(valid, F.make_date(y, m, d))


def parse_ymd(c: str | Column) -> Column:
    """Date of a 'yyyy-m-d' text (one- or two-digit month and day), else NULL."""
    c = col_of(c)
    # There is no year 0.
    return F.when(c.rlike(YMD_PATTERN) & ~c.startswith("0000"), try_cast(c, "date"))


def day_of_week(d: str | Column) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return (F.weekday(col_of(d)) + 1).cast("smallint")


def week_mode1(d: str | Column) -> Column:
    """Week number 0-53 where weeks start on Monday and week 1 is the first with 4+ days in the year."""
    d = col_of(d)
    return F.floor((F.dayofyear(d) - F.weekday(d) + 9) / 7).cast("smallint")


def calendar_attributes(d: str | Column) -> list[Column]:
    """The calendar dimension's attribute columns for date ``d``."""
    d = col_of(d)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("smallint").alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        day_of_week(d).alias("day_of_week"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.quarter(d).cast("smallint").alias("quarter_num"),
        week_mode1(d).alias("week_mode1"),
    ]
