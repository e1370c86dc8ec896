"""Lenient numeric typing and exact decimal rounding.

A bulk load that never fails turns text into numbers by taking the longest
leading number of the trimmed text (0 when there is none), rounding it half
away from zero to the column's scale and clamping it to the column's range.
All of this is expressed with built-in functions so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staymart.functions.text import col_of, try_cast

# Optional sign, digits, optional fraction.
LEADING_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?"
LEADING_DIGITS = r"^[0-9]+"
PLAIN_DIGITS = r"\A[0-9]+\z"
# A decimal of few integer digits, which no rounding takes out of a rate's range.
SHORT_DECIMAL = r"\A-?[0-9]{1,5}(\.[0-9]{1,9})?\z"

# Parsed numbers use 18 digits: Spark keeps such decimals in a long (fast), a
# longer number fails the cast and is clamped by its sign instead.
COMPACT_INT = "decimal(18,0)"


def compact_decimal(scale: int) -> str:
    return f"decimal(18,{scale})"


def leading_number(c: str | Column) -> Column:
    """The longest leading number of the trimmed text, '' when there is none, NULL for NULL."""
    return F.regexp_extract(F.trim(col_of(c)), LEADING_NUMBER, 0)


def integer_digits(num: Column) -> Column:
    """The integer digits of a leading-number text, without sign."""
    return F.translate(F.substring_index(num, ".", 1), "+-", "")


def rounds_up(num: Column) -> Column:
    """1 when the first fraction digit is 5 or more (half away from zero), else 0."""
    fraction = F.substring_index(num, ".", -1)
    return F.when((F.instr(num, ".") > 0) & (fraction.substr(1, 1) >= "5"), F.lit(1)).otherwise(F.lit(0))


def parse_digits(digits: Column) -> Column:
    """The digits as a long; NULL when more than 18 are left without leading zeros."""
    significant = F.concat(F.lit("0"), F.ltrim(digits, F.lit("0")))
    return F.when(F.length(significant) <= 19, try_cast(significant, "long"))


def clamp_parts(num: Column, magnitude: Column, up: Column, max_value: int, dtype: T.DataType) -> Column:
    """Typed value from a leading number and its parsed parts.

    NULL ``num`` (NULL input) stays NULL, '' gives 0, a number too long
    (NULL magnitude) clamps by its sign, others are rounded half away from
    zero and clamped to 0..max_value.
    """
    negative = num.startswith("-")
    return F.when(
        num.isNotNull(),
        F.when(num == "", F.lit(0))
        .when(magnitude.isNull(), F.when(negative, F.lit(0)).otherwise(F.lit(max_value)))
        .when(negative, F.lit(0))
        .otherwise(F.least(magnitude + up, F.lit(max_value)))
        .cast(dtype),
    )


def clamp_unsigned(num: Column, max_value: int, dtype: T.DataType) -> Column:
    """Typed value from a leading number ``num`` in one expression (see ``clamp_parts``)."""
    return clamp_parts(num, parse_digits(integer_digits(num)), rounds_up(num), max_value, dtype)


def clamp_decimal(num: Column, value: Column, precision: int, scale: int, bound: str) -> Column:
    """As ``clamp_unsigned`` for a signed decimal bounded by +-bound."""
    hi = F.lit(bound).cast(compact_decimal(scale))
    lo = -hi
    zero = F.lit(0).cast(compact_decimal(scale))
    clamped = (
        F.when(num == "", zero)
        .when(value.isNull(), F.when(num.startswith("-"), lo).otherwise(hi))
        .when(value < lo, lo)
        .when(value > hi, hi)
        .otherwise(value)
    )
    return F.when(num.isNotNull(), clamped.cast(T.DecimalType(precision, scale)))


def lenient_unsigned(c: str | Column, max_value: int, dtype: T.DataType) -> Column:
    """Leading number rounded half away from zero and clamped to 0..max_value.

    NULL stays NULL, text without a leading number gives 0 and a number too
    long for any decimal clamps by its sign.
    """
    return clamp_unsigned(leading_number(c), max_value, dtype)


def lenient_decimal(c: str | Column, precision: int, scale: int, bound: str) -> Column:
    """Leading number rounded half away from zero to ``scale`` places, clamped to +-bound."""
    num = leading_number(c)
    return clamp_decimal(num, try_cast(num, compact_decimal(scale)), precision, scale, bound)


def unsigned_digits(c: str | Column) -> tuple[Column, Column]:
    """Leading digits of the trimmed text and whether it starts with '-' and a digit."""
    t = F.trim(col_of(c))
    return F.regexp_extract(t, LEADING_DIGITS, 0), t.rlike(r"^-[0-9]")


def clamp_digits(digits: Column, negative: Column, max_value: int, dtype: T.DataType) -> Column:
    """The unsigned cast from leading ``digits`` (NULL for NULL text) and the sign test."""
    value = parse_digits(digits)
    out = (
        F.when(digits != "", F.when(value.isNull() | (value > max_value), F.lit(max_value)).otherwise(value))
        .when(negative, F.lit(max_value))
        .otherwise(F.lit(0))
    )
    return F.when(digits.isNotNull(), out.cast(dtype))


def unsigned_cast(c: str | Column, max_value: int = 255, dtype: T.DataType = T.ShortType()) -> Column:
    """The explicit unsigned cast of a text: leading digits, capped; a negative wraps to the cap.

    Leading digits give their value with any fraction dropped, capped at
    ``max_value``; a leading '-' followed by a digit wraps around and clamps
    to ``max_value``; anything else is 0.  NULL stays NULL.
    """
    digits, negative = unsigned_digits(c)
    return clamp_digits(digits, negative, max_value, dtype)


def _int_div(num: Column, den: Column) -> Column:
    """Integer division of non-negative integral decimals, NULL when den is 0."""
    # Spark's integral division operator, reached through a SQL function call.
    return F.when(den != 0, F.call_function("div", num, den))


def exact_round(num: Column, den: Column, num_scale: int, places: int = 2, precision: int = 20) -> Column:
    """round(num / den, places) half away from zero, as decimal(precision, places).

    ``num`` is a decimal with ``num_scale`` fractional digits (or an integer
    with num_scale 0) and ``den`` an integer.  The quotient is computed on
    integers: with M = num * 10^num_scale, the result in units of
    10^-places is round(M * 10^places / (den * 10^num_scale)).
    """
    m = (num * F.lit(10**num_scale)).cast("decimal(38,0)")
    shift = places - num_scale
    if shift >= 0:
        p = m * F.lit(10**shift).cast("decimal(38,0)")
        q = den.cast("decimal(38,0)")
    else:
        p = m
        q = den.cast("decimal(38,0)") * F.lit(10 ** (-shift)).cast("decimal(38,0)")
    units = round_half_away(p, q)
    scaled = units.cast("decimal(38,0)") / F.lit(10**places).cast("decimal(38,0)")
    return scaled.cast(T.DecimalType(precision, places))


def round_half_away(p: Column, q: Column) -> Column:
    """Integer nearest to p / q, halves away from zero; NULL when q is 0 or NULL."""
    ap = F.abs(p).cast("decimal(38,0)")
    aq = F.abs(q).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    magnitude = _int_div(two * ap + aq, two * aq)
    sign = (F.signum(p) * F.signum(q)).cast("long")
    return magnitude * sign
