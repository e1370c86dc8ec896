"""Typing raw booking text into the staging layer.

``conform`` is the lenient bulk load: it never fails and keeps every row.
Each altered value can be listed with ``quarantine`` and ``strict_conform``
refuses to load input that has one.  Typing is a narrow projection over
built-in expressions in a single pipelined stage; the quarantine rules run
on distinct (column, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.numbers import (
    PLAIN_DIGITS,
    SHORT_DECIMAL,
    clamp_decimal,
    compact_decimal,
    integer_digits,
    parse_digits,
    rounds_up,
    leading_number,
    lenient_decimal,
    lenient_unsigned,
    unsigned_cast,
)
from staymart.functions.text import cut, nullify_tokens, try_cast, unmark_null, with_value
from staymart.schemas import ADR_MAX, STAGING_FIELDS, Field


def children_text(raw: str | Column = "children") -> Column:
    """Raw children text with the marker and the null spellings read as NULL."""
    return nullify_tokens(unmark_null(raw))


def typed_field(field: Field, raw: Column | None = None) -> Column:
    """Expression typing one raw field as staging stores it."""
    raw = unmark_null(F.col(field.name) if raw is None else raw)
    if field.kind == "text":
        return cut(raw, field.length)
    if field.kind == "children":
        return unsigned_cast(nullify_tokens(raw), field.max_value, field.dtype)
    if field.kind == "decimal":
        return lenient_decimal(raw, field.dtype.precision, field.dtype.scale, ADR_MAX)
    value = lenient_unsigned(raw, field.max_value, field.dtype)
    if field.kind == "flag":
        return F.coalesce(value, F.lit(0).cast(field.dtype))
    return value


def _typed_number(field: Field) -> Column:
    """As ``typed_field`` for a numeric field; plain digits, most of a feed, need only a cast."""
    raw = F.col(field.name)
    # So few characters, the first a digit, are within the range if they are a number at all.
    plain = F.when((F.octet_length(raw) < len(str(field.max_value))) & (raw >= "0") & (raw < ":"), try_cast(raw, field.dtype))
    value = F.coalesce(plain, F.when(raw.isNotNull(), with_value(raw, lambda text: typed_field(field, text))))
    return F.coalesce(value, F.lit(0).cast(field.dtype)) if field.kind == "flag" else value


def _typed_rate(field: Field) -> Column:
    """As ``typed_field`` for a decimal field; a short number, as most rates are, needs only a cast."""
    raw, scale = F.col(field.name), field.dtype.scale

    def typed(num: Column) -> Column:
        return with_value(
            try_cast(num, compact_decimal(scale)),
            lambda value: clamp_decimal(num, value, field.dtype.precision, scale, ADR_MAX),
        )

    plain = F.when(raw.rlike(SHORT_DECIMAL), try_cast(raw, field.dtype))
    return plain.when(raw.isNotNull(), with_value(leading_number(unmark_null(raw)), typed))


def conform(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type all 32 raw fields leniently; one output row per input row.

    ``keep`` names extra columns (file name, line number, ...) carried in front.
    One narrow projection, from which a query that needs few fields takes only those.
    The numeric rules are applied through ``with_value``: written out for each field they
    would make one generated method that is too long for the JVM to compile, and every
    row would be interpreted.
    """
    typed = {"text": typed_field, "decimal": _typed_rate}
    return raw.select(*keep, *(typed.get(f.kind, _typed_number)(f).alias(f.name) for f in STAGING_FIELDS))


# Reasons a raw value was altered by the lenient load.
TOO_LONG = "too_long"
NOT_A_NUMBER = "not_a_number"
PARTLY_NUMERIC = "partly_numeric"
OUT_OF_RANGE = "out_of_range"
NULL_FLAG = "null_flag"
LENIENT_CAST = "lenient_cast"


def value_counts(raw: DataFrame) -> DataFrame:
    """(column_name, raw_value, rows): how many rows hold each raw value of each field.

    The unpivot (an Expand, code-generated) is combined map-side, so
    repeated values - most of a feed - are counted inside each task and only
    distinct values are shuffled.
    """
    names = [f.name for f in STAGING_FIELDS]
    unpivoted = raw.select(*names).unpivot([], names, "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Distinct altered (column_name, raw_value, reason) with the number of feed rows.

    The rules only depend on the column and the value, so they run once per
    distinct (column, value) pair - a small set even for a large feed.  A small
    map gives each column's kind and limit, so there is one rule per kind and reason.
    """
    limits = {"text": lambda f: f.length, "decimal": lambda f: 0}
    rules = F.create_map(
        *(
            x
            for f in STAGING_FIELDS
            for x in (
                F.lit(f.name),
                F.struct(F.lit(f.kind).alias("kind"), F.lit(limits.get(f.kind, lambda f: f.max_value)(f)).cast("long").alias("limit")),
            )
        )
    )
    v = unmark_null(F.col("raw_value"))
    prepared = value_counts(raw).select(
        "column_name",
        "raw_value",
        "rows",
        rules[F.col("column_name")].alias("_rule"),
        F.length(v).alias("_len"),
        F.trim(nullify_tokens(v)).alias("_t"),
        F.length(F.trim(v)).alias("_tl"),
        leading_number(v).alias("_n"),
    )
    kind, limit, num, t = F.col("_rule.kind"), F.col("_rule.limit"), F.col("_n"), F.col("_t")
    scale = next(f.dtype.scale for f in STAGING_FIELDS if f.kind == "decimal")
    rate, bound = try_cast(num, compact_decimal(scale)), F.lit(ADR_MAX).cast(compact_decimal(scale))
    whole = parse_digits(integer_digits(num)) + rounds_up(num)
    numeric = kind.isin("int", "flag", "decimal")
    # In an integer column the number part ends at the decimal point.
    used = F.length(F.when(kind == "decimal", num).otherwise(F.substring_index(num, ".", 1)))
    over = F.when(kind == "decimal", rate.isNull() | (F.abs(rate) > bound)).otherwise(
        whole.isNull() | (num.startswith("-") & (whole > 0)) | (whole > limit)
    )
    plain = t.rlike(PLAIN_DIGITS) & F.coalesce(parse_digits(t) <= limit, F.lit(False))
    reasons = {
        TOO_LONG: (kind == "text") & (F.col("_len") > limit),
        LENIENT_CAST: (kind == "children") & t.isNotNull() & ~plain,
        NOT_A_NUMBER: numeric & (num == ""),
        PARTLY_NUMERIC: numeric & (num != "") & (used < F.col("_tl")),
        OUT_OF_RANGE: numeric & (num != "") & over,
        NULL_FLAG: (kind == "flag") & num.isNull(),
    }
    found = F.explode(F.array(*(F.when(applies, F.lit(reason)) for reason, applies in reasons.items())))
    listed = prepared.select("column_name", "raw_value", "rows", found.alias("reason"))
    return listed.filter(F.col("reason").isNotNull()).select("column_name", "raw_value", "reason", "rows")


def first_refusal(raw: DataFrame) -> DataFrame:
    """The value at which a strict load stops: column_name, raw_value, reason, rows.

    It is the first altered value in the order of columns, values and reasons;
    no row means that the strict load takes the whole feed.
    """
    position = F.array_position(F.array(*(F.lit(f.name) for f in STAGING_FIELDS)), F.col("column_name"))
    return quarantine(raw).orderBy(position, F.col("raw_value").asc_nulls_first(), "reason").limit(1)


class StrictLoadError(ValueError):
    """Raised by the strict load when the lenient load would alter a value."""


def strict_conform(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type like ``conform`` but stop with an error if any value would be altered.

    The check runs the quarantine rules over the distinct (column, value)
    pairs and fetches at most one offending pair, so nothing is loaded when
    the input is not clean and the check costs one aggregate pass.
    """
    offending = first_refusal(raw).collect()
    if offending:
        r = offending[0]
        raise StrictLoadError(f"strict load: {r['column_name']} value {r['raw_value']!r} would be altered ({r['reason']})")
    return conform(raw, keep=keep)
