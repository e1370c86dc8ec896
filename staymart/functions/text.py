"""Column expressions over raw booking text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bulk load's NULL marker inside a field.
NULL_MARKER = "\\N"

# Spellings of a missing children count, compared after trimming and lower-casing.
NULL_TOKENS = ("", "na", "n/a", "nan", "null")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unmark_null(c: str | Column) -> Column:
    """The field with the ``\\N`` marker read as NULL."""
    c = col_of(c)
    return F.when(c != F.lit(NULL_MARKER), c)


def cut(c: str | Column, length: int) -> Column:
    """Keep the first ``length`` characters, as a VARCHAR(length) column stores them."""
    c = col_of(c)
    # A text of so few bytes needs no counting of characters.
    return F.when(F.octet_length(c) <= length, c).otherwise(F.substring(c, 1, length))


def nullify_tokens(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the trimmed, lower-cased text is one of ``tokens``; otherwise unchanged."""
    c = col_of(c)
    return F.when(~F.lower(F.trim(c)).isin(*tokens), c)


def try_cast(c: str | Column, dtype) -> Column:
    """Cast that yields NULL instead of failing (ANSI mode)."""
    return col_of(c).try_cast(dtype)


def with_value(c: str | Column, rule: Callable[[Column], Column]) -> Column:
    """``rule`` applied to a value that is computed once, however often the rule uses it."""
    return F.get(F.transform(F.array(col_of(c)), rule), F.lit(0))
