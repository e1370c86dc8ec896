"""Surrogate keys.

* ``with_dense_key`` numbers distinct rows 1, 2, 3, ... in the order of a
  natural key.  The rows never go through one task or a global window: they
  are range-partitioned and sorted, and each row's position inside its partition is
  read from ``monotonically_increasing_id`` (partition index in the high bits,
  row index in the low 33 bits), and a per-partition offset - one small row
  per partition - is added.
* ``with_row_id`` gives every row a unique positive id with no shuffle at all,
  for the large booking tables where density does not matter.  Ids are only
  stable once written, so callers write the table before using them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.session import shared_dir

_POS = "_pos"
_PART = "_part"
_OFFSET = "_offset"
_LOW_BITS = 33


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique positive id per row (not dense), computed without a shuffle."""
    return df.select((F.monotonically_increasing_id() + 1).alias(name), *df.columns)


def natural_order(cols: Sequence[str | Column]) -> list[Column]:
    """Ascending order, NULL before any value, columns left to right."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def with_dense_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` 1..n in ascending ``order_by`` (NULLs first).

    ``order_by`` must identify rows uniquely (a distinct natural key); ties
    would be numbered in an arbitrary but still gap-free order.  The sorted
    rows are checkpointed with their positions, so every later step sees the
    same fixed set.
    """
    shared_dir(df.sparkSession)
    order = natural_order(order_by)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).withColumn(_POS, F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col(_POS), _LOW_BITS)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global running sum over it is tiny.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    keyed = tagged.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    return keyed.select((F.col(_OFFSET) + local + 1).alias(name), *df.columns)
