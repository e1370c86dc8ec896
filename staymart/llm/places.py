"""Positions of rows within their group, for groups of any size.

A window function would send each group through one task.  Here the rows are
range-partitioned by group and order, so a large group spreads over many tasks.  Each
task counts along its sorted rows, and what a group has in earlier partitions is added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staymart.llm.groups import group_bounds
from staymart.llm.storage import saved


def _count_along(group: str):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, rows = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch[group].to_numpy(zero_copy_only=False)
            bounds = group_bounds(keys)
            place = np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))
            if keys[0] == last:
                place[: bounds[1]] += rows
            last, rows = keys[-1], int(place[-1]) + 1
            columns = [*batch.columns, pa.array(np.full(len(keys), part, np.int32)), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "place"])

    return count


def with_places(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Add ``place``: 0, 1, 2, ... within each ``group`` in ascending ``order``, nulls first.

    ``group`` is a text column without nulls.  Rows that tie in ``order`` get places in an
    arbitrary order, which is then fixed: the result is saved.
    """
    by = [F.col(c).asc_nulls_first() if isinstance(c, str) else c.asc_nulls_first() for c in (group, *order)]
    schema = T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("place", T.LongType())])
    counted = saved(rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(_count_along(group), schema))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy("part", group).count().withColumn("before", F.sum("count").over(earlier))
    # Only the first group of a partition can have begun in an earlier one: at most one row per partition.
    begun = sizes.where("before > 0").select("part", group, "before")
    placed = counted.join(F.broadcast(begun), ["part", group], "left")
    return placed.select(*rows.columns, (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"))
