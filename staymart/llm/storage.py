"""Intermediate results kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.session import new_work_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are then fixed and computed once, later steps read only the columns
    they need, and a lost executor costs no more than the step it was in.
    """
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_ids(documents: DataFrame) -> DataFrame:
    """The same rows, each with a doc_id that no other has.

    Rows without a doc_id, and rows that share one, get new ids after the highest.  A table
    without such rows is returned as it is, at the cost of counting its ids.
    """
    counts = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    shared = counts.where("n > 1 or doc_id is null").select(F.col("doc_id").alias("shared"), F.lit(True).alias("renamed"))
    if not shared.take(1):
        return documents
    highest = documents.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    marked = documents.join(shared.hint("merge"), F.col("doc_id").eqNullSafe(F.col("shared")), "left")
    new = F.when(F.col("renamed"), F.monotonically_increasing_id() + highest + 1).otherwise(F.col("doc_id"))
    kept = [new.alias("doc_id") if c == "doc_id" else documents[f"`{c}`"] for c in documents.columns]
    return saved(marked.select(*kept))
