"""Saving and loading warehouse tables as Parquet folders.

Spark's file commit protocol publishes ``_SUCCESS`` only after all tasks committed.  A
table that is written again gets a new version, a folder ``<table>.v2``, ``<table>.v3``
and so on beside the first, and ``read_table`` takes the newest one with ``_SUCCESS``.
That one file is the switch: a job that stops at any moment leaves either the earlier
table or the new one, and never a partial or missing one.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def load_stamp(ts: dt.datetime | None = None) -> Column:
    """One load time for a whole table write: now unless given; a time without a zone is UTC."""
    ts = ts or dt.datetime.now(dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def stamp(df: DataFrame, ts: dt.datetime | None = None, name: str = "load_ts") -> DataFrame:
    """Add the load time column."""
    return df.withColumn(name, load_stamp(ts))


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a fully committed table."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def _looks_like_table(spark: SparkSession, path: str) -> bool:
    """True when every entry is a data file, a partition folder or a marker."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return True
    if not fs.getFileStatus(p).isDirectory():
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(("_", ".")) or "=" in name or name.startswith("part-"):
            continue
        return False
    return True


def table_versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions of the table at ``path`` and whether each is complete; the first is version 1."""
    folder = path.rstrip("/")
    parent, _, name = folder.rpartition("/")
    fs, p = fs_path(spark, parent)
    if not fs.exists(p):
        return {}
    numbers = [
        int(found.group(1) or 1)
        for status in fs.listStatus(p)
        if (found := re.fullmatch(re.escape(name) + r"(?:\.v([0-9]+))?", status.getPath().getName()))
    ]
    return {n: is_complete(spark, _version_path(folder, n)) for n in numbers}


def _version_path(path: str, version: int) -> str:
    return path if version == 1 else f"{path}.v{version}"


def current_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None."""
    complete = [n for n, done in table_versions(spark, path).items() if done]
    return _version_path(path.rstrip("/"), max(complete)) if complete else None


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest version of the Parquet table at ``path``; returns its folder.

    Earlier versions stay for readers that have them open, and for their owner to remove.
    Refuses to write into a folder that holds anything but a table, so a wrong path cannot
    wipe unrelated files.  One job at a time may write a table.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if not _looks_like_table(spark, path):
        raise ValueError(f"refusing to overwrite {path}: it holds files that are not a table")
    versions = table_versions(spark, path)
    # What a stopped first write has left was never readable, and is overwritten.
    target = _version_path(path, max(versions) + 1 if any(versions.values()) else 1)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    fs, p = fs_path(spark, path)
    fs.delete(p, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete version of a table this library wrote."""
    found = current_path(spark, path)
    if found is None:
        raise FileNotFoundError(f"{path} holds no complete table")
    return spark.read.parquet(found)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
) -> str:
    """Write partitioned folders whose files hold rows sorted by ``sort_by``.

    The rows are range-partitioned on the folder key *and* the sort key, so
    a hot folder value (one hotel with a third of the rows) spreads over
    several tasks instead of landing in a single one, and each task writes
    only a few folders.  End ``sort_by`` with a unique column, so that rows
    with equal dates can be parted too.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*partition_by, *sort_by)]
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return write_table(laid_out, path, partition_by=partition_by)
