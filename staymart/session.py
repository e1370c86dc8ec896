"""Session-level helpers: the shared work folder and size-checked broadcasts.

Tables a job writes and lineage checkpoints live in the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private temporary folder, so nothing on a cluster is written to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on the estimated in-memory size of a side we broadcast.
BROADCAST_BYTES_CONF = "spark.staymart.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rough per-value sizes used for the broadcast estimate.
_STRING_BYTES = 64
_ROW_OVERHEAD = 24

TASKS_PER_CORE = 8
SHUFFLED_TASK_BYTES = "16m"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    A local session with no checkpoint folder gets a fresh temporary one; a
    cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staymart-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def estimated_row_bytes(schema: T.StructType) -> int:
    size = _ROW_OVERHEAD
    for field in schema.fields:
        size += _STRING_BYTES if isinstance(field.dataType, T.StringType) else 8
    return size


def broadcast_max_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """True when ``rows`` rows of ``df`` stay under the broadcast budget."""
    return rows * estimated_row_bytes(df.schema) <= broadcast_max_bytes(df.sparkSession)


def maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    """Hint a broadcast only when the row count is known and small enough.

    Otherwise the join is left to the planner (sort-merge, or adaptive
    execution's runtime broadcast and skew splitting).
    """
    if rows is not None and fits_broadcast(df, rows):
        return F.broadcast(df)
    return df


def lookup_table(df: DataFrame, rows: int | None) -> DataFrame:
    """Hint how to join ``df``, whose ``rows`` members have distinct keys, to a larger table.

    A small one is broadcast.  A larger one is shuffled and hashed part by part, so that
    the rows of the other side need no sorting.  Without a row count the planner decides.
    """
    if rows is None or fits_broadcast(df, rows):
        return maybe_broadcast(df, rows)
    return df.hint("shuffle_hash")


@contextmanager
def even_tasks(spark: SparkSession) -> Iterator[None]:
    """Give each core several tasks for the jobs run inside, unless the session sets their size.

    Packed booking rows take few bytes and much work.  With about one large task for each
    core, a single task too many would double the time.
    """
    wanted = {
        "spark.sql.files.minPartitionNum": str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLED_TASK_BYTES,
    }
    added = [name for name in wanted if spark.conf.get(name, None) is None]
    for name in added:
        spark.conf.set(name, wanted[name])
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)
