"""Streaming ingest of delivery files into the typed staging table.

A Structured Streaming file source picks up new delivery files; every
micro-batch is parsed exactly like the batch load (numbered lines, quote-aware
fields, lenient typing) and written to its own ``batch_id=N`` folder.  The stream's
checkpoint records which files each batch owns, so after a stop the unfinished batch is
replayed with the same files and writes what its folder lacks: no record is lost or
written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymart.operators.staging import conform
from staymart.schemas import RAW_COLUMNS
from staymart.session import new_work_dir
from staymart.sources.delivery import malformed_records, number_lines, parse_records, with_line_metadata
from staymart.sources.tables import fs_path, is_complete, remove_own, write_table


def delivery_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """New delivery files under ``input_dir`` as lines with file and split metadata."""
    text = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .text(input_dir)
    )
    return with_line_metadata(text)


@contextmanager
def batch_records(batch: DataFrame) -> Iterator[DataFrame]:
    """Records of one micro-batch of lines (header and blank lines removed), for as long as it takes to use them."""
    spark = batch.sparkSession
    lines = new_work_dir(spark, "batch-lines")
    try:
        yield parse_records(number_lines(batch, lines))
    finally:
        remove_own(spark, lines)


def staged_records(records: DataFrame) -> DataFrame:
    """Records typed as staging, keyed by file_name and line_no."""
    return conform(records.select("file_name", "line_no", *RAW_COLUMNS), keep=("file_name", "line_no"))


def write_once(df: DataFrame, folder: str) -> None:
    """Write a batch's folder unless an earlier run of the same batch has completed it."""
    if not is_complete(df.sparkSession, folder):
        write_table(df, folder)


def start_staging_ingest(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int = 1,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the stream; staging rows go to ``table_dir/batch_id=N``, malformed records beside it.

    ``available_now`` processes what is there and stops (a scheduled run);
    otherwise the query keeps running.  ``on_batch`` is called after each
    batch is written.
    """
    table_dir = table_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with batch_records(batch) as records:
            write_once(staged_records(records), f"{table_dir}/batch_id={batch_id}")
            write_once(malformed_records(records), f"{table_dir}_malformed/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(batch_id)

    writer = (
        delivery_stream(spark, input_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def complete_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the batches whose write committed."""
    fs, root = fs_path(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        path = status.getPath().toString()
        if status.isDirectory() and status.getPath().getName().startswith("batch_id=") and is_complete(spark, path):
            out.append(path)
    return sorted(out)


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of every committed batch folder under ``table_dir`` (None before the first batch)."""
    folders = complete_batches(spark, table_dir)
    if not folders:
        return None
    return spark.read.option("basePath", table_dir).parquet(*folders).drop("batch_id")


def read_staging(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All staged rows written so far."""
    return read_batches(spark, table_dir)
