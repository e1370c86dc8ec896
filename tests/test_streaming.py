"""Streaming ingest and live KPIs over small delivery files written by the test.

The bookings are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staymart.operators.staging import conform, strict_conform
from staymart.plans import mart as mart_plan
from staymart.schemas import RAW_COLUMNS
from staymart.sources.delivery import read_delivery_files
from staymart.sources.tables import read_table
from staymart.streaming.ingest import read_staging, start_staging_ingest
from staymart.streaming.kpis import start_kpi_stream
from tests.test_golden_pipeline import ROWS

HEADER = ",".join(RAW_COLUMNS)


def _files(count: int) -> tuple[str, list[str]]:
    source = tempfile.mkdtemp(prefix="stream-src-")
    lines = ROWS.strip("\n").split("\n")
    names = []
    for i in range(count):
        name = f"bookings_{i:03d}.csv"
        chosen = [lines[(i + j) % len(lines)] for j in range(4)]
        with open(os.path.join(source, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join([HEADER, *chosen]) + "\n")
        names.append(name)
    return source, names


class Stop(Exception):
    pass


def _deliver(start, source, names, inbox, checkpoint):
    seen = []

    def crash_once(batch_id):
        seen.append(batch_id)
        if len(seen) == 2:
            raise Stop(batch_id)

    query = start(inbox, checkpoint, crash_once)
    for name in names:
        os.rename(os.path.join(source, name), os.path.join(inbox, name))
        try:
            query.processAllAvailable()
        except Exception:
            query = start(inbox, checkpoint, None)
            query.processAllAvailable()
    query.stop()


@pytest.fixture(scope="module")
def delivered(spark):
    source, names = _files(5)
    copy = tempfile.mkdtemp(prefix="stream-copy-")
    for name in names:
        with open(os.path.join(source, name), encoding="utf-8") as f, open(os.path.join(copy, name), "w", encoding="utf-8") as g:
            g.write(f.read())
    return source, names, copy


def test_staging_stream_survives_a_crash_without_loss_or_duplicates(spark, delivered):
    source, names, copy = delivered
    work = tempfile.mkdtemp(prefix="stream-staging-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)

    def start(inbox_dir, checkpoint, on_batch):
        return start_staging_ingest(spark, inbox_dir, f"{work}/staging", checkpoint, on_batch=on_batch)

    src = tempfile.mkdtemp(prefix="stream-src2-")
    for name in names:
        with open(os.path.join(copy, name), encoding="utf-8") as f, open(os.path.join(src, name), "w", encoding="utf-8") as g:
            g.write(f.read())
    _deliver(start, src, names, inbox, f"{work}/checkpoint")
    got = read_staging(spark, f"{work}/staging")
    want = conform(read_delivery_files(spark, copy).select("file_name", "line_no", *RAW_COLUMNS), keep=("file_name", "line_no"))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_kpi_stream_equals_batch_build(spark, delivered):
    source, names, copy = delivered
    work = tempfile.mkdtemp(prefix="stream-kpi-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)

    def start(inbox_dir, checkpoint, on_batch):
        return start_kpi_stream(spark, inbox_dir, f"{work}/state", f"{work}/reports", checkpoint, on_batch=on_batch)

    _deliver(start, source, names, inbox, f"{work}/checkpoint")
    streamed = {tuple(r) for r in read_table(spark, f"{work}/reports").collect()}
    records = read_delivery_files(spark, copy).select(*RAW_COLUMNS)
    built = mart_plan.build_mart(spark, records, tempfile.mkdtemp(prefix="stream-batch-"))
    batch = {tuple(r) for r in mart_plan.mart_reports(spark, built).collect()}
    assert streamed == batch


def test_strict_load_stops_at_an_altered_value(spark):
    clean_row = ["City Hotel", "0", "5", "2019", "July", "27", "3", "1", "2", "2", "0", "0", "BB", "PRT", "Direct", "Direct",
                 "0", "0", "0", "A", "A", "0", "No Deposit", "9", None, "0", "Transient", "80.50", "0", "1", "Check-Out", "2019-07-06"]
    df = spark.createDataFrame([tuple(clean_row)], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert strict_conform(df).collect()[0].adr == conform(df).collect()[0].adr
    dirty = df.withColumn("lead_time", F.lit("12.5"))
    with pytest.raises(Exception, match="strict load"):
        strict_conform(dirty).collect()
