"""Delivery files: field splitting, NULL spellings, malformed records and line numbers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from staymart.schemas import RAW_COLUMNS
from staymart.sources.delivery import (
    field_value,
    file_profile,
    malformed_records,
    field_value,
    number_lines,
    raw_text_lines,
    split_fields,
    read_delivery_files,
    split_fields,
)

HEADER = ",".join(RAW_COLUMNS)


def record(**fields) -> str:
    values = ["x"] * len(RAW_COLUMNS)
    for name, value in fields.items():
        values[RAW_COLUMNS.index(name)] = value
    return ",".join(values)


def write(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + end)


def test_field_values_quotes_and_null_spellings(spark):
    line = 'NULL,"NULL",\\N,,"",plain,"a ""b"", c"'
    df = spark.createDataFrame([(line,)], "line string").select(split_fields("line").alias("t"))
    values = df.select(*[field_value(F.get("t", i)).alias(f"v{i}") for i in range(7)]).first()
    assert list(values) == [None, "NULL", None, None, "", "plain", 'a "b", c']


def test_records_skip_header_and_blank_lines_and_bind_by_position(spark):
    folder = tempfile.mkdtemp(prefix="delivery-")
    short = ",".join(["Resort Hotel"] + ["1"] * 19)
    long = record(hotel="Long") + ",extra"
    write(folder, "a.csv", [HEADER, record(hotel="A", market_segment='"Corporate, EU"'), "", short, long])
    write(folder, "b.csv", [HEADER, "", record(hotel="B")], end="\r\n")
    recs = read_delivery_files(spark, folder)
    got = {(r.file_name, r.line_no): (r.hotel, r.field_count) for r in recs.collect()}
    assert got == {
        ("a.csv", 2): ("A", 32),
        ("a.csv", 4): ("Resort Hotel", 20),
        ("a.csv", 5): ("Long", 33),
        ("b.csv", 3): ("B", 32),
    }
    seg = recs.filter(F.col("hotel") == "A").select("market_segment", "reservation_status_date").first()
    assert seg.market_segment == "Corporate, EU" and seg.reservation_status_date == "x"
    shorts = recs.filter(F.col("line_no") == 4).filter(F.col("file_name") == "a.csv").first()
    assert shorts.reservation_status_date is None
    assert {(r.file_name, r.line_no) for r in malformed_records(recs).collect()} == {("a.csv", 4), ("a.csv", 5)}


def test_line_numbers_across_many_splits(spark):
    """Tiny split size puts each file in many splits; numbering must stay exact."""
    folder = tempfile.mkdtemp(prefix="delivery-split-")
    expected = {}
    for f in range(3):
        lines = [HEADER] + [record(hotel=f"H{f}-{i}") for i in range(400)]
        write(folder, f"f{f}.csv", lines)
        expected.update({(f"f{f}.csv", i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = raw_text_lines(spark, folder)
        assert raw.select("_path", "_block").distinct().count() > 10
        got = {(r.file_name, r.line_no): r.line for r in number_lines(raw).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_file_profile(spark):
    rows = [
        ("f.csv", 1, HEADER + "\r"),
        ("f.csv", 2, record() + "\r"),
        ("f.csv", 3, "\r"),
        ("f.csv", 4, ",".join(["a"] * 20) + "\r"),
        ("f.csv", 5, record() + ',"x,y"\r'),
        ("g.csv", 1, HEADER),
        ("g.csv", 2, ""),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.file_name: tuple(r)[1:] for r in file_profile(lines).collect()}
    assert got == {"f.csv": (3, 1, 1, 1, True), "g.csv": (0, 0, 0, 1, False)}


def test_numbering_survives_other_splits(spark):
    """The number of splits may change between planning and running."""
    folder = tempfile.mkdtemp(prefix="delivery-resplit-")
    write(folder, "a.csv", [HEADER] + [record(hotel=f"H{i}") for i in range(400)])
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    spark.conf.set("spark.sql.files.minPartitionNum", "4")
    try:
        records = read_delivery_files(spark, folder)
        spark.conf.set("spark.sql.files.minPartitionNum", "9")
        assert records.count() == 400
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        if before:
            spark.conf.set("spark.sql.files.minPartitionNum", before)


def test_odd_fields_keep_their_place(spark):
    long = "x" * 100_000
    lines = [",b,c", f'"{long}",b', '"a b",c', 'a,"say ""hi""",', '"a,b",NULL,"NULL"']
    fields = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").select(
        "i", F.transform(split_fields("line"), field_value).alias("f")
    )
    got = [r.f for r in fields.orderBy("i").collect()]
    assert got == [[None, "b", "c"], [long, "b"], ["a b", "c"], ["a", 'say "hi"', None], ["a,b", None, "NULL"]]
