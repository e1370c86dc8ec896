"""Reading booking delivery files (comma-separated text with a header line).

Spark's CSV reader cannot tell a quoted ``"NULL"`` from a bare ``NULL`` and
does not report line numbers, so delivery files are read as text lines and
split with a quote-aware regular expression - all built-in functions, run
on the executors.

A text split is read in file order by one task, so a line's number is the count
of lines in the earlier splits of its file plus its position inside its own
split.  How a file is split may differ from scan to scan, so the lines are saved
once with their split and position, and both the counts and the numbered lines
come from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.schemas import RAW_COLUMNS
from staymart.session import maybe_broadcast, new_work_dir
from staymart.sources.tables import read_table, write_table

# One field of a line with a comma put before it: a quoted field (doubled quotes
# inside) that ends at a comma or the end of the line, else anything up to the
# next comma.  The possessive quantifiers keep long fields off the call stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'\A"[^"]*+(?:""[^"]*+)*+"\z'

# Unquoted spellings of a missing value.
UNQUOTED_NULLS = ("NULL", "\\N", "")

LINE_COLUMNS = ("file_name", "line_no", "line")


def raw_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of every file under ``path`` (a folder or files) with the metadata needed to number them."""
    return with_line_metadata(spark.read.option("lineSep", "\n").text(path))


def delivery_files(spark: SparkSession, path: str, known: DataFrame | None = None) -> list[str]:
    """Paths of the files under ``path``, without those whose name is among ``known`` (file_name).

    Only the files' names are read.  The list is what a reader of the files needs on the driver.
    """
    found = spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_name").alias("file_name"))
    if known is not None:
        found = found.join(known, "file_name", "left_anti")
    return sorted(r["path"] for r in found.select("path").collect())


def with_line_metadata(text: DataFrame) -> DataFrame:
    """Select the text value with its file and split (works for streams too)."""
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame, saved_at: str | None = None) -> DataFrame:
    """(file_name, line_no, line) from ``with_line_metadata`` output.

    Positions come from ``monotonically_increasing_id`` over the scan: rows
    of one split are consecutive within one task, so position minus the
    split's first position is the index inside the split.  The per-split
    table (line count, first position, lines in the file's earlier splits)
    has one row per split; it is counted, and broadcast when that count fits
    the budget.  The lines' copy lies in ``saved_at``, or in a new work folder.
    """
    spark = raw.sparkSession
    path = saved_at or new_work_dir(spark, "delivery-lines")
    write_table(raw.withColumn("_pos", F.monotonically_increasing_id()), path)
    tagged = read_table(spark, path)
    splits = tagged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(maybe_broadcast(offsets, splits.count()), ["_path", "_block"])
    line_no = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return joined.select("file_name", line_no.alias("line_no"), "line")


def strip_cr(line: str | Column) -> Column:
    """The line without a trailing carriage return (CRLF files)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def is_blank(line: str | Column) -> Column:
    return strip_cr(line) == ""


def split_fields(line: str | Column) -> Column:
    """Raw field tokens (quotes kept) of one CSV line, splitting at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), strip_cr(line)), F.lit(FIELD_PATTERN), 1)


def field_value(token: Column) -> Column:
    """Text of one token: quotes removed and '""' unescaped; unquoted NULL, \\N and '' are NULL."""
    quoted = token.rlike(QUOTED_PATTERN)
    unquoted_text = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, unquoted_text).when(~token.isin(*UNQUOTED_NULLS), token)


def parse_records(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Records of numbered lines: every line but the header (line 1) and blank lines.

    Fields bind by position to the 32 raw columns; missing fields are NULL
    and fields past the 32nd are ignored.  ``field_count`` is kept so
    malformed records can be reported.
    """
    records = lines.filter((F.col("line_no") != 1) & ~is_blank("line"))
    tokens = records.select(*keep, split_fields("line").alias("_tokens"))
    return tokens.select(
        *keep,
        *[field_value(F.get(F.col("_tokens"), i)).alias(name) for i, name in enumerate(RAW_COLUMNS)],
        F.size("_tokens").alias("field_count"),
    )


def read_delivery_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All records of the delivery files under ``path``, as text, with file_name and line_no."""
    return parse_records(number_lines(raw_text_lines(spark, path)))


def malformed_records(records: DataFrame) -> DataFrame:
    """Records whose field count is not 32."""
    return records.filter(F.col("field_count") != len(RAW_COLUMNS)).select("file_name", "line_no", "field_count")


def file_profile(lines: DataFrame) -> DataFrame:
    """Per file: records, short and long records, blank lines and CRLF endings.

    One partial + final aggregate keyed by file name, so a file with most
    of the lines is still pre-aggregated inside every task that reads it.
    """
    blank = is_blank("line")
    is_record = (F.col("line_no") != 1) & ~blank
    n_fields = F.size(split_fields("line"))
    width = len(RAW_COLUMNS)
    return lines.groupBy("file_name").agg(
        F.count(F.when(is_record, 1)).alias("records"),
        F.count(F.when(is_record & (n_fields < width), 1)).alias("short_records"),
        F.count(F.when(is_record & (n_fields > width), 1)).alias("long_records"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").endswith("\r"))), F.lit(False)).alias("crlf"),
    )
