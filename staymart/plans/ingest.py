"""Loading delivery files into the staging and cleaned tables, with the load's checks."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import quality
from staymart.operators.cleaning import clean
from staymart.operators.keys import with_row_id
from staymart.operators.staging import conform
from staymart.schemas import RAW_COLUMNS
from staymart.session import new_work_dir
from staymart.sources.delivery import malformed_records, read_delivery_files
from staymart.sources.tables import load_stamp, read_table, write_table

# Sort key that lets hotel and arrival-date filters skip row groups.
# Its unique last column lets a hotel's busiest day spread over several files.
LAYOUT_KEY = ("hotel", "arrival_date_year", "arrival_date_month", "arrival_date_day_of_month", "row_id")


@dataclass
class IngestResult:
    staging_path: str
    cleaned_path: str
    malformed_path: str
    checks_path: str
    checks: dict[str, DataFrame] = field(default_factory=dict)


def _laid_out(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Range-partition and sort by ``key`` so Parquet min/max statistics prune reads."""
    order = [F.col(c).asc_nulls_first() for c in key]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def stacked_checks(checks: dict[str, DataFrame]) -> DataFrame:
    """The load's checks as one long (check, subject, value, first_date, last_date) table."""
    none = F.lit(None).cast("date")
    hotel = checks["bookings_by_hotel"].select(
        F.lit("hotel").alias("check"), F.coalesce(F.col("hotel"), F.lit("(null)")).alias("subject"),
        F.col("cnt").alias("value"), none.alias("first_date"), none.alias("last_date"),
    )
    rows = checks["layer_row_counts"].unpivot([], ["psa_rows", "dwh_rows"], "subject", "value")
    missing = checks["missing_profile"].unpivot([], ["null_children", "null_agent", "null_company"], "subject", "value")
    arrival = checks["arrival_range"].select(
        F.lit("arrival").alias("check"), F.lit("null_arrival").alias("subject"), F.col("null_arrival").alias("value"),
        F.col("min_arrival").alias("first_date"), F.col("max_arrival").alias("last_date"),
    )
    nights = checks["total_nights_check"].select(
        F.lit("total_nights").alias("check"), F.lit("bad_total_nights").alias("subject"),
        F.col("bad_total_nights").alias("value"), none.alias("first_date"), none.alias("last_date"),
    )
    parts = [
        hotel,
        rows.select(F.lit("rows").alias("check"), "subject", "value", none.alias("first_date"), none.alias("last_date")),
        missing.select(F.lit("missing").alias("check"), "subject", "value", none.alias("first_date"), none.alias("last_date")),
        arrival,
        nights,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("value", F.col("value").cast("long"))


def load_checks(staging: DataFrame, cleaned: DataFrame) -> dict[str, DataFrame]:
    """The load's checks: hotel counts, layer rows, missing values, arrival range, nights."""
    layer_rows = quality.side_by_side(
        quality.row_count(staging, "psa_rows"), quality.row_count(cleaned, "dwh_rows")
    )
    return {
        "bookings_by_hotel": staging.groupBy("hotel").agg(F.count(F.lit(1)).alias("cnt")),
        "layer_row_counts": layer_rows,
        "missing_profile": quality.missing_counts(staging),
        "arrival_range": quality.range_profile(cleaned),
        "total_nights_check": quality.mismatch_count(
            cleaned, "total_nights", "stays_in_weekend_nights", "stays_in_week_nights", "bad_total_nights"
        ),
    }


def ingest_files(spark: SparkSession, files: str, target: str, ts: dt.datetime | None = None) -> IngestResult:
    """Read delivery files under ``files``; write staging, cleaned, malformed-record and check tables.

    Staging gets row ids and one load time; the cleaned table keeps that
    load time.  Both are laid out by hotel and arrival date.  The checks
    (rows per hotel, layer rows, missing values, arrival range, stored vs
    recomputed nights) are saved as one long table.  Rerunning on the same
    files replaces every table, so the rows are not doubled.
    """
    records = read_delivery_files(spark, files)
    return ingest_records(spark, records, target, ts)


def ingest_records(spark: SparkSession, records: DataFrame, target: str, ts: dt.datetime | None = None) -> IngestResult:
    root = target.rstrip("/")
    result = IngestResult(f"{root}/staging", f"{root}/cleaned", f"{root}/malformed_records", f"{root}/load_checks")
    parsed = new_work_dir(spark, "delivery-records")
    write_table(records, parsed)
    records = read_table(spark, parsed)
    write_table(malformed_records(records), result.malformed_path)
    staged = conform(records.select("file_name", "line_no", *RAW_COLUMNS), keep=("file_name", "line_no"))
    staged = with_row_id(staged).withColumn("load_ts", load_stamp(ts))
    write_table(_laid_out(staged, LAYOUT_KEY), result.staging_path)
    staging = read_table(spark, result.staging_path)
    cleaned = clean(staging, keep=("row_id", "file_name", "line_no", "load_ts"))
    cleaned_key = ("hotel", "arrival_date", "row_id")
    write_table(_laid_out(cleaned, cleaned_key), result.cleaned_path)
    result.checks = load_checks(staging, read_table(spark, result.cleaned_path))
    write_table(stacked_checks(result.checks).coalesce(1), result.checks_path)
    return result
