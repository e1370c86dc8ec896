"""Median and high rates per hotel and arrival month, from a small summary of each load.

A load is summarised once, as a count and a quantile sketch for each hotel and month.
Sketches merge, so the figures over all loads never need the earlier bookings again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.cleaning import clean
from staymart.operators.staging import conform
from staymart.schemas import RAW_COLUMNS
from staymart.sources.delivery import delivery_files, read_delivery_files
from staymart.sources.tables import fs_path, is_complete, write_table

#: Size of a sketch: ranks are off by less than half a percent.
SKETCH_K = 800
#: Rates are kept as whole ten-thousandths.
SCALE = 10000


def rate_summary(cleaned: DataFrame) -> DataFrame:
    """Count and sketch of the rates of bookings that were not cancelled, per hotel and arrival month."""
    rated = cleaned.where("is_canceled = 0 and hotel is not null and arrival_date is not null and adr is not null")
    return rated.groupBy("hotel", F.date_format("arrival_date", "yyyy-MM").alias("ym")).agg(
        F.count(F.lit(1)).alias("rates"), F.kll_sketch_agg_bigint((F.col("adr") * SCALE).cast("long"), SKETCH_K).alias("sketch")
    )


def _complete_loads(spark: SparkSession, target: str) -> list[str]:
    """Loads whose list of files, which is written last, is complete."""
    fs, root = fs_path(spark, f"{target}/files")
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(name for name in names if is_complete(spark, f"{target}/files/{name}"))


def summarise_files(spark: SparkSession, files: str, target: str) -> int:
    """Save a summary of the delivery files that ``target`` has none of yet; returns their number.

    Files are told apart by name.  A run that stops leaves nothing that counts.
    """
    target = target.rstrip("/")
    loads = _complete_loads(spark, target)
    known = spark.read.parquet(*(f"{target}/files/{load}" for load in loads)) if loads else None
    new = delivery_files(spark, files, known)
    if new:
        load = f"load-{uuid.uuid4().hex[:12]}"
        cleaned = clean(conform(read_delivery_files(spark, new).select(*RAW_COLUMNS)))
        write_table(rate_summary(cleaned), f"{target}/rates/{load}")
        write_table(spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in new], "file_name string"), f"{target}/files/{load}")
    return len(new)


def rate_quantiles(spark: SparkSession, target: str) -> DataFrame:
    """Number of rates, median and 95th percentile per hotel and month over all summaries in ``target``."""
    loads = _complete_loads(spark, target.rstrip("/"))
    summaries = spark.read.parquet(*(f"{target.rstrip('/')}/rates/{load}" for load in loads))
    merged = summaries.groupBy("hotel", "ym").agg(F.sum("rates").alias("rates"), F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch"))
    rate = lambda q: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(14,0)") / SCALE).cast("decimal(10,4)")
    return merged.select("hotel", "ym", "rates", rate(0.5).alias("median_rate"), rate(0.95).alias("p95_rate"))
