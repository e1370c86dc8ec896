"""File skipping on many keys, and quantiles from summaries.  The rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staymart.plans.rates import rate_quantiles, rate_summary, summarise_files
from staymart.session import new_work_dir
from tests.test_warehouse import LINES, deliver


def test_quantiles_of_merged_summaries_keep_their_error(spark):
    rng = random.Random(2)
    rates = [round(rng.lognormvariate(4, 1) * rng.choice([1, 1, -1]), 2) for _ in range(20000)]
    parts = [rates[:50], rates[50:9000], rates[9000:]]
    target = new_work_dir(spark, "rates")
    for i, part in enumerate(parts):
        rows = spark.createDataFrame([(x,) for x in part], "adr double")
        columns = {"is_canceled": F.lit(0), "hotel": F.lit("H"), "arrival_date": F.lit("2020-05-05").cast("date"), "adr": F.col("adr").cast("decimal(10,4)")}
        rate_summary(rows.withColumns(columns)).write.parquet(f"{target}/rates/load-{i}")
        rows.limit(1).write.parquet(f"{target}/files/load-{i}")
    (found,) = rate_quantiles(spark, target).collect()
    assert (found.hotel, found.ym, found.rates) == ("H", "2020-05", len(rates))
    for q, value in ((0.5, found.median_rate), (0.95, found.p95_rate)):
        assert sum(x < float(value) for x in rates) <= (q + 0.01) * len(rates)
        assert sum(x <= float(value) for x in rates) >= (q - 0.01) * len(rates)


def test_a_file_is_summarised_once(spark, tmp_path):
    target = new_work_dir(spark, "rates")
    deliver(str(tmp_path), "a.csv", LINES[:5])
    assert summarise_files(spark, str(tmp_path), target) == 1
    deliver(str(tmp_path), "b.csv", LINES[5:])
    assert [summarise_files(spark, str(tmp_path), target) for _ in range(2)] == [1, 0]
    found = {(r.hotel, r.ym): (r.rates, str(r.median_rate), str(r.p95_rate)) for r in rate_quantiles(spark, target).collect()}
    assert found == {
        ("Resort Hotel", "2015-07"): (3, "70.0000", "100.0000"),
        ("Resort Hotel", "2015-08"): (1, "80.0000", "80.0000"),
        ("City Hotel", "2015-07"): (1, "-6.3800", "-6.3800"),
    }
