"""Reports as they stood after each delivered file.  The bookings are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staymart.streaming.kpis import kpi_partials, merge_partials, reports_after_each_file, reports_from_state

SCHEMA = (
    "file_name string, hotel string, market_segment string, distribution_channel string, country string, meal string, "
    "reserved_room_type string, assigned_room_type string, deposit_type string, customer_type string, is_repeated_guest smallint, "
    "is_canceled smallint, total_nights int, adr decimal(10,4), lead_time int, arrival_date date"
)
FILES = [f"bookings_{i:02d}.csv" for i in range(9)]


@pytest.fixture(scope="module")
def parts(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([FILES[0], *FILES[2:]]),  # the second file brings no bookings
            rng.choice(["Resort Hotel", "Resort Hotel", "City Hotel", None]),
            "Direct",
            rng.choice(["Direct", "TA/TO", None]),
            rng.choice(["PRT", "FRA", "ESP", None]),
            "BB", "A", "A", "No Deposit",
            rng.choice([None, "", "Transient"]),
            rng.choice([0, 1, None]),
            rng.choice([0, 0, 1]),
            rng.randint(0, 4),
            rng.choice([None, Decimal("80.5"), Decimal("-6.38")]),
            rng.choice([None, 3, 60]),
            rng.choice([None, dt.date(2020, 5, 1), dt.date(2020, 6, 1)]),
        )
        for _ in range(60)
    ]
    return kpi_partials(spark.createDataFrame(rows, SCHEMA), by=("file_name",)).persist()


@pytest.mark.parametrize("before", [0, 4])
def test_each_file_has_the_reports_of_all_files_so_far(spark, parts, before):
    def merged(names):
        return merge_partials(parts.where(F.col("file_name").isin(names)).drop("file_name"))

    batch = FILES[before:]
    previous = merged(FILES[:before]) if before else None
    files = spark.createDataFrame([(name,) for name in batch], "file_name string")
    found = reports_after_each_file(files, parts.where(F.col("file_name").isin(batch)), previous).collect()
    want = {(name, *row) for i, name in enumerate(batch) for row in reports_from_state(merged(FILES[: before + i + 1])).collect()}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
