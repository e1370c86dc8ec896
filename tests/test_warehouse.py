"""A warehouse that grows file by file.  The bookings are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from staymart.operators.dimensions import new_days
from staymart.plans import warehouse
from staymart.schemas import RAW_COLUMNS
from staymart.session import new_work_dir
from tests.test_golden_pipeline import ROWS

LINES = ROWS.strip("\n").split("\n")


def deliver(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(RAW_COLUMNS), *lines]) + "\n")


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def grown(spark):
    """A warehouse of one file to which a second was added, after loads that stopped on the way."""
    files, target = tempfile.mkdtemp(prefix="delivery-"), new_work_dir(spark, "growing")
    deliver(files, "a.csv", LINES[:4])
    warehouse.load_files(spark, files, target)
    before = {name: Counter(df.collect()) for name, df in warehouse.open_warehouse(spark, target).frames.items()}
    deliver(files, "b.csv", [*LINES[4:], LINES[0].replace("Resort Hotel", "New Hotel").replace(",2015,July", ",2016,March")])
    for step in ("dim_customer", "fact_booking"):

        def stop(name: str, step: str = step) -> None:
            if name == step:
                raise Stop(name)

        with pytest.raises(Stop):
            warehouse.append_files(spark, files, target, notify=stop)
        now = warehouse.open_warehouse(spark, target).frames
        assert {name: Counter(df.collect()) for name, df in now.items()} == before
    assert warehouse.append_files(spark, files, target)
    return files, target, before


def test_a_loaded_file_is_not_loaded_again(spark, grown):
    files, target, _ = grown
    assert warehouse.append_files(spark, files, target) is None


def test_earlier_rows_and_keys_stay_and_new_keys_follow(spark, grown):
    _, target, before = grown
    now = {name: Counter(df.collect()) for name, df in warehouse.open_warehouse(spark, target).frames.items()}
    assert all(not before[name] - now[name] for name in before)
    hotels = {r.hotel_code: r.hotel_key for r in now["dim_hotel"]}
    assert hotels == {"Resort Hotel": 1, "City Hotel": 2, "New Hotel": 3}
    days = sorted(r.full_date for r in now["dim_date"])[1:]  # without the unknown day
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))] and days[-1] == dt.date(2016, 3, 1)
    keys = Counter(r.booking_key for r in now["fact_booking"].elements())
    assert set(keys.values()) == {1}


def test_the_bookings_are_those_of_one_load_of_all_files(spark, grown):
    files, target, _ = grown
    whole = new_work_dir(spark, "at-once")
    warehouse.load_files(spark, files, whole)
    found = [Counter(warehouse.described_bookings(spark, warehouse.open_warehouse(spark, t)).collect()) for t in (target, whole)]
    assert found[0] == found[1]
    warehouse.publish_views(spark, target)
    assert spark.table("v_fact_booking_resort").count() == sum(r.hotel_code == "Resort Hotel" for r in found[0].elements())
    records = {(r.file_name, r.line_no) for r in warehouse.appended_bookings(spark, target).collect()}
    assert {name for name, _ in records} == {"b.csv"} and ("b.csv", 8) in records


def test_calendar_grows_on_both_sides(spark):
    known = spark.createDataFrame([(dt.date(2020, 1, d),) for d in (5, 6)] + [(dt.date(1900, 1, 1),)], "full_date date")
    arrivals = spark.createDataFrame([(dt.date(2020, 1, 3),), (dt.date(2020, 1, 8),), (None,)], "arrival_date date")
    added = [(r.date_key, r.full_date.day) for r in new_days(known, arrivals, 9).orderBy("date_key").collect()]
    assert added == [(10, 3), (11, 4), (12, 7), (13, 8)]
    assert new_days(known, arrivals.limit(0), 9).count() == 0
    assert [r.full_date.year for r in new_days(known.limit(0), arrivals.where("arrival_date is null"), 0).collect()] == [1900]
