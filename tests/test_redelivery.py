"""Files that are delivered again replace their bookings.  The bookings are made up for the test."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from staymart.plans import redelivery, warehouse
from staymart.schemas import RAW_COLUMNS
from staymart.session import new_work_dir
from tests.test_warehouse import LINES, Stop, deliver

TYPE = RAW_COLUMNS.index("customer_type")


def with_type(line: str, value: str) -> str:
    fields = line.split(",")
    return ",".join([*fields[:TYPE], value, *fields[TYPE + 1 :]])


#: A booking without a customer type finds a second member once another file brings an empty type.
NO_TYPE, EMPTY_TYPE = with_type(LINES[0], "NULL"), with_type(LINES[0], '""')
FIRST = {"a.csv": [NO_TYPE, *LINES[1:3]], "b.csv": [EMPTY_TYPE, LINES[3]], "c.csv": [LINES[4], LINES[4]]}
NEWEST = {"a.csv": [NO_TYPE, NO_TYPE, LINES[2]], "b.csv": [LINES[3], LINES[5]], "c.csv": [EMPTY_TYPE, *LINES[4:]]}


def folder_of(files: dict[str, list[str]]) -> str:
    folder = tempfile.mkdtemp(prefix="delivery-")
    for name, lines in files.items():
        deliver(folder, name, lines)
    return folder


def bookings(spark, target: str) -> Counter:
    return Counter(warehouse.described_bookings(spark, redelivery.open_deliveries(spark, target), keep=redelivery.RECORD).collect())


def built_at_once(spark, folder: str) -> Counter:
    target = new_work_dir(spark, "at-once")
    warehouse.load_files(spark, folder, target)
    return Counter(map(tuple, warehouse.described_bookings(spark, warehouse.open_warehouse(spark, target)).collect()))


def without_records(found: Counter) -> Counter:
    return Counter(tuple(r)[2:] for r in found.elements())


def test_newest_deliveries_give_the_bookings_of_one_build(spark):
    target, newest = new_work_dir(spark, "redelivered"), folder_of(NEWEST)
    redelivery.deliver(spark, folder_of(FIRST), target)
    first = bookings(spark, target)
    assert sum(r.file_name == "a.csv" and r.line_no == 2 for r in first.elements()) == 2
    keys = {r.customer_key: tuple(r)[1:4] for r in redelivery.open_deliveries(spark, target).frames["dim_customer"].collect()}

    # The empty type leaves with b.csv and comes back with c.csv: a.csv is not delivered in between.
    redelivery.deliver(spark, f"{newest}/b.csv", target)
    assert sum(r.file_name == "a.csv" and r.line_no == 2 for r in bookings(spark, target).elements()) == 1

    def stop(name: str) -> None:
        if name == "fact_booking":
            raise Stop(name)

    before = bookings(spark, target)
    with pytest.raises(Stop):
        redelivery.deliver(spark, f"{newest}/c.csv", target, notify=stop)
    assert bookings(spark, target) == before
    assert redelivery.deliver(spark, f"{newest}/c.csv", target)
    assert redelivery.deliver(spark, f"{newest}/a.csv", target)

    found = bookings(spark, target)
    assert without_records(found) == built_at_once(spark, newest)
    assert redelivery.deliver(spark, newest, target) is None
    held = redelivery.open_deliveries(spark, target).frames
    now = {r.customer_key: tuple(r)[1:4] for r in held["dim_customer"].collect()}
    assert keys.items() <= now.items() and len(set(now.values())) == len(now)
    booking_keys = [r.booking_key for r in held["fact_booking"].collect()]
    assert len(set(booking_keys)) == len(booking_keys) == sum(found.values())


def test_an_empty_delivery_removes_a_files_bookings(spark):
    target = new_work_dir(spark, "emptied")
    redelivery.deliver(spark, folder_of({"a.csv": [], "b.csv": []}), target)
    assert not bookings(spark, target)
    redelivery.deliver(spark, folder_of({"a.csv": LINES[:2], "b.csv": LINES[2:4]}), target)
    assert {r.file_name for r in bookings(spark, target)} == {"a.csv", "b.csv"}
    empty = tempfile.mkdtemp(prefix="delivery-")
    open(f"{empty}/a.csv", "w").close()
    redelivery.deliver(spark, empty, target)
    assert {r.file_name for r in bookings(spark, target)} == {"b.csv"}
