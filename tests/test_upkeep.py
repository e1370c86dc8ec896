"""Repair, publishing and file layout of a saved warehouse, and bookings that a load drops or doubles."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staymart.operators.fact import REQUIRED_ATTRIBUTES, load_exceptions, resolve_keys
from staymart.operators.repair import repair_dimension
from staymart.plans import jobs, upkeep
from staymart.plans import mart as mart_plan
from staymart.plans.views import VIEW_NAMES
from staymart.session import new_work_dir
from staymart.sources.tables import read_table
from tests.conftest import folder


@pytest.fixture(scope="module")
def saved(spark):
    return jobs.warehouse(spark, folder("sf0.001"))


def test_members_merge_and_ambiguous_keys_leave(spark):
    # Made-up members: 1 and 4 are equal, 2 stands for two different ones, 3 is stored twice, one has no key.
    rows = [(1, "a", None), (4, "a", None), (2, "b", "x"), (2, "c", "x"), (3, "d", "y"), (3, "d", "y"), (None, "e", "z")]
    repaired = repair_dimension(spark.createDataFrame(rows, "k long, p string, q string"), "k", ("p", "q"))
    assert {tuple(r) for r in repaired.members.collect()} == {(1, "a", None), (3, "d", "y")}
    assert repaired.members.count() == 2
    assert {tuple(r) for r in repaired.moved.collect()} == {(1, 1), (4, 1), (3, 3)}
    assert sorted(r.p for r in repaired.refused.collect()) == ["b", "c", "e"]


def test_repair_passes_its_audit_keeps_every_row_and_is_final(spark, saved):
    fact, dims = saved
    root = new_work_dir(spark, "repair-test")
    once = upkeep.repair(spark, fact, dims, root)  # raises when an audit fails
    refused = read_table(spark, f"{root}/refused_fact_booking")
    assert refused.where("reason is null").count() == 0 and refused.count() > 0
    keys = once.select("booking_key").unionByName(refused.select("booking_key"))
    assert Counter(keys.collect()) == Counter(fact.select("booking_key").collect())
    repaired = {name: read_table(spark, f"{root}/{name}") for name in dims}
    twice = upkeep.repair(spark, once, repaired, new_work_dir(spark, "repair-test"))
    assert Counter(twice.select(*once.columns).collect()) == Counter(once.collect())


def test_catalog_lists_tables_and_views_and_follows_later_loads(spark, saved):
    fact, dims = saved
    place = new_work_dir(spark, "catalog-test")
    first = {r.object_name: (r.kind, r.rows) for r in upkeep.publish_catalog(spark, "upkeep_test", {"fact_booking": fact, **dims}, place).collect()}
    assert {k for k, (kind, _) in first.items() if kind == "view"} == set(VIEW_NAMES)
    assert first["fact_booking"] == ("table", fact.count()) and len(first) == 11
    doubled = {"fact_booking": fact.unionByName(fact), **dims}
    second = {r.object_name: r.rows for r in upkeep.publish_catalog(spark, "upkeep_test", doubled, place).collect()}
    assert second["v_fact_booking_resort"] == 2 * first["v_fact_booking_resort"][1] > 0
    wider = {"fact_booking": fact.withColumn("note", F.lit("made up")), **dims}
    upkeep.publish_catalog(spark, "upkeep_test", wider, place)
    assert "note" in spark.table("upkeep_test.fact_booking").columns


def test_files_per_month_against_a_count_by_hand(spark, saved):
    _, dims = saved
    path = new_work_dir(spark, "layout-test")
    # Made-up bookings in several files for each hotel, one hotel unknown.
    rows = spark.range(600).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("hotel_key"), (F.col("id") * 7 % 900 + 1).alias("arrival_date_key"))
    rows.repartitionByRange(4, "arrival_date_key").write.partitionBy("hotel_key").parquet(path)
    fact = read_table(spark, path)
    month = {r.date_key: r.full_date.strftime("%Y-%m") for r in dims["dim_date"].collect()}
    files, bookings = defaultdict(list), Counter()
    for r in fact.select("hotel_key", "arrival_date_key", F.col("_metadata.file_path").alias("file")).collect():
        files[r.hotel_key, r.file].append(r.arrival_date_key)
        bookings[r.hotel_key, month[r.arrival_date_key]] += 1
    want = set()
    for (hotel, ym), n in bookings.items():
        own = [days for (h, _), days in files.items() if h == hotel]
        read = sum(any(min(days) <= k <= max(days) for k, m in month.items() if m == ym) for days in own)
        want.add((hotel, ym, n, read, len(own), len(files)))
    assert {tuple(r) for r in upkeep.files_per_month(fact, dims["dim_date"]).collect()} == want


def test_load_exceptions_account_for_every_fact_row(spark):
    built = mart_plan.Mart(new_work_dir(spark, "exceptions-test"))
    cleaned = mart_plan.load_layers(spark, jobs.read_feed(spark, folder("sf0.001")), built)
    dims = mart_plan.build_dimensions(spark, cleaned, built)
    found = load_exceptions(cleaned, dims, ("row_id",)).collect()
    assert all((r.fact_rows == 0) == (r.missing is not None) for r in found)
    assert resolve_keys(cleaned, dims).count() == cleaned.count() + sum(r.fact_rows - 1 for r in found)
    by_hand = {r.row_id: ",".join(c for c in REQUIRED_ATTRIBUTES if r[c] is None) for r in cleaned.collect()}
    assert {r.row_id: r.missing for r in found if r.missing} == {k: v for k, v in by_hand.items() if v}
