"""A ten-row delivery file through the whole build, with known results.

The rows are made up for this test.  Each one reaches an edge case: a padded
month name and null token, a cancelled booking, a month with zero nights,
an unknown month name and NULL lead time, a NULL country, a NULL rate with a
quoted comma, NULL against '' customer types, a negative rate, '1.0' as an
integer and a NULL hotel.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staymart.operators import quality
from staymart.plans import mart as mart_plan
from staymart.schemas import RAW_COLUMNS
from staymart.sources.delivery import read_delivery_files

ROWS = """\
Resort Hotel,0,6,2015,July,27,1,1,2,2,0,0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,NULL,NULL,0,Transient,100.00,0,0,Check-Out,2015-07-04
Resort Hotel,0,7,2015," JULY ",27,2,0,1,2,NA,0,BB,PRT,Online TA,TA/TO,0,0,0,A,C,0,No Deposit,240,NULL,0,Transient,50.50,0,1,Check-Out,2015-07-03
Resort Hotel,1,30,2015,July,27,3,2,3,2,1,0,HB,GBR,Online TA,TA/TO,0,0,0,D,D,0,Non Refund,240,NULL,0,Transient,120.00,0,0,Canceled,2015-06-20
Resort Hotel,0,90,2015,August,31,1,0,0,1," 2 ",0,BB,ESP,Direct,Direct,1,0,1,A,A,0,No Deposit,0,NULL,0,Group,80.00,0,0,Check-Out,2015-08-01
Resort Hotel,0,NULL,2015,Smarch,27,4,NULL,2,2,n/a,0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,NULL,NULL,0,Transient,60.00,0,0,Check-Out,2015-07-06
Resort Hotel,0,29,2015,July,27,5,1,1,2,0,0,BB,NULL,Direct,Direct,0,0,0,A,A,0,No Deposit,NULL,NULL,0,Transient,70.00,0,0,Check-Out,2015-07-07
Resort Hotel,0,180,2015,July,28,6,0,2,2,0,0,BB,PRT,"Corporate, EU",Corporate,0,0,0,A,A,0,No Deposit,NULL,40,0,Transient,NULL,0,0,Check-Out,2015-07-08
City Hotel,0,10,2015,July,28,7,0,1,1,0,0,BB,FRA,Direct,Direct,0,0,0,A,A,0,No Deposit,9,NULL,0,NULL,-6.38,0,0,Check-Out,2015-07-08
City Hotel,1,179,2015,July,28,8,0,1,1,1.0,0,BB,FRA,Direct,Direct,0,0,0,A,A,0,No Deposit,9,NULL,0,"",90.00,0,0,Canceled,2015-07-01
NULL,0,1,2015,July,28,9,0,1,1,0,0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,9,NULL,0,Transient,10.00,0,0,Check-Out,2015-07-10
"""


def write_file(line_end: str) -> str:
    folder = tempfile.mkdtemp(prefix="golden-")
    text = ",".join(RAW_COLUMNS) + "\n" + ROWS
    with open(os.path.join(folder, "bookings_golden.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", line_end))
    return folder


@pytest.fixture(scope="module", params=["\n", "\r\n"], ids=["lf", "crlf"])
def built(spark, request):
    files = write_file(request.param)
    records = read_delivery_files(spark, files).select(*RAW_COLUMNS)
    root = tempfile.mkdtemp(prefix="golden-mart-")
    return mart_plan.build_mart(spark, records, root)


def test_layers_and_checks(spark, built):
    staging = built.table(spark, "staging")
    assert staging.count() == 10
    assert built.table(spark, "cleaned").count() == 10
    by_hotel = {r.hotel: r.cnt for r in staging.groupBy("hotel").agg(F.count("*").alias("cnt")).collect()}
    assert by_hotel == {"Resort Hotel": 7, "City Hotel": 2, None: 1}
    missing = quality.missing_counts(staging).first()
    assert (missing.null_children, missing.null_agent, missing.null_company) == (2, 5, 9)
    rng = quality.range_profile(built.table(spark, "cleaned")).first()
    assert (str(rng.min_arrival), str(rng.max_arrival), rng.null_arrival) == ("2015-07-01", "2015-08-01", 1)


def test_dimension_sizes(built):
    assert [built.rows[n] for n in ("dim_hotel", "dim_date", "dim_market", "dim_customer", "dim_booking_attr")] == [2, 33, 3, 6, 6]


def test_fact_drops_and_doubles(spark, built):
    fact = built.table(spark, "fact_booking")
    assert fact.count() == 10
    profile = {r.is_canceled: (r.bookings, r.revenue) for r in mart_plan.reports.revenue_profile(fact).collect()}
    assert profile == {0: (7, Decimal("457.74")), 1: (3, Decimal("0.00"))}


def test_resort_reports(spark, built):
    reports = {(r.report, r.label): (r.metric, r.bookings) for r in mart_plan.mart_reports(spark, built).collect()}
    assert reports[("adr_month", "1900-01")][0] == Decimal("60.00")
    assert reports[("adr_month", "2015-07")][0] == Decimal("58.42")
    assert reports[("adr_month", "2015-08")][0] is None
    assert reports[("cancel_by_channel", "TA/TO")] == (Decimal("50.00"), 2)
    assert reports[("cancel_by_channel", "Corporate")] == (Decimal("0.00"), 1)
    assert reports[("cancel_by_channel", "Direct")] == (Decimal("0.00"), 3)
    buckets = {k[1]: v[1] for k, v in reports.items() if k[0] == "lead_time_buckets"}
    assert buckets == {"6m+": 2, "<1w": 1, "1w–1m": 1, "3–6m": 1}


def test_views_match_reports(spark, built):
    assert spark.table("v_fact_booking_resort").count() == 6
    assert spark.table("v_booking_active_resort").count() == 5
    adr = {r.ym: r.adr for r in spark.table("v_kpi_adr_month_resort").collect()}
    assert adr == {"1900-01": Decimal("60.00"), "2015-07": Decimal("58.42"), "2015-08": None}


def test_checks_table_lists_every_check(spark, built):
    checks = {(r.check, r.subject): r.value for r in built.table(spark, "checks").collect()}
    assert checks[("rows", "fact_rows")] == 10
    assert checks[("key", "fact_booking:primary_key:booking_key")] == 0
    assert checks[("orphans", "hotel_key")] == 0
    assert checks[("duplicates", "dup_market_pairs")] == 0
