"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from staymart.plans import jobs
from staymart.plans.oracle import oracle_queries
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import folder

TABLES = [
    "booking_feed",
    "feed_lines",
    "wh_fact_booking",
    "wh_dim_hotel",
    "wh_dim_date",
    "wh_dim_market",
    "wh_dim_customer",
    "wh_dim_booking_attr",
]

SQL = oracle_queries()
# Queries that read files or restart a build are compared by their own tests.
JOB_NAMES = sorted(n for n in SQL if hasattr(jobs, n))
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(folder(f))]


@pytest.mark.parametrize("sample", FOLDERS)
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, name, sample):
    path = folder(sample)
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duckdb_rows(SQL[name], path, TABLES)
    assert got == want, f"{name} on {sample}:\n{diff(got, want)}"
