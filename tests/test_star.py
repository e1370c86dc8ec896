"""Dimension keys, fact multiplicity, audits and profiles against brute force."""

from __future__ import annotations

import tempfile
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from staymart.operators import dimensions as dims_ops
from staymart.operators import profiling, quality
from staymart.operators.fact import Dimensions, build_fact, resolve_keys, with_hotel_unknown
from staymart.operators.keys import with_dense_key
from staymart.plans import jobs
from staymart.plans import mart as mart_plan
from staymart.schemas import BOOKING_ATTR_NATURAL_KEY, MARKET_NATURAL_KEY
from tests.conftest import folder


def test_dense_keys_follow_natural_order_nulls_first_at_any_partitioning(spark):
    rows = [("b", None), (None, "x"), ("a", "y"), ("a", None), (None, None), ("É", "z"), ("B", "q")]
    df = spark.createDataFrame(rows, "p string, q string")
    want = sorted(rows, key=lambda r: tuple((v is not None, v or "") for v in r))
    for parts in (1, 3, 8):
        keyed = with_dense_key(df.repartition(parts), "k", ["p", "q"], num_partitions=parts)
        got = [(r.p, r.q) for r in keyed.orderBy("k").collect()]
        assert got == want
        assert [r.k for r in keyed.orderBy("k").collect()] == list(range(1, len(rows) + 1))


def _small_cleaned(spark):
    # Made-up cleaned bookings: NULL parts, '' and NULL customer types, NULL-safe agents.
    cols = (
        "hotel string, arrival_date date, country string, customer_type string, is_repeated_guest smallint, "
        "market_segment string, distribution_channel string, meal string, reserved_room_type string, "
        "assigned_room_type string, deposit_type string, agent bigint, company bigint, is_canceled smallint, "
        "lead_time int, stays_in_weekend_nights smallint, stays_in_week_nights smallint, total_nights int, "
        "adults smallint, children smallint, babies smallint, adr decimal(10,4)"
    )
    base = ["H", None, "PRT", "T", 0, "S", "C", "BB", "A", "A", "ND", None, None, 0, 5, 1, 1, 2, 2, 0, 0, None]

    def row(**kw):
        names = [c.split()[0] for c in cols.split(", ")]
        r = list(base)
        for k, v in kw.items():
            r[names.index(k)] = v
        return tuple(r)

    rows = [
        row(),
        row(customer_type=None),
        row(customer_type=""),
        row(customer_type=None, country="ESP"),
        row(hotel=None),
        row(country=None),
        row(meal=None),
        row(agent=9),
        row(distribution_channel=None),
        row(),
    ]
    return spark.createDataFrame(rows, cols)


def _dims(spark, cleaned, null_safe=False):
    built = {n: getattr(dims_ops, n)(cleaned).cache() for n in ("dim_hotel", "dim_market", "dim_customer", "dim_booking_attr")}
    date = dims_ops.dim_date(cleaned)
    unknown = date.filter(F.col("full_date") == F.lit("1900-01-01").cast("date")).first()["date_key"]
    return Dimensions(
        hotel=built["dim_hotel"],
        date=date,
        market=built["dim_market"],
        customer=built["dim_customer"],
        booking_attr=built["dim_booking_attr"],
        unknown_date_key=unknown,
        rows={k.removeprefix("dim_"): v.count() for k, v in built.items()},
    )


def brute_force_matches(rows, dims_rows):
    """Fact rows per cleaned row by nested loops over the dimension members."""
    hotels, markets, customers, attrs = dims_rows
    counts = []
    for r in rows:
        n = sum(1 for h in hotels if h.hotel_code is not None and h.hotel_code == r.hotel)
        n *= sum(1 for m in markets if None not in (m.market_segment, r.market_segment, m.distribution_channel, r.distribution_channel)
                 and m.market_segment == r.market_segment and m.distribution_channel == r.distribution_channel)
        n *= sum(1 for c in customers if c.country is not None and c.country == r.country
                 and (c.customer_type or "") == (r.customer_type or "") and c.is_repeated_guest == (r.is_repeated_guest or 0))
        n *= sum(1 for a in attrs if all(getattr(a, k) is not None and getattr(a, k) == getattr(r, k) for k in BOOKING_ATTR_NATURAL_KEY[:4])
                 and a.agent == r.agent and a.company == r.company)
        counts.append(n)
    return counts


def test_fact_rows_equal_brute_force_join(spark):
    cleaned = _small_cleaned(spark)
    dims = _dims(spark, cleaned)
    want = brute_force_matches(cleaned.collect(), [d.collect() for d in (dims.hotel, dims.market, dims.customer, dims.booking_attr)])
    assert want == [1, 2, 2, 1, 0, 0, 0, 1, 0, 1]
    assert build_fact(cleaned, dims).count() == sum(want)


def test_null_safe_fact_has_one_row_per_booking(spark):
    cleaned = _small_cleaned(spark)
    dims = _dims(spark, cleaned)
    dims = replace(dims, hotel=with_hotel_unknown(dims.hotel))
    fact = build_fact(cleaned, dims, null_safe=True)
    assert fact.count() == cleaned.count()
    assert fact.join(dims.hotel, "hotel_key", "left_anti").count() == 0
    assert fact.select("booking_key").distinct().count() == cleaned.count()


def test_fact_reconciliation_law(spark):
    r = jobs.fact_reconciliation(spark, folder("sf0.001")).first()
    assert r.fact_rows == r.cleaned_rows - r.dropped + r.extra
    assert r.dropped > 0 and r.extra > 0


def test_audits_catch_damaged_tables(spark):
    fact, dims = jobs.warehouse(spark, folder("sf0.001"))
    market = dims["dim_market"]
    damaged = market.unionByName(market.limit(1))
    before = quality.duplicate_group_count(market, MARKET_NATURAL_KEY, "n").first().n
    assert quality.duplicate_group_count(damaged, MARKET_NATURAL_KEY, "n").first().n == before + 1
    orphan = fact.limit(1).withColumn("market_key", F.lit(10**12))
    refs = [("market_key", market, "market_key")]
    assert quality.audit_references(orphan, refs).first().orphans == 1
    keys = quality.audit_keys({"m": (damaged, mart_plan.STAR_KEY_RULES["dim_market"])})
    pk = keys.filter(F.col("rule") == "primary_key").first().violations
    assert pk >= 2


def test_unique_rule_skips_null_keys_but_duplicate_check_groups_them(spark):
    df = spark.createDataFrame([(1, None, "Direct"), (2, None, "Direct")], "market_key long, market_segment string, distribution_channel string")
    assert quality.duplicate_group_count(df, MARKET_NATURAL_KEY, "n").first().n == 1
    rules = quality.audit_keys({"m": (df, mart_plan.STAR_KEY_RULES["dim_market"])})
    unique = rules.filter(F.col("rule") == "unique").first().violations
    assert unique == 0


def test_approx_dimension_sizes_within_five_percent(spark):
    path = folder("sf0.01")
    approx = {r.dim: r.approx_rows for r in jobs.approx_dimension_sizes(spark, path).collect()}
    cleaned = jobs.cleaned_feed(spark, path)
    exact = {
        "dim_hotel": dims_ops.dim_hotel(cleaned).count(),
        "dim_date": dims_ops.dim_date(cleaned).count(),
        "dim_market": dims_ops.dim_market(cleaned).count(),
        "dim_customer": dims_ops.dim_customer(cleaned).count(),
        "dim_booking_attr": dims_ops.dim_booking_attr(cleaned).count(),
    }
    for name, size in exact.items():
        assert abs(approx[name] - size) <= 0.05 * size, (name, approx[name], size)


def test_spelling_variants_group_case_accents_and_spaces(spark):
    # Made-up hotel spellings.
    names = ["Resort Hotel"] * 3 + ["resort hotel", " Resort Hotel ", "Résort Hotel", "RESORT HOTEL", "City Hotel", None]
    df = spark.createDataFrame([(n,) for n in names], "hotel string")
    got = {r.spelling: (r.group_name, r.rows) for r in dims_ops.spelling_variants(df).collect()}
    assert got == {
        "Resort Hotel": ("RESORT HOTEL", 3),
        "resort hotel": ("RESORT HOTEL", 1),
        " Resort Hotel ": ("RESORT HOTEL", 1),
        "Résort Hotel": ("RESORT HOTEL", 1),
        "RESORT HOTEL": ("RESORT HOTEL", 1),
    }
    ci = {r.hotel_code: r.spellings for r in dims_ops.dim_hotel_case_insensitive(df.withColumnRenamed("hotel", "hotel")).collect()}
    assert ci == {" Resort Hotel ": 1, "City Hotel": 1, "RESORT HOTEL": 4}


def test_repeated_rows_against_python_count(spark):
    feed = jobs.read_feed(spark, folder("odd"))
    got = profiling.repeated_rows(feed).first()
    counts = Counter(tuple(r) for r in feed.collect())
    assert (got.rows, got.distinct_rows, got.repeated_groups) == (
        sum(counts.values()),
        len(counts),
        sum(1 for v in counts.values() if v > 1),
    )


def test_feed_profile_matches_single_profiles(spark):
    path = folder("sf0.001")
    suite = {(r.check, r.subject): r for r in jobs.feed_profile_suite(spark, path).collect()}
    missing = jobs.missing_profile(spark, path).first()
    assert suite[("missing", "null_agent")].value == missing.null_agent
    rng = jobs.arrival_range(spark, path).first()
    assert suite[("arrival", "null_arrival")].first_date == rng.min_arrival
    hotels = {r.hotel: r.cnt for r in jobs.bookings_by_hotel(spark, path).collect()}
    assert sum(hotels.values()) == suite[("rows", "psa_rows")].value


def test_clustered_write_partitions_and_sorts(spark):
    fact, _ = jobs.warehouse(spark, folder("sf0.001"))
    out = jobs.clustered_fact_write(spark, folder("sf0.001"))
    assert out.count() == fact.count()
    assert out.filter(F.col("hotel_key").isNull()).count() == fact.filter(F.col("hotel_key").isNull()).count()
    per_file = (
        out.withColumn("f", F.input_file_name())
        .groupBy("f")
        .agg(F.collect_list("arrival_date_key").alias("keys"), F.countDistinct("hotel_key").alias("h"))
        .collect()
    )
    assert all(r.h <= 1 for r in per_file)
    assert all(r["keys"] == sorted(r["keys"]) for r in per_file)


def test_views_show_later_loads(spark):
    base = tempfile.mkdtemp(prefix="views-")
    src = folder("sf0.001")
    for name in ("wh_fact_booking", "wh_dim_hotel", "wh_dim_date", "wh_dim_market"):
        jobs.table(spark, src, name).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    first = {r.view_name: r.rows for r in jobs.publish_views(spark, base).collect()}
    again = {r.view_name: r.rows for r in jobs.publish_views(spark, base).collect()}
    assert first == again
    fact = spark.read.parquet(f"{src}/wh_fact_booking.parquet")
    fact.unionByName(fact.withColumn("booking_key", F.col("booking_key") + 10**9)).write.mode("overwrite").parquet(f"{base}/wh_fact_booking.parquet")
    assert spark.table("v_fact_booking_resort").count() == 2 * first["v_fact_booking_resort"]


def test_mart_plan_has_no_python_and_broadcasts_dimensions(spark):
    cleaned = _small_cleaned(spark)
    dims = _dims(spark, cleaned)
    plan = build_fact(cleaned, dims)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    resolved = resolve_keys(cleaned, dims)
    assert resolved.count() == build_fact(cleaned, dims).count()


def test_load_stamp_refresh_and_unknown_member(spark):
    path = folder("sf0.001")
    feed_rows = jobs.read_feed(spark, path).count()
    stamped = jobs.load_stamp(spark, path).collect()
    assert len(stamped) == 1 and stamped[0].rows == feed_rows
    assert jobs.full_refresh(spark, path).first().rows == feed_rows
    unknown = jobs.unknown_member(spark, path).first()
    assert str(unknown.full_date) == "1900-01-01" and unknown.date_key == unknown.max_key


def test_resort_kpi_plan_prunes_pushes_down_and_broadcasts(spark):
    df = jobs.kpi_adr_month(spark, folder("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(is_canceled,0)" in plan
    assert "EqualTo(hotel_code,Resort Hotel)" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    fact_schema = [line for line in plan.split("\n") if "wh_fact_booking" in line and "ReadSchema" in line]
    assert fact_schema and "lead_time" not in fact_schema[0] and "booking_key" not in fact_schema[0]
