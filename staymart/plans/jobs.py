"""Runnable jobs: each takes a Spark session and a folder of input tables.

The folder holds ``booking_feed`` (raw booking text), ``feed_lines`` (raw
delivery-file lines) and a warehouse saved by an earlier load
(``wh_fact_booking`` and ``wh_dim_*``), one Parquet table each.  Jobs that
build tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import dimensions as dims_ops
from staymart.operators import cancellation, changes, profiling, quality, reports
from staymart.operators.cleaning import clean
from staymart.operators import fact as fact_ops
from staymart.operators.keys import with_row_id
from staymart.operators.staging import children_text, conform, first_refusal, quarantine, typed_field
from staymart.plans import mart as mart_plan
from staymart.plans import upkeep
from staymart.plans.views import VIEW_NAMES, register_views, view_row_counts
from staymart.schemas import (
    BOOKING_ATTR_NATURAL_KEY,
    CLEANED_COLUMNS,
    CUSTOMER_NATURAL_KEY,
    FACT_COLUMNS,
    FIELDS_BY_NAME,
    MARKET_NATURAL_KEY,
    RAW_COLUMNS,
)
from staymart.functions import dates as date_fns
from staymart.functions import measures
from staymart.functions.text import unmark_null
from staymart.session import even_tasks, new_work_dir
from staymart.sources import delivery
from staymart.sources.layout import files_per_value, write_by_keys
from staymart.sources.tables import load_stamp as load_stamp_col
from staymart.sources.tables import read_table, write_clustered, write_table

WH_FACT = "wh_fact_booking"
WH_DIMS = {
    "dim_hotel": "wh_dim_hotel",
    "dim_date": "wh_dim_date",
    "dim_market": "wh_dim_market",
    "dim_customer": "wh_dim_customer",
    "dim_booking_attr": "wh_dim_booking_attr",
}


# ---------------------------------------------------------------- inputs


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw booking feed: 32 text columns in file order."""
    return table(spark, folder, "booking_feed").select(*RAW_COLUMNS)


def staged_feed(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_feed(spark, folder))


def cleaned_feed(spark: SparkSession, folder: str) -> DataFrame:
    return clean(staged_feed(spark, folder))


def warehouse(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The saved warehouse: its fact and its dimensions under their logical names."""
    return table(spark, folder, WH_FACT), {k: table(spark, folder, v) for k, v in WH_DIMS.items()}


def _write_and_read(df: DataFrame, name: str) -> DataFrame:
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    with even_tasks(df.sparkSession):
        write_table(df, path)
    return read_table(df.sparkSession, path)


def _saved_dimension(cleaned: DataFrame, name: str) -> DataFrame:
    """Build one dimension, write it with a load time and read it back."""
    build = getattr(dims_ops, name)
    return _write_and_read(build(cleaned).withColumn("load_ts", load_stamp_col()), name)


# ---------------------------------------------------------------- staging and cleaning


def staging_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed field typed leniently against the staging schema; every row kept."""
    return staged_feed(spark, folder)


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Raw children text and the text with null spellings read as NULL."""
    feed = read_feed(spark, folder)
    return feed.select(unmark_null("children").alias("children_raw"), children_text("children").alias("children_text"))


def lenient_unsigned(spark: SparkSession, folder: str) -> DataFrame:
    """Children text and its lenient 0-255 integer."""
    feed = read_feed(spark, folder)
    return feed.select(
        children_text("children").alias("children_text"),
        typed_field(FIELDS_BY_NAME["children"]).alias("children"),
    )


def month_number(spark: SparkSession, folder: str) -> DataFrame:
    """Staged month text and its number 1-12."""
    staged = staged_feed(spark, folder)
    return staged.select("arrival_date_month", date_fns.month_number("arrival_date_month").alias("month_num"))


def arrival_date(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month number and day with the arrival date they make (NULL if impossible)."""
    staged = staged_feed(spark, folder).withColumn("month_num", date_fns.month_number("arrival_date_month"))
    return staged.select(
        "arrival_date_year",
        "month_num",
        "arrival_date_day_of_month",
        date_fns.safe_date("arrival_date_year", "month_num", "arrival_date_day_of_month").alias("arrival_date"),
    )


def total_nights(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_feed(spark, folder)
    return staged.select(
        "stays_in_weekend_nights",
        "stays_in_week_nights",
        measures.total_nights("stays_in_weekend_nights", "stays_in_week_nights").alias("total_nights"),
    )


def status_date(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_feed(spark, folder)
    return staged.select(
        F.col("reservation_status_date").alias("status_text"),
        date_fns.parse_ymd("reservation_status_date").alias("reservation_status_date"),
    )


def cleaned_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned table (row id and load time added) and return its columns."""
    staged = with_row_id(staged_feed(spark, folder)).withColumn("load_ts", load_stamp_col())
    saved = _write_and_read(clean(staged, keep=("row_id", "load_ts")), "cleaned")
    return saved.select(*CLEANED_COLUMNS)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging with a unique positive row id and read it back."""
    staged = with_row_id(staged_feed(spark, folder)).withColumn("load_ts", load_stamp_col())
    saved = _write_and_read(staged, "staging")
    return saved.select("row_id", "hotel", "arrival_date_year", "arrival_date_month", "adr")


def load_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging with one load time for the whole write; report (load_ts, rows) read back.

    A single row proves every staging row carries the same load time.
    """
    staged = with_row_id(staged_feed(spark, folder)).withColumn("load_ts", load_stamp_col())
    saved = _write_and_read(staged, "staging")
    return saved.groupBy("load_ts").agg(F.count(F.lit(1)).alias("rows"))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staging table twice to the same place; (table_name, rows) shows it was replaced, not appended."""
    path = f"{new_work_dir(spark, 'refresh')}/staging"
    with even_tasks(spark):
        for _ in range(2):
            write_table(with_row_id(staged_feed(spark, folder)).withColumn("load_ts", load_stamp_col()), path)
    return read_table(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("staging").alias("table_name"), "rows")


def unknown_member(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar's unknown-date member (1900-01-01) with its key, the highest of the calendar."""
    saved = _saved_dimension(cleaned_feed(spark, folder), "dim_date")
    top = saved.agg(F.max("date_key").alias("max_key"))
    unknown = saved.filter(F.col("full_date") == F.lit("1900-01-01").cast("date")).select("date_key", "full_date")
    return quality.side_by_side(unknown, top)


def quarantine_bad_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Altered raw values with their reason and row count, written beside staging."""
    work = new_work_dir(spark, "quarantine")
    q = quarantine(read_feed(spark, folder))
    write_table(q, f"{work}/quarantine")
    return read_table(spark, f"{work}/quarantine")


# ---------------------------------------------------------------- feed profiles


def bookings_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return staged_feed(spark, folder).groupBy("hotel").agg(F.count(F.lit(1)).alias("cnt"))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_counts(staged_feed(spark, folder))


def arrival_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.range_profile(cleaned_feed(spark, folder))


def feed_profile_suite(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.feed_profile(cleaned_feed(spark, folder))


def repeated_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.repeated_rows(read_feed(spark, folder))


def approx_dimension_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_dimension_sizes(cleaned_feed(spark, folder))


def hotel_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return dims_ops.spelling_variants(staged_feed(spark, folder).select("hotel"))


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery records whose field count is not 32 (file, line, field count), from the lines table."""
    lines = table(spark, folder, "feed_lines").select("file_name", "line_no", "line")
    return delivery.malformed_records(delivery.parse_records(lines))


def feed_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.file_profile(table(spark, folder, "feed_lines").select("file_name", "line_no", "line"))


# ---------------------------------------------------------------- dimensions


def dim_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return _saved_dimension(cleaned_feed(spark, folder), "dim_hotel").select("hotel_key", "hotel_code")


def dim_market(spark: SparkSession, folder: str) -> DataFrame:
    return _saved_dimension(cleaned_feed(spark, folder), "dim_market").select("market_key", *MARKET_NATURAL_KEY)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _saved_dimension(cleaned_feed(spark, folder), "dim_customer").select("customer_key", *CUSTOMER_NATURAL_KEY)


def dim_booking_attr(spark: SparkSession, folder: str) -> DataFrame:
    saved = _saved_dimension(cleaned_feed(spark, folder), "dim_booking_attr")
    return saved.select("booking_attr_key", *BOOKING_ATTR_NATURAL_KEY)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    saved = _saved_dimension(cleaned_feed(spark, folder), "dim_date")
    return saved.drop("load_ts")


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return dims_ops.date_bounds(cleaned_feed(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    lo, hi = dims_ops.collect_bounds(dims_ops.date_bounds(cleaned_feed(spark, folder)))
    return dims_ops.date_spine(spark, lo, hi).select("full_date")


def dims_case_insensitive(spark: SparkSession, folder: str) -> DataFrame:
    return dims_ops.dim_hotel_case_insensitive(cleaned_feed(spark, folder))


# ---------------------------------------------------------------- lookups and fact


def lookup_hotel(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_feed(spark, folder)
    dim = _saved_dimension(cleaned, "dim_hotel")
    return fact_ops.lookup_hotel(cleaned, dim, dim.count()).select("hotel", "hotel_key")


def lookup_date(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_feed(spark, folder)
    dim = _saved_dimension(cleaned, "dim_date")
    unknown = dim.filter(F.col("full_date") == F.lit("1900-01-01").cast("date")).first()["date_key"]
    return fact_ops.lookup_date(cleaned, dim, int(unknown), dim.count()).select("arrival_date", "arrival_date_key")


def lookup_market(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_feed(spark, folder)
    dim = _saved_dimension(cleaned, "dim_market")
    return fact_ops.lookup_market(cleaned, dim, dim.count()).select(*MARKET_NATURAL_KEY, "market_key")


def lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_feed(spark, folder)
    dim = _saved_dimension(cleaned, "dim_customer")
    return fact_ops.lookup_customer(cleaned, dim, dim.count()).select(*CUSTOMER_NATURAL_KEY, "customer_key")


def lookup_booking_attr(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_feed(spark, folder)
    dim = _saved_dimension(cleaned, "dim_booking_attr")
    return fact_ops.lookup_booking_attr(cleaned, dim, dim.count()).select("meal", "agent", "company", "booking_attr_key")


def _built(spark: SparkSession, folder: str, null_safe: bool = False, full: bool = False) -> mart_plan.Mart:
    """Build the warehouse tables from the feed; ``full`` also publishes views and saves checks."""
    return mart_plan.build_mart(
        spark, read_feed(spark, folder), new_work_dir(spark, "mart"), null_safe=null_safe, publish=full, checks=full
    )


def fact_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the feed and return the written fact."""
    built = _built(spark, folder)
    return built.table(spark, "fact_booking").select(*FACT_COLUMNS)


def fact_booking_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    built = _built(spark, folder, null_safe=True)
    return built.table(spark, "fact_booking").select(*FACT_COLUMNS)


def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Whole build from the feed; the three resort reports over the built tables."""
    built = _built(spark, folder, full=True)
    return mart_plan.mart_reports(spark, built)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    built = _built(spark, folder)
    counts = [
        quality.row_count(built.table(spark, "staging"), "psa_rows"),
        quality.row_count(built.table(spark, "cleaned"), "dwh_rows"),
        quality.row_count(built.table(spark, "fact_booking"), "fact_rows"),
    ]
    return quality.side_by_side(*counts)


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows, rows the joins drop, extra rows from doubled matches, fact rows.

    The fact rows are counted in the written fact.  Dropped and doubled bookings
    come from resolving the keys again, so a fact that lost rows after the joins
    does not add up.
    """
    built = _built(spark, folder)
    cleaned = built.table(spark, "cleaned")
    dims = mart_plan.dimensions_of(spark, built)
    # Only customer segments can match a booking more than once.  Their place is taken by one row per match
    # rule, with the number of matches as its key, so each booking comes out once and none is counted by id.
    customer = dims.customer.groupBy("country", F.coalesce("customer_type", F.lit("")).alias("customer_type"), "is_repeated_guest")
    dims = replace(dims, customer=customer.agg(F.count(F.lit(1)).alias("customer_key")))
    traced = fact_ops.resolve_keys(cleaned, dims).agg(
        F.coalesce(F.sum("customer_key"), F.lit(0)).alias("_matches"), F.count(F.lit(1)).alias("_rows_with_fact")
    )
    total = quality.row_count(cleaned, "cleaned_rows")
    both = quality.side_by_side(total, traced, quality.row_count(built.table(spark, "fact_booking"), "fact_rows"))
    return both.select(
        "cleaned_rows",
        (F.col("cleaned_rows") - F.col("_rows_with_fact")).alias("dropped"),
        (F.col("_matches") - F.col("_rows_with_fact")).alias("extra"),
        "fact_rows",
    )


# ---------------------------------------------------------------- saved warehouse: scope and reports


def room_revenue(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = warehouse(spark, folder)
    return fact.select(
        "booking_key", "is_canceled", "adr", "total_nights", measures.room_revenue("is_canceled", "adr", "total_nights").alias("revenue")
    )


def lead_time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = warehouse(spark, folder)
    return fact.select("booking_key", "lead_time", measures.bucketize("lead_time").alias("bucket"))


def resort_scope(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    return reports.scope(fact, dims["dim_hotel"])


def active_bookings(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    return reports.active(reports.scope(fact, dims["dim_hotel"]))


def fact_enrich_date(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    out = reports.enrich(fact.select("booking_key", "arrival_date_key"), dims["dim_date"], "arrival_date_key", "date_key", ["full_date", "year", "month_num", "quarter_num"])
    return out.select("booking_key", "full_date", "year", "month_num", "quarter_num")


def fact_enrich_market(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    out = reports.enrich(fact.select("booking_key", "market_key"), dims["dim_market"], "market_key", "market_key", ["market_segment", "distribution_channel"])
    return out.select("booking_key", "market_segment", "distribution_channel")


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = warehouse(spark, folder)
    return reports.revenue_profile(fact)


def kpi_adr_month(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    act = reports.active(reports.scope(fact, dims["dim_hotel"]))
    return reports.adr_by_month(act, dims["dim_date"]).select("ym", "adr")


def kpi_cancel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    return reports.cancel_rate(reports.scope(fact, dims["dim_hotel"]), dims["dim_market"])


def kpi_lead_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    return reports.lead_time_histogram(reports.active(reports.scope(fact, dims["dim_hotel"])))


def ordered_kpi_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ordered(kpi_cancel_by_channel(spark, folder), kpi_lead_time_buckets(spark, folder))


def kpi_adr_month_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    return reports.adr_by_hotel_month(fact, dims["dim_hotel"], dims["dim_date"])


def kpi_cancel_by_hotel_channel(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    return reports.cancel_by_hotel_channel(fact, dims["dim_hotel"], dims["dim_market"])


def kpi_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation share per hotel, channel and country, with every subtotal and the total."""
    fact, dims = warehouse(spark, folder)
    return reports.cancel_subtotals(fact, dims["dim_hotel"], dims["dim_market"], dims["dim_customer"])


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the five views over the saved tables and report their row counts."""
    base = folder.rstrip("/")
    paths = {"fact_booking": f"{base}/{WH_FACT}.parquet", **{k: f"{base}/{v}.parquet" for k, v in WH_DIMS.items()}}
    register_views(spark, paths)
    return view_row_counts(spark, VIEW_NAMES)


def _clustered_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The saved fact written partitioned by hotel_key, sorted by arrival_date_key, and read back."""
    fact, _ = warehouse(spark, folder)
    path = f"{new_work_dir(spark, 'clustered_fact')}/fact_booking"
    write_clustered(fact, path, ("hotel_key",), ("arrival_date_key", "booking_key"))
    return read_table(spark, path)


def clustered_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact so that hotel and arrival-date filters skip files; return the written rows."""
    return _clustered_fact(spark, folder).select(
        "booking_key", F.col("hotel_key").cast("long").alias("hotel_key"), "arrival_date_key", "is_canceled", "adr", "est_room_revenue"
    )


def fact_booking_layout_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the written fact that a filter on one hotel and one arrival month reads, for all of them."""
    _, dims = warehouse(spark, folder)
    return upkeep.files_per_month(_clustered_fact(spark, folder), dims["dim_date"])


def fact_layout_many_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact so that filters on any of its keys skip files; return the files that each value needs."""
    fact, _ = warehouse(spark, folder)
    path = f"{new_work_dir(spark, 'fact-by-keys')}/fact_booking"
    keys = [fk for fk, _, _ in mart_plan.FOREIGN_KEYS]
    write_by_keys(fact, path, "is_canceled", keys, "booking_key")
    return files_per_value(read_table(spark, path), [*keys, "is_canceled"])


def delivery_changes(
    spark: SparkSession, folder: str, earlier: dt.date = dt.date(2020, 3, 1), later: dt.date = dt.date(2020, 4, 1)
) -> DataFrame:
    """Bookings added, withdrawn and changed between the exports of two days."""
    cleaned = _write_and_read(cleaned_feed(spark, folder), "cleaned")
    return changes.compare_exports(changes.export_of_day(cleaned, earlier), changes.export_of_day(cleaned, later))


def cancellation_risk(spark: SparkSession, folder: str, first_day: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """How likely each booking from ``first_day`` on is to be cancelled, learned from the earlier ones."""
    root = new_work_dir(spark, "cancellation")
    # Learning passes over the bookings many times, so they are joined to their attributes once.
    write_table(cancellation.known_beforehand(*warehouse(spark, folder)), f"{root}/bookings")
    bookings, model = read_table(spark, f"{root}/bookings"), f"{root}/model"
    cancellation.learn(bookings.where(F.col("full_date") < F.lit(first_day)), model)
    return cancellation.risk(bookings.where(F.col("full_date") >= F.lit(first_day)), model)


def booking_pace(spark: SparkSession, folder: str) -> DataFrame:
    """How each hotel's bookings for an arrival month build up and fall away before arrival."""
    return changes.booking_pace(cleaned_feed(spark, folder))


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the saved warehouse until its audits pass; return the repaired fact."""
    fact, dims = warehouse(spark, folder)
    repaired = upkeep.repair(spark, fact, dims, new_work_dir(spark, "repaired"))
    return repaired.select(
        "booking_key", *[fk for fk, _, _ in mart_plan.FOREIGN_KEYS], "total_nights", "est_room_revenue"
    )


def warehouse_catalog(spark: SparkSession, folder: str, database: str = "bookings") -> DataFrame:
    """Publish the saved warehouse's tables and report views in a named database; list what is there."""
    fact, dims = warehouse(spark, folder)
    return upkeep.publish_catalog(spark, database, {"fact_booking": fact, **dims}, new_work_dir(spark, "catalog"))


# ---------------------------------------------------------------- saved warehouse: audits


def total_nights_check(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = warehouse(spark, folder)
    return quality.mismatch_count(fact, "total_nights", "stays_weekend_nights", "stays_week_nights", "bad_total")


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    _, dims = warehouse(spark, folder)
    return quality.coverage(dims["dim_date"])


def dimension_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, dims = warehouse(spark, folder)
    return quality.table_counts(dims)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    _, dims = warehouse(spark, folder)
    return quality.duplicate_keys(dims["dim_market"], dims["dim_booking_attr"], MARKET_NATURAL_KEY, BOOKING_ATTR_NATURAL_KEY)


def _wh_rules(spark: SparkSession, folder: str):
    fact, dims = warehouse(spark, folder)
    tables = {"fact_booking": fact, **dims}
    names = {"fact_booking": WH_FACT, **WH_DIMS}
    return tables, names


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    tables, names = _wh_rules(spark, folder)
    return quality.audit_keys({names[t]: (df, mart_plan.STAR_KEY_RULES[t]) for t, df in tables.items()})


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims = warehouse(spark, folder)
    refs = [(fk, dims[dim], pk) for fk, dim, pk in mart_plan.FOREIGN_KEYS]
    rows = {fk: dims[dim].count() for fk, dim, _ in mart_plan.FOREIGN_KEYS}
    return quality.audit_references(fact, refs, rows)


def mart_audit_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All warehouse audits written as one long table; the run fails on a violation.

    The saved warehouse carries known defects, so the failure is caught here
    and the written figures are returned: the job still stops the load it
    guards, and the figures say why.
    """
    fact, dims = warehouse(spark, folder)
    rows = {k: df.count() for k, df in dims.items()}
    figures = mart_plan.audit_figures(fact, dims, rows, names={"fact_booking": WH_FACT, **WH_DIMS})
    path = f"{new_work_dir(spark, 'audit')}/mart_audit"
    try:
        return mart_plan.run_audit_suite(figures, path, fail=True)
    except mart_plan.AuditFailure as failure:
        return read_table(spark, failure.path)


# ---------------------------------------------------------------- strict load and occupancy


def strict_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """The first value of the feed at which a strict load stops, with the reason; no row when it takes all."""
    return first_refusal(read_feed(spark, folder))


def nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms occupied and room revenue per hotel and night, each stay spread over its nights."""
    fact, dims = warehouse(spark, folder)
    return reports.occupancy(fact, dims["dim_hotel"], dims["dim_date"])
