"""The whole warehouse build: staging, cleaned layer, dimensions, fact, views, checks, reports.

Each layer is written before the next one reads it.  That cuts the lineage
(the raw feed is parsed once, not once per dimension), makes surrogate keys
stable, and gives the planner exact sizes for the dimension broadcasts.
Every table write replaces the earlier table once it is complete, so a rerun after
a stop replaces whatever the stopped run left.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import dimensions as dims_ops
from staymart.operators import quality, reports
from staymart.operators.cleaning import clean
from staymart.operators.fact import Dimensions, build_fact, with_hotel_unknown
from staymart.operators.keys import with_row_id
from staymart.operators.staging import conform
from staymart.plans.views import register_views
from staymart.schemas import (
    BOOKING_ATTR_NATURAL_KEY,
    CUSTOMER_NATURAL_KEY,
    HOTEL_NATURAL_KEY,
    MARKET_NATURAL_KEY,
    RESORT_HOTEL,
)
from staymart.session import even_tasks
from staymart.sources.tables import load_stamp, read_table, write_clustered, write_table

TABLE_ORDER = (
    "staging",
    "cleaned",
    "dim_hotel",
    "dim_date",
    "dim_market",
    "dim_customer",
    "dim_booking_attr",
    "fact_booking",
)

# Constraints declared on the star schema.
STAR_KEY_RULES = {
    "fact_booking": quality.KeyRules(
        "booking_key",
        (),
        ("booking_key", "hotel_key", "arrival_date_key", "market_key", "customer_key", "booking_attr_key", "is_canceled"),
    ),
    "dim_hotel": quality.KeyRules("hotel_key", HOTEL_NATURAL_KEY, ("hotel_key", "hotel_code")),
    "dim_date": quality.KeyRules(
        "date_key",
        ("full_date",),
        (
            "date_key",
            "full_date",
            "year",
            "month_num",
            "month_name",
            "day_of_month",
            "day_of_week",
            "week_of_year",
            "quarter_num",
            "week_mode1",
            "load_ts",
        ),
    ),
    "dim_market": quality.KeyRules("market_key", MARKET_NATURAL_KEY, ("market_key",)),
    "dim_customer": quality.KeyRules("customer_key", CUSTOMER_NATURAL_KEY, ("customer_key", "is_repeated_guest")),
    "dim_booking_attr": quality.KeyRules("booking_attr_key", BOOKING_ATTR_NATURAL_KEY, ("booking_attr_key",)),
}

FOREIGN_KEYS = (
    ("hotel_key", "dim_hotel", "hotel_key"),
    ("arrival_date_key", "dim_date", "date_key"),
    ("market_key", "dim_market", "market_key"),
    ("customer_key", "dim_customer", "customer_key"),
    ("booking_attr_key", "dim_booking_attr", "booking_attr_key"),
)


@dataclass
class Mart:
    """Paths and row counts of a built warehouse, plus its report frames.

    A warehouse that grows by loads has a folder ``load=<name>`` in each table for each.
    """

    root: str
    paths: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    unknown_date_key: int | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    load: str | None = None

    def place(self, name: str) -> str:
        """Where this build writes a table."""
        path = f"{self.root.rstrip('/')}/{name}"
        return f"{path}/load={self.load}" if self.load else path

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The saved table; one frame per table, so its file listing is done once."""
        if name not in self.frames:
            self.frames[name] = read_table(spark, self.paths[name])
        return self.frames[name]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _save(mart: Mart, spark: SparkSession, name: str, df: DataFrame, notify, partition_by=(), sort_by=()) -> DataFrame:
    path = mart.place(name)
    mart.paths[name] = write_clustered(df, path, partition_by, sort_by) if partition_by else write_table(df, path)
    mart.frames.pop(name, None)
    saved = mart.table(spark, name)
    if notify is not None:
        notify(name)
    return saved


def build_dimensions(
    spark: SparkSession,
    cleaned: DataFrame,
    mart: Mart,
    notify: Callable[[str], None] | None = None,
    null_safe: bool = False,
) -> Dimensions:
    """The five dimensions of a saved cleaned table, each written with its own load time."""
    extracted = {
        "dim_hotel": dims_ops.dim_hotel,
        "dim_date": dims_ops.dim_date,
        "dim_market": dims_ops.dim_market,
        "dim_customer": dims_ops.dim_customer,
        "dim_booking_attr": dims_ops.dim_booking_attr,
    }

    def build_one(name: str) -> DataFrame:
        df = extracted[name](cleaned)
        if null_safe and name == "dim_hotel":
            df = with_hotel_unknown(df)
        df = df.withColumn("load_ts", load_stamp(_now()))
        return _save(mart, spark, name, df, notify)

    # The dimensions are independent jobs; submitting them together lets
    # Spark run their small stages side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=len(extracted)) as pool:
        futures = {name: pool.submit(build_one, name) for name in extracted}
        saved = {name: f.result() for name, f in futures.items()}
    for name, df in saved.items():
        mart.rows[name] = df.count()
    unknown = saved["dim_date"].filter(F.col("full_date") == F.lit("1900-01-01").cast("date")).first()
    mart.unknown_date_key = int(unknown["date_key"])
    return dimensions_of(spark, mart)


def build_star(
    spark: SparkSession,
    cleaned: DataFrame,
    mart: Mart,
    notify: Callable[[str], None] | None = None,
    null_safe: bool = False,
) -> Mart:
    """Dimensions and fact from a saved cleaned table (each written with its own load time)."""
    dims = build_dimensions(spark, cleaned, mart, notify, null_safe)
    fact = build_fact(cleaned, dims, null_safe=null_safe).withColumn("load_ts", load_stamp(_now()))
    saved_fact = _save(
        mart, spark, "fact_booking", fact, notify, partition_by=("hotel_key",), sort_by=("arrival_date_key", "booking_key")
    )
    mart.rows["fact_booking"] = saved_fact.count()
    return mart


def load_layers(
    spark: SparkSession,
    raw: DataFrame,
    mart: Mart,
    notify: Callable[[str], None] | None = None,
) -> DataFrame:
    """Write staging (row ids, one load time) and the cleaned table (keeping that load time)."""
    staging = with_row_id(conform(raw)).withColumn("load_ts", load_stamp(_now()))
    staging = _save(mart, spark, "staging", staging, notify)
    cleaned = clean(staging, keep=("row_id", "load_ts"))
    return _save(mart, spark, "cleaned", cleaned, notify)


def dimensions_of(spark: SparkSession, mart: Mart) -> Dimensions:
    """The built dimensions of ``mart`` with their known sizes."""
    return Dimensions(
        hotel=mart.table(spark, "dim_hotel"),
        date=mart.table(spark, "dim_date"),
        market=mart.table(spark, "dim_market"),
        customer=mart.table(spark, "dim_customer"),
        booking_attr=mart.table(spark, "dim_booking_attr"),
        unknown_date_key=mart.unknown_date_key,
        rows={k.removeprefix("dim_"): v for k, v in mart.rows.items() if k.startswith("dim_")},
    )


def build_checks(spark: SparkSession, mart: Mart) -> DataFrame:
    """Every check of a build as (check, subject, value, first_date, last_date)."""
    staging, cleaned = mart.table(spark, "staging"), mart.table(spark, "cleaned")
    fact = mart.table(spark, "fact_booking")
    dims = {n: mart.table(spark, n) for n in TABLE_ORDER if n.startswith("dim_")}
    no_dates = [F.lit(None).cast("date").alias("first_date"), F.lit(None).cast("date").alias("last_date")]
    layer = quality.side_by_side(
        quality.row_count(staging, "psa_rows"),
        quality.row_count(cleaned, "dwh_rows"),
        quality.row_count(fact, "fact_rows"),
    ).unpivot([], ["psa_rows", "dwh_rows", "fact_rows"], "subject", "value")
    missing = quality.missing_counts(staging).unpivot([], ["null_children", "null_agent", "null_company"], "subject", "value")
    arrival = quality.range_profile(cleaned)
    cleaned_nights = quality.mismatch_count(
        cleaned, "total_nights", "stays_in_weekend_nights", "stays_in_week_nights", "bad_total_nights"
    )
    parts = [
        layer.select(F.lit("rows").alias("check"), "subject", "value", *no_dates),
        missing.select(F.lit("missing").alias("check"), "subject", "value", *no_dates),
        arrival.select(
            F.lit("arrival").alias("check"),
            F.lit("null_arrival").alias("subject"),
            F.col("null_arrival").alias("value"),
            F.col("min_arrival").alias("first_date"),
            F.col("max_arrival").alias("last_date"),
        ),
        cleaned_nights.select(
            F.lit("total_nights").alias("check"), F.lit("bad_total_nights").alias("subject"),
            F.col("bad_total_nights").alias("value"), *no_dates,
        ),
        audit_figures(fact, dims, mart.rows).select("check", "subject", "value", *no_dates),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("value", F.col("value").cast("long"))


def build_mart(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    notify: Callable[[str], None] | None = None,
    null_safe: bool = False,
    publish: bool = True,
    checks: bool = True,
    load: str | None = None,
) -> Mart:
    """Run the whole build from raw booking text into folders under ``root``.

    ``notify`` is called with each table name once that table is saved.
    ``publish`` registers the five views and ``checks`` saves the checks
    table; a job that only needs the tables can skip both.
    """
    mart = Mart(root=root, load=load)
    with even_tasks(spark):
        cleaned = load_layers(spark, raw, mart, notify)
        build_star(spark, cleaned, mart, notify, null_safe=null_safe)
    if publish:
        register_views(spark, mart.paths)
    if checks:
        mart.paths["checks"] = write_table(build_checks(spark, mart).coalesce(1), mart.place("checks"))
    return mart


def resort_reports(fact: DataFrame, dim_hotel: DataFrame, dim_date: DataFrame, dim_market: DataFrame, resort: str = RESORT_HOTEL) -> DataFrame:
    """The three resort KPI reports stacked as (report, label, metric, bookings)."""
    scoped = reports.scope(fact, dim_hotel, resort)
    act = reports.active(scoped)
    return reports.stacked_reports(
        reports.adr_by_month(act, dim_date),
        reports.cancel_rate(scoped, dim_market),
        reports.lead_time_histogram(act),
    )


def mart_reports(spark: SparkSession, mart: Mart) -> DataFrame:
    tables = [mart.table(spark, n) for n in ("fact_booking", "dim_hotel", "dim_date", "dim_market")]
    return resort_reports(*tables)


def audit_figures(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    rows: dict[str, int] | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Every warehouse check as (check, subject, value), zeros listed.

    ``dims`` maps the logical names dim_hotel, dim_date, dim_market,
    dim_customer, dim_booking_attr to frames; ``names`` maps logical table
    names to the names reported in key subjects.
    """
    names = names or {}
    rows = rows or {}
    parts = []
    bad = quality.mismatch_count(fact, "total_nights", "stays_weekend_nights", "stays_week_nights", "bad_total")
    parts.append(bad.select(F.lit("total_nights").alias("check"), F.lit("bad_total").alias("subject"), F.col("bad_total").alias("value")))
    cov = quality.coverage(dims["dim_date"])
    parts.append(cov.select(F.lit("calendar").alias("check"), F.lit("dim_date_rows").alias("subject"), F.col("dim_date_rows").alias("value")))
    counts = quality.table_counts(dims)
    parts.append(counts.select(F.lit("dimension_count").alias("check"), F.col("dim").alias("subject"), F.col("rows_count").alias("value")))
    dup = quality.duplicate_keys(dims["dim_market"], dims["dim_booking_attr"], MARKET_NATURAL_KEY, BOOKING_ATTR_NATURAL_KEY)
    parts.append(dup.unpivot([], ["dup_market_pairs", "dup_battr_rows"], "subject", "value").select(F.lit("duplicates").alias("check"), "subject", "value"))
    tables = {"fact_booking": fact, **dims}
    keyed = {names.get(t, t): (df, STAR_KEY_RULES[t]) for t, df in tables.items()}
    keys = quality.audit_keys(keyed)
    parts.append(
        keys.select(
            F.lit("key").alias("check"),
            F.concat_ws(":", "table_name", "rule", "column_names").alias("subject"),
            F.col("violations").alias("value"),
        )
    )
    refs = [(fk, dims[dim], pk) for fk, dim, pk in FOREIGN_KEYS]
    fk_rows = {fk: rows.get(dim) for fk, dim, _ in FOREIGN_KEYS}
    orphans = quality.audit_references(fact, refs, fk_rows)
    parts.append(orphans.select(F.lit("orphans").alias("check"), F.col("fk").alias("subject"), F.col("orphans").alias("value")))
    out = parts[0].select("check", "subject", F.col("value").cast("long"))
    for p in parts[1:]:
        out = out.unionByName(p.select("check", "subject", F.col("value").cast("long")))
    return out


# Checks whose figure must be 0 on a correct build.
MUST_BE_ZERO = ("total_nights", "duplicates", "key", "orphans")


class AuditFailure(RuntimeError):
    """Raised after the audit result is written when a must-be-zero figure is above 0."""

    def __init__(self, path: str, failures: list[tuple[str, str, int]]):
        super().__init__(f"{len(failures)} warehouse checks failed; see {path}: {failures[:5]}")
        self.path = path
        self.failures = failures


def run_audit_suite(figures: DataFrame, path: str, fail: bool = True) -> DataFrame:
    """Write the figures, then fail when a key, orphan, duplicate or nights figure is above 0."""
    spark = figures.sparkSession
    write_table(figures.coalesce(1), path)
    saved = read_table(spark, path)
    if fail:
        bad = saved.filter(F.col("check").isin(*MUST_BE_ZERO) & (F.col("value") > 0)).collect()
        if bad:
            raise AuditFailure(path, [(r["check"], r["subject"], int(r["value"])) for r in bad])
    return saved
