"""A warehouse at a chosen place that grows with each delivery of files.

Every load writes its rows into a folder ``load=<name>`` of each table.  The table ``loads``
says which of these count; its new version is the one switch that makes a load visible.
A load that stops at any moment leaves the warehouse as it was, and can be run again.
Folders of loads that no longer count stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import dimensions as dims_ops
from staymart.operators import fact as fact_ops
from staymart.operators.cleaning import clean
from staymart.operators.staging import conform
from staymart.plans.mart import FOREIGN_KEYS, STAR_KEY_RULES, TABLE_ORDER, Mart, build_dimensions, build_mart
from staymart.plans.views import view_sql
from staymart.schemas import FACT_COLUMNS, RAW_COLUMNS, UNKNOWN_DATE
from staymart.session import new_work_dir
from staymart.sources.delivery import delivery_files, malformed_records, read_delivery_files
from staymart.sources.tables import is_complete, load_stamp, read_table, write_clustered, write_table

LOADS = "loads"
#: For each fact row of an appended load, the record that it comes from.
FACT_RECORDS = "fact_records"
RECORD = ("file_name", "line_no")
FACT_LAYOUT = ("hotel_key",), ("arrival_date_key", "booking_key")
_DIMENSIONS = {
    "dim_hotel": dims_ops.dim_hotel,
    "dim_market": dims_ops.dim_market,
    "dim_customer": dims_ops.dim_customer,
    "dim_booking_attr": dims_ops.dim_booking_attr,
}


def _new_load() -> str:
    return f"n{uuid.uuid4().hex[:12]}"


def _loads(spark: SparkSession, target: str) -> list:
    """Rows (at, load, highest) of the loads that count, in their order."""
    return read_table(spark, f"{target.rstrip('/')}/{LOADS}").orderBy("at").collect()


def _read_loads(spark: SparkSession, target: str, name: str, loads: list[str]) -> DataFrame | None:
    """A table's rows of these loads; None when they have no such table."""
    base = f"{target.rstrip('/')}/{name}"
    folders = [f"{base}/load={load}" for load in loads]
    folders = [folder for folder in folders if is_complete(spark, folder)]
    if not folders:
        return None
    table = spark.read.option("basePath", base).parquet(*folders).drop("load")
    # The key of a partition folder is read back as the smallest type that fits.
    return table.withColumn("hotel_key", F.col("hotel_key").cast("long")) if name == "fact_booking" else table


def _count_in(spark: SparkSession, target: str, load: str, earlier: list) -> None:
    """Make a written load visible after ``earlier`` ones, with the highest keys in use so far."""
    fact = _read_loads(spark, target, "fact_booking", [load])
    keys = ["booking_key", *(fk for fk, _, _ in FOREIGN_KEYS)]
    highest = fact.agg(*(F.max(k).alias(k) for k in keys)).first().asDict()
    for fk, name, key in FOREIGN_KEYS:
        highest[fk] = max(highest[fk] or 0, _read_loads(spark, target, name, [load]).agg(F.max(key)).first()[0] or 0)
    before = earlier[-1]["highest"] if earlier else {}
    highest = {k: max(v or 0, before.get(k, 0)) for k, v in highest.items()}
    rows = [*((r["at"], r["load"], r["highest"]) for r in earlier), (len(earlier), load, highest)]
    loads = spark.createDataFrame(rows, "at int, load string, highest map<string,long>")
    write_table(loads.coalesce(1), f"{target.rstrip('/')}/{LOADS}")


def load_files(spark: SparkSession, files: str, target: str) -> Mart:
    """Load the delivery files under ``files`` into the warehouse at ``target``.

    Writes staging, cleaned, the dimensions, the fact, the checks and the malformed
    records, replaces what the warehouse held, and publishes the report views.
    """
    root, load = target.rstrip("/"), _new_load()
    records = _parsed(spark, files)
    write_table(malformed_records(records), f"{root}/malformed_records/load={load}")
    write_table(records.select("file_name").distinct(), f"{root}/loaded_files/load={load}")
    built = build_mart(spark, records.drop(*RECORD, "field_count"), root, load=load)
    _count_in(spark, root, load, [])
    return built


def adopt(spark: SparkSession, fact: DataFrame, dims: Mapping[str, DataFrame], target: str) -> None:
    """Begin a warehouse at ``target`` with the tables of another one; rows and keys stay as they are."""
    root, load = target.rstrip("/"), _new_load()
    for name, dim in dims.items():
        write_table(dim, f"{root}/{name}/load={load}")
    write_clustered(fact, f"{root}/fact_booking/load={load}", *FACT_LAYOUT)
    _count_in(spark, root, load, [])


def open_warehouse(spark: SparkSession, target: str) -> Mart:
    """The tables of the warehouse at ``target`` as its complete loads make them."""
    loads = [r["load"] for r in _loads(spark, target)]
    frames = {name: _read_loads(spark, target, name, loads) for name in (*TABLE_ORDER, FACT_RECORDS)}
    return Mart(root=target, frames={name: df for name, df in frames.items() if df is not None})


def _parsed(spark: SparkSession, files: str | list[str]) -> DataFrame:
    path = new_work_dir(spark, "delivery-records")
    write_table(read_delivery_files(spark, files), path)
    return read_table(spark, path)


def _lowest_members(dim: DataFrame, key: str, natural: tuple[str, ...]) -> DataFrame:
    """One member for each natural key: the one with the lowest key."""
    return dim.groupBy(*natural).agg(F.min(key).alias(key))


def append_files(spark: SparkSession, files: str, target: str, notify: Callable[[str], None] | None = None) -> str | None:
    """Add the files under ``files`` that the warehouse at ``target`` doesn't have yet.

    Nothing that is there is rewritten or renumbered.  Natural keys that no member has get
    the keys after the highest one in use, also by fact rows whose member is missing, and
    the calendar grows to the new arrivals.  Bookings find their members by the rules of the
    full build; of members that share a natural key, the lowest key counts.

    Files are told apart by name, so loading a file again adds nothing.  ``notify`` is
    called with each table's name once it is written.  Returns the load's name, or None if there
    was nothing new.
    """
    root = target.rstrip("/")
    earlier = _loads(spark, root)
    new = delivery_files(spark, files, _read_loads(spark, root, "loaded_files", [r["load"] for r in earlier]))
    if not new:
        return None
    load = _new_load()
    held, highest = open_warehouse(spark, root), earlier[-1]["highest"]

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}/load={load}"
        if name in held.frames:  # all loads of a table have the same columns
            df = df.select(*(F.col(f.name).cast(f.dataType) for f in held.frames[name].schema))
        write_clustered(df, path, *FACT_LAYOUT) if name == "fact_booking" else write_table(df, path)
        if notify is not None:
            notify(name)
        return read_table(spark, path)

    records = _parsed(spark, new)
    save("loaded_files", spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in new], "file_name string"))
    save("malformed_records", malformed_records(records))
    stamped = lambda df: df.withColumn("load_ts", load_stamp())
    row_id = (F.monotonically_increasing_id() + 1).alias("row_id")
    staged = stamped(conform(records.select(*RECORD, *RAW_COLUMNS), keep=RECORD)).select(row_id, "*")
    staged_path = new_work_dir(spark, "append-staging")
    write_table(staged, staged_path)
    staged = read_table(spark, staged_path)
    cleaned_path = new_work_dir(spark, "append-cleaned")
    write_table(clean(staged, keep=(*RECORD, "row_id", "load_ts")), cleaned_path)
    cleaned = read_table(spark, cleaned_path)
    for name, layer in (("staging", staged), ("cleaned", cleaned)):
        if name in held.frames:
            save(name, layer)

    sides, rows = {}, {}
    for fk, name, key in FOREIGN_KEYS:
        natural, old = STAR_KEY_RULES[name].unique, held.frames[name]
        if name == "dim_date":
            added = dims_ops.new_days(old, cleaned, highest[fk])
        else:
            added = _DIMENSIONS[name](cleaned, known=old.select(*natural), after=highest[fk])
        added = save(name, stamped(added))
        members = old.select(key, *natural).unionByName(added.select(key, *natural))
        sides[name.removeprefix("dim_")] = _lowest_members(members, key, natural)
        rows[name.removeprefix("dim_")] = old.count() + added.count()
    unknown = sides["date"].where(F.col("full_date") == F.lit(UNKNOWN_DATE).cast("date")).first()["date_key"]
    dims = fact_ops.Dimensions(**sides, unknown_date_key=unknown, rows=rows)

    resolved = fact_ops.resolve_keys(cleaned.drop("load_ts"), dims)
    measures = fact_ops.fact_measures(resolved, keep=RECORD)
    booking_key = (F.monotonically_increasing_id() + highest["booking_key"] + 1).alias("booking_key")
    fact_path = new_work_dir(spark, "append-fact")
    write_table(measures.select(booking_key, "*"), fact_path)
    fact = read_table(spark, fact_path)
    save(FACT_RECORDS, fact.select("booking_key", *RECORD))
    save("fact_booking", stamped(fact.select(*FACT_COLUMNS)))
    _count_in(spark, root, load, earlier)
    return load


def appended_bookings(spark: SparkSession, target: str) -> DataFrame:
    """Fact rows of all appended loads with their record (file_name, line_no), keys and arrival date."""
    held = open_warehouse(spark, target)
    days = held.frames["dim_date"].groupBy(F.col("date_key").alias("arrival_date_key")).agg(F.min("full_date").alias("arrival_date"))
    keys = held.frames["fact_booking"].select("booking_key", *(fk for fk, _, _ in FOREIGN_KEYS))
    found = held.frames[FACT_RECORDS].join(keys, "booking_key").join(days, "arrival_date_key")
    return found.select(*RECORD, "hotel_key", "market_key", "customer_key", "booking_attr_key", "arrival_date")


def publish_views(spark: SparkSession, target: str) -> None:
    """Create or replace the report views over all loads of the warehouse at ``target``."""
    held = open_warehouse(spark, target)
    names = {name: f"warehouse_{name}" for name in ("fact_booking", "dim_hotel", "dim_date", "dim_market")}
    for name, view in names.items():
        held.frames[name].createOrReplaceTempView(view)
    for name, body in view_sql(names).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")


def described_bookings(spark: SparkSession, mart: Mart, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact with each key replaced by its member's attributes, after the columns named in ``keep``."""
    table = lambda name: mart.table(spark, name).drop("load_ts")
    fact = table("fact_booking")
    for name, key in (("dim_hotel", "hotel_key"), ("dim_market", "market_key"), ("dim_customer", "customer_key"), ("dim_booking_attr", "booking_attr_key")):
        fact = fact.join(table(name), key)
    days = table("dim_date").select(F.col("date_key").alias("arrival_date_key"), "full_date")
    return fact.join(days, "arrival_date_key").select(
        *keep, "hotel_code", "full_date", "market_segment", "distribution_channel", "country", "customer_type", "is_repeated_guest",
        "meal", "reserved_room_type", "assigned_room_type", "deposit_type", "agent", "company", "is_canceled", "lead_time",
        "stays_weekend_nights", "stays_week_nights", "total_nights", "adults", "children", "babies", "adr", "est_room_revenue",
    )


def load_exceptions(spark: SparkSession, files: str) -> DataFrame:
    """Delivered bookings that a load of these files would drop or double, by file and line."""
    root = new_work_dir(spark, "load-exceptions")
    records = read_delivery_files(spark, files).select(*RECORD, *RAW_COLUMNS)
    write_table(clean(conform(records, keep=RECORD), keep=RECORD), f"{root}/cleaned")
    cleaned = read_table(spark, f"{root}/cleaned")
    return fact_ops.load_exceptions(cleaned, build_dimensions(spark, cleaned, Mart(root)), RECORD)
