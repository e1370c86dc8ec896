"""A warehouse in which any delivery file may be delivered again, corrected or complete.

The newest delivery of a file replaces all bookings of its earlier ones; other files keep
theirs.  Every delivery writes its tables into folders ``load=<name>``.  The table
``deliveries`` has one row for each file: what its content was, and which loads hold its
records and its fact rows.  A new version of that table is the one switch that makes a
delivery visible, so a delivery that stops at any moment can be run again.

Members of the dimensions are only ever added, so their keys stay valid.  A customer member
can match bookings of other files too: a booking without a customer type finds the members
with no type and with an empty one.  When such a member comes into use or falls out of it,
the fact rows of just the files that it matches are made anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import dimensions as dims_ops
from staymart.operators import fact as fact_ops
from staymart.operators.cleaning import clean
from staymart.operators.staging import conform
from staymart.plans.mart import FOREIGN_KEYS, STAR_KEY_RULES, Mart
from staymart.schemas import CUSTOMER_NATURAL_KEY, FACT_COLUMNS, RAW_COLUMNS, UNKNOWN_DATE
from staymart.session import maybe_broadcast, new_work_dir
from staymart.sources.delivery import number_lines, parse_records, raw_text_lines
from staymart.sources.tables import current_path, read_table, stamp, write_clustered, write_table

RECORD = ("file_name", "line_no")
_STATE = "deliveries"
#: members: for each dimension, the loads that added to it; booking_key: the highest in use.
_STATE_COLUMNS = (
    "file_name string, digest string, records string, fact string, members map<string,array<string>>, booking_key long"
)
_BUILDERS = {
    "dim_hotel": dims_ops.dim_hotel,
    "dim_market": dims_ops.dim_market,
    "dim_customer": dims_ops.dim_customer,
    "dim_booking_attr": dims_ops.dim_booking_attr,
}


def _state(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/{_STATE}"
    return read_table(spark, path) if current_path(spark, path) else spark.createDataFrame([], _STATE_COLUMNS)


def _read(spark: SparkSession, root: str, name: str, loads: list[str]) -> DataFrame:
    """A table's rows of these loads, with the column ``load``."""
    base = f"{root}/{name}"
    return spark.read.option("basePath", base).parquet(*(f"{base}/load={load}" for load in sorted(loads)))


def _rows_of(spark: SparkSession, root: str, name: str, files: DataFrame, load: str) -> DataFrame | None:
    """Rows that count for ``files`` of the state, whose column ``load`` names the load with each file's rows."""
    loads = [r[0] for r in files.select(load).distinct().collect()]
    if not loads:
        return None
    counting = files.select("file_name", F.col(load).alias("load"))
    rows = _read(spark, root, name, loads)
    return rows.join(maybe_broadcast(counting, counting.count()), ["file_name", "load"], "left_semi").drop("load")


def _arrived(spark: SparkSession, files: str, lines: DataFrame) -> DataFrame:
    """Name and content digest of every file, empty ones included."""
    part = lambda seed: F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(20,0)"))
    digests = lines.groupBy("file_name").agg(F.concat_ws(":", F.count(F.lit(1)), part(1), part(2)).alias("digest"))
    # A scan passes over empty files; the file index lists them.
    listed = [(unquote(path.rsplit("/", 1)[-1]),) for path in spark.read.text(files).inputFiles()]
    names = spark.createDataFrame(listed, "file_name string")
    return names.join(digests, "file_name", "left").select("file_name", F.coalesce("digest", F.lit("0")).alias("digest"))


def _in_use(customers: DataFrame) -> DataFrame:
    """Natural keys of the customer members that these bookings bring."""
    flag = F.coalesce("is_repeated_guest", F.lit(0).cast("smallint")).alias("is_repeated_guest")
    return customers.select("country", "customer_type", flag).distinct()


def deliver(spark: SparkSession, files: str, target: str, notify: Callable[[str], None] | None = None) -> str | None:
    """Load the files under ``files`` into the warehouse at ``target``, which may not exist yet.

    Files are told apart by name.  A file whose content is the one loaded last changes
    nothing; any other replaces all bookings of its earlier delivery, and an empty one removes
    them.  Once all files have arrived, the fact is that of one build over their newest
    contents, in whatever order they came.

    ``notify`` is called with each table's name once it is written.  Returns the load's name,
    or None if no file had changed.
    """
    root, load = target.rstrip("/"), f"n{uuid.uuid4().hex[:12]}"

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}/load={load}"
        write_clustered(df, path, (), ("hotel_key", "arrival_date_key", "booking_key")) if name == "fact_booking" else write_table(df, path)
        if notify is not None:
            notify(name)
        return read_table(spark, path)

    before = _state(spark, root)
    lines = number_lines(raw_text_lines(spark, files))
    changed = save("changed_files", _arrived(spark, files, lines).join(before, ["file_name", "digest"], "left_anti"))
    n_changed = changed.count()
    if not n_changed:
        return None
    last = before.select("members", "booking_key").first()
    members, highest = (dict(last["members"]), last["booking_key"]) if last else ({}, 0)

    lines = lines.join(maybe_broadcast(changed.select("file_name"), n_changed), "file_name", "left_semi")
    records = parse_records(lines).select(*RECORD, *RAW_COLUMNS)
    cleaned = save("cleaned", clean(conform(records, keep=RECORD), keep=RECORD))
    save("customers", cleaned.select("file_name", *CUSTOMER_NATURAL_KEY).distinct())

    sides, rows = {}, {}
    for _, name, key in FOREIGN_KEYS:
        known = _read(spark, root, name, members[name]).drop("load") if name in members else None
        after = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] if known else 0
        if name == "dim_date":
            days = known if known else spark.createDataFrame([], "full_date date")
            added = dims_ops.new_days(days, cleaned, after)
        else:
            natural = known.select(*STAR_KEY_RULES[name].unique) if known else None
            added = _BUILDERS[name](cleaned, known=natural, after=after)
        added = save(name, stamp(added))
        n_added = added.count()
        if n_added or not known:
            members[name] = [*members.get(name, ()), load]
        side = name.removeprefix("dim_")
        sides[side] = known.unionByName(added) if known else added
        rows[side] = n_added + (known.count() if known else 0)

    # The files that stay, and those among them that a member newly in or out of use matches.
    others = before.join(changed.select("file_name"), "file_name", "left_anti")
    customers = _read(spark, root, "customers", [load]).drop("load")
    used_before = _rows_of(spark, root, "customers", before, "records")
    staying = _rows_of(spark, root, "customers", others, "records")
    used = _in_use(customers.unionByName(staying) if staying else customers)
    again = None
    if staying:
        used_before = _in_use(used_before)
        turned = used.subtract(used_before).unionByName(used_before.subtract(used)).withColumn("customer_key", F.lit(0))
        touched = fact_ops.lookup_customer(staying, turned).select("file_name").distinct()
        path = new_work_dir(spark, "touched-files")
        write_table(touched, path)
        again = read_table(spark, path)
        earlier = _rows_of(spark, root, "cleaned", others.join(again, "file_name", "left_semi"), "records")
        cleaned = cleaned.unionByName(earlier) if earlier else cleaned

    same = [sides["customer"][c].eqNullSafe(used[c]) for c in CUSTOMER_NATURAL_KEY]
    sides["customer"] = sides["customer"].join(used, same, "left_semi")
    unknown = sides["date"].where(F.col("full_date") == F.lit(UNKNOWN_DATE).cast("date")).first()["date_key"]
    dims = fact_ops.Dimensions(**sides, unknown_date_key=unknown, rows=rows)
    measures = fact_ops.fact_measures(fact_ops.resolve_keys(cleaned, dims), keep=RECORD)
    # Row ids hold still only once they are written.
    path = new_work_dir(spark, "delivered-fact")
    write_table(measures.select((F.monotonically_increasing_id() + highest + 1).alias("booking_key"), "*"), path)
    fact = save("fact_booking", stamp(read_table(spark, path)).select(*RECORD, *FACT_COLUMNS, "load_ts"))
    highest = fact.agg(F.coalesce(F.max("booking_key"), F.lit(highest))).first()[0]

    state = changed.select("file_name", "digest", F.lit(load).alias("records"), F.lit(load).alias("fact"))
    if again:
        kept = others.join(again.withColumn("again", F.lit(True)), "file_name", "left")
        fact_load = F.when(F.col("again"), F.lit(load)).otherwise(F.col("fact")).alias("fact")
        state = state.unionByName(kept.select("file_name", "digest", "records", fact_load))
    lists = F.create_map(*(x for name, of in members.items() for x in (F.lit(name), F.array(*map(F.lit, of)))))
    state = state.select("*", lists.alias("members"), F.lit(highest).cast("long").alias("booking_key"))
    write_table(state.coalesce(1), f"{root}/{_STATE}")
    return load


def open_deliveries(spark: SparkSession, target: str) -> Mart:
    """The dimensions and the fact (with file_name and line_no) as the newest delivery of each file makes them."""
    root = target.rstrip("/")
    state = read_table(spark, f"{root}/{_STATE}")
    frames = {name: _read(spark, root, name, loads).drop("load") for name, loads in state.first()["members"].items()}
    return Mart(root=root, frames={**frames, "fact_booking": _rows_of(spark, root, "fact_booking", state, "fact")})
