"""The three resort KPI reports kept current while delivery files stream in.

The reports of a full warehouse build depend on the dimensions only through
which bookings survive the joins and how often: a resort booking survives
when its hotel, segment, channel, country, meal, room types and deposit type
are all present, and a booking whose customer type is NULL or '' is counted
once for each of the NULL and '' members its (country, repeat flag) has.
So each micro-batch is reduced to small additive partials keyed by
(report, label, country, flag, blank type), plus the presence of NULL and ''
types per (country, flag), and the reports are computed from the merged
partials - the dimensions (and their keys) are never rebuilt.

State is versioned per batch: batch N reads the merged state of the last
committed batch before it, adds its partials and writes ``epoch=N``.  A replayed
batch has the same files, as the stream's checkpoint says, and writes only what is
missing, so a restart never double counts.  A running stream keeps its last two
versions of state and reports and removes older ones that it wrote itself.

A stream can also keep the reports as they stood after every single file, however many
files a batch has.  What a file changes is small: its own partials, and for bookings
without a customer type the first NULL or '' type of their (country, repeat flag), which
makes earlier bookings count once more.  Running sums over these changes give the
reports after each file in one pass over the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staymart.functions.measures import bucketize
from staymart.functions.numbers import exact_round
from staymart.operators.cleaning import clean
from staymart.schemas import RESORT_HOTEL
from staymart.sources.tables import fs_path, is_complete, read_table, remove_own, write_table
from staymart.streaming.ingest import batch_records, delivery_stream, staged_records, write_once

STATE_KEYS = ("report", "label", "country", "is_repeated_guest", "blank_type")
SUMS = ("rows", "canceled", "num", "den")
KEEP_STATES = 2
TYPE_NULL = "type_null"
TYPE_EMPTY = "type_empty"

# Columns that must be present for a booking to reach the fact (plain-equality joins).
REQUIRED_FOR_FACT = (
    "hotel",
    "market_segment",
    "distribution_channel",
    "country",
    "meal",
    "reserved_room_type",
    "assigned_room_type",
    "deposit_type",
)


def _entry(report: str | Column, label: Column, rows: Column, canceled: Column, num: Column, den: Column) -> Column:
    return F.struct(
        (F.lit(report) if isinstance(report, str) else report).alias("report"),
        label.cast("string").alias("label"),
        rows.cast("long").alias("rows"),
        canceled.cast("long").alias("canceled"),
        num.cast("decimal(38,4)").alias("num"),
        den.cast("long").alias("den"),
    )


def kpi_partials(cleaned: DataFrame, resort: str = RESORT_HOTEL, by: tuple[str, ...] = ()) -> DataFrame:
    """Additive partials of one set of cleaned bookings, in one scan; separate ones for each value of ``by``."""
    flag = F.coalesce(F.col("is_repeated_guest"), F.lit(0).cast("smallint"))
    blank = F.col("customer_type").isNull() | (F.col("customer_type") == "")
    survives = F.col("hotel") == F.lit(resort)
    for c in REQUIRED_FOR_FACT[1:]:
        survives = survives & F.col(c).isNotNull()
    active = survives & (F.col("is_canceled") == 0)
    zero_l, zero_d, one = F.lit(0), F.lit(0), F.lit(1)
    ym = F.coalesce(F.date_format("arrival_date", "yyyy-MM"), F.lit("1900-01"))
    null_label = F.lit(None).cast("string")
    entries = [
        F.when(
            F.col("country").isNotNull() & blank,
            _entry(F.when(F.col("customer_type").isNull(), TYPE_NULL).otherwise(TYPE_EMPTY), null_label, one, zero_l, zero_d, zero_l),
        ),
        F.when(active, _entry("adr_month", ym, one, zero_l, F.col("adr") * F.col("total_nights"), F.col("total_nights"))),
        F.when(survives, _entry("cancel_by_channel", F.col("distribution_channel"), one, F.col("is_canceled"), zero_d, zero_l)),
        F.when(active, _entry("lead_time_buckets", bucketize("lead_time"), one, zero_l, zero_d, zero_l)),
    ]
    found = F.filter(F.array(*entries), lambda e: e.isNotNull())
    exploded = cleaned.select(
        *by, F.col("country"), flag.alias("is_repeated_guest"), blank.alias("blank_type"), F.explode(found).alias("e")
    ).select(*by, "e.report", "e.label", "country", "is_repeated_guest", "blank_type", "e.rows", "e.canceled", "e.num", "e.den")
    return merge_partials(exploded, by)


def merge_partials(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum partials that share a state key (partial + final aggregate)."""
    return parts.groupBy(*by, *STATE_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.sum("canceled").alias("canceled"),
        F.sum("num").cast("decimal(38,4)").alias("num"),
        F.sum("den").alias("den"),
    )


def reports_from_state(state: DataFrame) -> DataFrame:
    """(report, label, metric decimal(20,2), bookings) from merged partials."""
    presence = (
        state.filter(F.col("report").isin(TYPE_NULL, TYPE_EMPTY))
        .groupBy("country", "is_repeated_guest")
        .agg(
            F.max((F.col("report") == TYPE_NULL).cast("int")).alias("_has_null"),
            F.max((F.col("report") == TYPE_EMPTY).cast("int")).alias("_has_empty"),
        )
    )
    kpis = state.filter(~F.col("report").isin(TYPE_NULL, TYPE_EMPTY))
    joined = kpis.join(presence, ["country", "is_repeated_guest"], "left")
    times = F.when(
        F.col("blank_type"), F.coalesce(F.col("_has_null"), F.lit(0)) + F.coalesce(F.col("_has_empty"), F.lit(0))
    ).otherwise(1)
    return _with_metric(joined.groupBy("report", "label").agg(*(F.sum(F.col(c) * times).alias(c) for c in SUMS)))


def _with_metric(totals: DataFrame, *by: str) -> DataFrame:
    metric = (
        F.when(F.col("report") == "adr_month", exact_round(F.col("num"), F.col("den"), 4, 2, 20))
        .when(F.col("report") == "cancel_by_channel", exact_round(F.col("canceled") * 100, F.col("rows"), 0, 2, 20))
        .otherwise(F.col("rows").cast("decimal(20,2)"))
    )
    return totals.select(*by, "report", "label", metric.cast("decimal(20,2)").alias("metric"), F.col("rows").cast("long").alias("bookings"))


def reports_after_each_file(files: DataFrame, parts: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """The reports as they stood after each of ``files`` (file_name), which came in the order of their names.

    ``parts`` holds the files' partials by file_name and ``previous`` the state before them.
    Returns (file_name, report, label, metric, bookings), a full set of reports for every file.
    """
    named = files.agg(F.array_sort(F.collect_set("file_name")).alias("names"))
    order = named.select(F.posexplode("names").alias("at", "file_name"))
    # One short row for each file of a batch, which the stream's file source keeps on the driver as well.
    order = F.broadcast(order.select("file_name", (F.col("at") + 1).alias("at")))
    known = parts.join(order, "file_name").drop("file_name")
    if previous is not None:
        known = known.unionByName(previous.withColumn("at", F.lit(0)))

    # A type of a (country, repeat flag) that is seen first makes all its bookings without a type count once more.
    pair, label = ["country", "is_repeated_guest"], ["report", "label"]
    is_type = F.col("report").isin(TYPE_NULL, TYPE_EMPTY)
    first_seen = known.where(is_type).groupBy("report", *pair).agg(F.min("at").alias("at")).drop("report").withColumn("seen", F.lit(1))
    # A total without any known rate is unknown, not 0.
    own = known.where(~is_type).withColumn("priced", F.col("num").isNotNull().cast("long"))
    figures = (*SUMS, "priced")
    affected = own.where("blank_type").select(*STATE_KEYS).distinct().join(first_seen, pair)
    changes = own.unionByName(affected, allowMissingColumns=True).groupBy("at", *STATE_KEYS)
    changes = changes.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*figures, "seen")))
    so_far = Window.partitionBy(*STATE_KEYS).orderBy("at")
    times = F.when(F.col("blank_type"), F.sum("seen").over(so_far)).otherwise(1)
    counted = changes.select("at", *STATE_KEYS, *((F.sum(c).over(so_far) * times).alias(c) for c in figures))
    steps = counted.select("at", *label, *((F.col(c) - F.lag(c, 1, 0).over(so_far)).alias(c) for c in figures))

    # A label's figures hold from the file that changed them until the next such file.
    by_label = Window.partitionBy(*label).orderBy("at")
    totals = steps.groupBy("at", *label).agg(*(F.sum(c).alias(c) for c in figures))
    totals = totals.select("at", F.lead("at").over(by_label).alias("until"), *label, *(F.sum(c).over(by_label).alias(c) for c in figures))
    held = totals.where("rows > 0").select(F.col("at").alias("since"), "until", *label, *figures)
    holds = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    each = held.join(order, holds).withColumn("num", F.when(F.col("priced") > 0, F.col("num")))
    return _with_metric(each, "file_name")


def _epoch_folders(spark: SparkSession, state_dir: str) -> dict[int, str]:
    fs, root = fs_path(spark, state_dir)
    out: dict[int, str] = {}
    if not fs.exists(root):
        return out
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch="):
            path = status.getPath().toString()
            if is_complete(spark, path):
                out[int(name.split("=", 1)[1])] = path
    return out


def latest_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    """Merged state of the last committed batch (before ``before`` when given)."""
    epochs = _epoch_folders(spark, state_dir)
    usable = [e for e in epochs if before is None or e < before]
    if not usable:
        return None
    return read_table(spark, epochs[max(usable)])


def start_kpi_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    reports_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int = 1,
    on_batch: Callable[[int], None] | None = None,
    history_dir: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the resort reports in ``reports_dir`` current.

    With ``history_dir`` the reports as they stood after each file are kept there too, a
    folder for each batch; ``staymart.streaming.ingest.read_batches`` reads them.
    """
    state_dir = state_dir.rstrip("/")
    written: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = f"{state_dir}/epoch={batch_id}"
        with batch_records(batch) as records:
            parts = kpi_partials(clean(staged_records(records), keep=("file_name",)), by=("file_name",)).persist()
            previous = latest_state(spark, state_dir, before=batch_id)
            if history_dir:
                files = batch.select("file_name").distinct()
                write_once(reports_after_each_file(files, parts, previous), f"{history_dir}/batch_id={batch_id}")
            own = parts.drop("file_name")
            write_once(merge_partials(own if previous is None else previous.unionByName(own)), folder)
            parts.unpersist()
        reports = write_table(reports_from_state(read_table(spark, folder)).coalesce(1), reports_dir)
        written.extend((folder, reports))
        # A replay only needs the state before its batch: keep the last two
        # versions and remove older ones this stream wrote itself.
        while len(written) > 2 * KEEP_STATES:
            remove_own(spark, written.pop(0))
        if on_batch is not None:
            on_batch(batch_id)

    writer = (
        delivery_stream(spark, input_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
