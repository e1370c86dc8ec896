"""Upkeep of a saved warehouse: repair its defects, publish it by name, judge its file layout."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.repair import repair_dimension, repair_fact
from staymart.plans.mart import FOREIGN_KEYS, STAR_KEY_RULES, audit_figures, run_audit_suite
from staymart.plans.views import VIEW_NAMES, view_sql
from staymart.sources.tables import read_table, write_clustered, write_table


def repair(spark: SparkSession, fact: DataFrame, dims: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write a repaired copy of a warehouse under ``target`` and return its fact.

    Beside the tables, ``refused_<table>`` holds the rows that had to leave, with the
    reason, and ``audit`` the figures of the repaired tables.  Fails when one of those
    shows a defect that the repair does not know.
    """
    root = target.rstrip("/")
    members, moved, rows = {}, {}, {}
    for fk, name, key in FOREIGN_KEYS:
        dim = dims[name]
        if name == "dim_customer":
            dim = dim.fillna(0, ["is_repeated_guest"])
        repaired = repair_dimension(dim, key, STAR_KEY_RULES[name].unique)
        write_table(repaired.members, f"{root}/{name}")
        write_table(repaired.refused, f"{root}/refused_{name}")
        write_table(repaired.moved, f"{root}/moved_{name}")
        members[name] = read_table(spark, f"{root}/{name}")
        moved[fk] = read_table(spark, f"{root}/moved_{name}")
        rows[fk] = moved[fk].count()

    judged = repair_fact(fact, moved, rows)
    write_clustered(
        judged.where("reason is null").drop("reason"), f"{root}/fact_booking", ("hotel_key",), ("arrival_date_key", "booking_key")
    )
    write_table(judged.where("reason is not null"), f"{root}/refused_fact_booking")
    # The key of a partition folder is read back as the smallest type that fits.
    saved = read_table(spark, f"{root}/fact_booking").withColumn("hotel_key", F.col("hotel_key").cast("long"))
    run_audit_suite(audit_figures(saved, members), f"{root}/audit")
    return saved


def publish_catalog(spark: SparkSession, database: str, tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Publish warehouse tables and the report views in a named database.

    The data are written under ``location``.  Every run writes new folders and then points the
    tables there, so readers always see a complete table; the owner removes old folders.
    A table whose columns have changed is defined anew.
    How long the names last is up to the session's catalog: with a shared metastore,
    every later session finds them.

    Returns object_name, kind ('table' or 'view') and rows of all that was published.
    """
    named = lambda name: f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/{database}'")
    for name, df in tables.items():
        path = f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        write_table(df, path)
        exists = spark.catalog.tableExists(f"{database}.{name}")
        if exists and spark.table(f"{database}.{name}").schema != df.schema:
            spark.sql(f"DROP TABLE {named(name)}")  # its data lie at a location of their own and stay
            exists = False
        if exists:
            spark.sql(f"ALTER TABLE {named(name)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.sql(f"CREATE TABLE {named(name)} USING parquet LOCATION '{path}'")
    for name, body in view_sql({t: named(t) for t in tables}, views={v: named(v) for v in VIEW_NAMES}).items():
        spark.sql(f"CREATE OR REPLACE VIEW {named(name)} AS {body}")

    later = spark.newSession()  # sees what is in the catalog, but none of this session's own views
    found = [(t.name, "view" if t.tableType == "VIEW" else "table") for t in later.catalog.listTables(database)]
    counts = None
    for name, kind in found:
        one = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows"))
        one = one.select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def files_per_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many files of a saved fact a filter on one hotel and one arrival month has to read.

    A file can be skipped when the month has no day between the file's lowest and highest
    arrival_date_key.  Returns one row per hotel_key and ym with bookings: bookings,
    files_read, hotel_files (all files of the hotel) and files_total.
    """
    rows = fact.select(F.col("hotel_key").cast("long").alias("hotel_key"), "arrival_date_key", F.col("_metadata.file_path").alias("file"))
    files = rows.groupBy(F.col("hotel_key").alias("_hotel"), "file").agg(
        F.min("arrival_date_key").alias("low"), F.max("arrival_date_key").alias("high")
    )
    days = dim_date.select(F.col("date_key").alias("arrival_date_key"), F.date_format("full_date", "yyyy-MM").alias("ym"))
    months = days.groupBy("ym").agg(F.collect_set("arrival_date_key").alias("days"))
    booked = rows.join(days, "arrival_date_key").groupBy("hotel_key", "ym").agg(F.count(F.lit(1)).alias("bookings"))
    needed = F.exists("days", lambda day: day.between(F.col("low"), F.col("high")))
    pairs = booked.join(months, "ym").join(files, F.col("hotel_key").eqNullSafe(F.col("_hotel")))
    counted = pairs.groupBy("hotel_key", "ym", "bookings").agg(
        F.count_if(needed).alias("files_read"), F.count(F.lit(1)).alias("hotel_files")
    )
    return counted.withColumn("files_total", F.lit(files.count()).cast("long"))
