"""Steps that must stay cheap for each row of a large feed."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from staymart.operators.cleaning import clean
from staymart.operators.fact import lookup_booking_attr
from staymart.operators.profiling import repeated_rows
from staymart.operators.staging import conform, typed_field
from staymart.plans import mart
from staymart.schemas import BOOKING_ATTR_NATURAL_KEY, RAW_COLUMNS, STAGING_FIELDS

# The JVM interprets longer methods instead of compiling them.
LONGEST_COMPILED = 8000


def saved_feed(spark, folder, rows=(("1",),)):
    """A written feed whose first fields hold ``rows``, made up for the test, and whose others are '2'."""
    values = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS[: len(rows[0])]))
    values.select(*(c if c in values.columns else F.lit("2").alias(c) for c in RAW_COLUMNS)).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def longest_method(df, capsys) -> int:
    capsys.readouterr()
    df.explain(mode="codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:\s*([0-9]+)", capsys.readouterr().out))


def test_typing_is_compiled(spark, tmp_path, capsys):
    assert longest_method(conform(saved_feed(spark, tmp_path / "feed")), capsys) <= LONGEST_COMPILED


def test_cleaning_is_compiled(spark, tmp_path, capsys):
    conform(saved_feed(spark, tmp_path / "feed")).write.parquet(str(tmp_path / "staging"))
    assert longest_method(clean(spark.read.parquet(str(tmp_path / "staging"))), capsys) <= LONGEST_COMPILED


def test_repeated_rows_are_grouped_by_a_short_key(spark, tmp_path, capsys):
    rows = [("a", "b"), ("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ('a","is_canceled":"b', None)]
    found = repeated_rows(saved_feed(spark, tmp_path / "feed", rows))
    assert found.first().asDict() == {"rows": 6, "distinct_rows": 5, "repeated_groups": 1, "surplus": 1}
    capsys.readouterr()
    found.explain()
    keys = re.findall(r"hashpartitioning\((.*?), [0-9]+\)", capsys.readouterr().out)
    assert len(keys) == 1 and "," not in keys[0]


def test_plain_values_are_typed_without_the_full_rules(spark, tmp_path):
    """Only values that are not plain may reach the rules, which Spark interprets for every row."""
    names = ("lead_time", "children", "agent", "adr")
    plan = conform(saved_feed(spark, tmp_path / "feed")).select(*names)._jdf.queryExecution().optimizedPlan().toString()
    assert [name for name in names if re.search(rf"cast\({name}#", plan)] == list(names)


def test_dates_are_made_by_compiled_code(spark, tmp_path):
    conform(saved_feed(spark, tmp_path / "feed")).write.parquet(str(tmp_path / "staging"))
    plan = clean(spark.read.parquet(str(tmp_path / "staging")))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction" not in plan and "array_position" not in plan


def test_short_ways_of_typing_agree_with_the_full_rules(spark):
    """Made-up field texts on both sides of what counts as plain."""
    texts = ["0", "007", "255", "256", "65536", "4294967296", "9" * 18, "9" * 19, "0" * 20 + "5", "", " ", " 12 ", "12\t", "\t12",
             "12\n", "+5", "-5", "-0", "1.5", "2.4999", "12,5", "1e3", "abc", "\\N", "NA", "٣", "99999.99995", "-99999.99995",
             "999999.99999", "-6.38", "97.456789", ".5", "5.", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    raw = rows.select(*(F.col("v").alias(c) for c in RAW_COLUMNS))
    full = raw.select(*(typed_field(f).alias(f.name) for f in STAGING_FIELDS))
    assert conform(raw).collect() == full.collect()


def test_plain_numbers_are_recognised_without_a_search(spark, tmp_path):
    plan = conform(saved_feed(spark, tmp_path / "feed")).select("lead_time")._jdf.queryExecution().optimizedPlan().toString()
    assert "ltrim(lead_time#" not in plan


def test_bookings_are_not_sorted_to_look_up_many_members(spark, tmp_path):
    cleaned = clean(conform(saved_feed(spark, tmp_path / "feed")))
    members = cleaned.select(F.lit(1).alias("booking_attr_key"), *BOOKING_ATTR_NATURAL_KEY).distinct()
    found = lookup_booking_attr(cleaned, members, rows=10_000_000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert found.count() == 1


def test_a_build_gives_each_core_several_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    feed = saved_feed(spark, tmp_path / "feed")
    for _ in range(4 * cores):
        feed.write.mode("append").parquet(str(tmp_path / "parts"))
    tasks = []

    def note(name: str) -> None:
        tasks.append(spark.read.parquet(str(tmp_path / "parts")).rdd.getNumPartitions())

    mart.build_mart(spark, spark.read.parquet(str(tmp_path / "parts")), str(tmp_path / "mart"), notify=note, publish=False, checks=False)
    assert min(tasks) >= 3 * cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
