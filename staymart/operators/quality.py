"""Profiles and audits of each warehouse layer.

Single-row profiles are one aggregate pass.  Audits that must prove a key
unique group by that key (a partial + final aggregate); everything else is
counted in the same pass as the other figures of its table.  Every audit can
fail: each returns the number of violating rows or groups, 0 on a clean build.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.session import lookup_table


def count_true(pred: Column) -> Column:
    """Rows where ``pred`` holds; NULL over no rows (like SUM of a predicate)."""
    return F.sum(F.when(pred, 1).otherwise(0)).cast("long")


def count_true_or_null_when_empty(pred: Column) -> Column:
    """Rows where ``pred`` holds, NULL predicates counting as false; NULL over no rows."""
    return F.when(F.count(F.lit(1)) > 0, F.count(F.when(pred, 1))).cast("long")


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Columns of several one-row aggregates as one row (joined on a constant key)."""
    out = one_row[0].withColumn("_one", F.lit(1))
    for df in one_row[1:]:
        out = out.join(df.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def row_count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def missing_counts(staging: DataFrame) -> DataFrame:
    """Missing children, agent and company; agent or company 0 counts as missing."""
    return staging.agg(
        count_true(F.col("children").isNull()).alias("null_children"),
        count_true(F.col("agent").isNull() | (F.col("agent") == 0)).alias("null_agent"),
        count_true(F.col("company").isNull() | (F.col("company") == 0)).alias("null_company"),
    )


def range_profile(df: DataFrame, col: str = "arrival_date") -> DataFrame:
    return df.agg(
        F.min(col).alias("min_arrival"),
        F.max(col).alias("max_arrival"),
        count_true(F.col(col).isNull()).alias("null_arrival"),
    )


def expected_total(weekend: str, week: str) -> Column:
    return F.coalesce(F.col(weekend), F.lit(0)) + F.coalesce(F.col(week), F.lit(0))


def mismatch_count(df: DataFrame, total: str, weekend: str, week: str, alias: str) -> DataFrame:
    """Rows whose stored total is not NULL and differs from the recomputed one."""
    bad = F.col(total).isNotNull() & (F.col(total) != expected_total(weekend, week))
    return df.agg(count_true_or_null_when_empty(bad).alias(alias))


def coverage(dim_date: DataFrame) -> DataFrame:
    return dim_date.agg(
        F.count(F.lit(1)).alias("dim_date_rows"),
        F.min("full_date").alias("min_date"),
        F.max("full_date").alias("max_date"),
    )


def table_counts(named: Mapping[str, DataFrame], name_col: str = "dim", count_col: str = "rows_count") -> DataFrame:
    """One (name, row count) row per table, stacked."""
    out = None
    for name, df in named.items():
        one = df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_group_count(df: DataFrame, cols: Sequence[str], alias: str) -> DataFrame:
    """Number of natural-key groups held by more than one row; NULLs group together."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.count(F.when(F.col("_n") > 1, 1)).alias(alias))


def duplicate_keys(dim_market: DataFrame, dim_booking_attr: DataFrame, market_cols, battr_cols) -> DataFrame:
    m = duplicate_group_count(dim_market, market_cols, "dup_market_pairs")
    b = duplicate_group_count(dim_booking_attr, battr_cols, "dup_battr_rows")
    return side_by_side(m, b)


@dataclass
class KeyRules:
    """Declared constraints of one table."""

    primary: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = field(default_factory=tuple)


def _rule_row(table: str, rule: str, cols: Sequence[str], violations: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(",".join(cols)).alias("column_names"),
        F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
    ]


def _shared_rows(df: DataFrame, cols: Sequence[str], skip_null_keys: bool) -> Column:
    """Aggregate over key groups: rows in groups of 2+ (plus NULL keys for a primary key)."""
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    if skip_null_keys:
        bad = ~any_null & (F.col("_n") > 1)
    else:
        bad = any_null | (F.col("_n") > 1)
    return F.sum(F.when(bad, F.col("_n")).otherwise(0))


def audit_keys(tables: Mapping[str, tuple[DataFrame, KeyRules]]) -> DataFrame:
    """Violations per (table_name, rule, column_names).

    primary_key: rows whose key is NULL or shared; unique: rows whose key has
    no NULL part and is shared; not_null: rows with NULL.  Not-null counts of
    a table come from one aggregate pass; each key rule is one group-by.
    """
    parts: list[DataFrame] = []
    for table, (df, rules) in tables.items():
        pk_groups = df.groupBy(rules.primary).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(pk_groups.agg(*_rule_row(table, "primary_key", [rules.primary], _shared_rows(pk_groups, [rules.primary], False))))
        if rules.unique:
            u = df.groupBy(*rules.unique).agg(F.count(F.lit(1)).alias("_n"))
            parts.append(u.agg(*_rule_row(table, "unique", rules.unique, _shared_rows(u, rules.unique, True))))
        if rules.not_null:
            counts = df.agg(*[count_true(F.col(c).isNull()).alias(c) for c in rules.not_null])
            stacked = counts.unpivot([], list(rules.not_null), "column_names", "violations")
            parts.append(
                stacked.select(
                    F.lit(table).alias("table_name"),
                    F.lit("not_null").alias("rule"),
                    "column_names",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_references(
    fact: DataFrame,
    refs: Sequence[tuple[str, DataFrame, str]],
    rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no parent, one row per foreign key.

    All foreign keys are checked in one pass over the fact: each dimension
    contributes its distinct keys (so a repeated key cannot multiply fact
    rows) through a left join, and one aggregate counts the misses.
    ``refs`` holds (fk column, dimension, primary key column).
    """
    rows = rows or {}
    f = fact.select(*[fk for fk, _, _ in refs])
    for i, (fk, dim, pk) in enumerate(refs):
        keys = dim.select(F.col(pk).alias(f"_pk{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        keys = lookup_table(keys, rows.get(fk))
        f = f.join(keys, F.col(fk) == F.col(f"_pk{i}"), "left")
    aggs = [
        F.count(F.when(F.col(fk).isNotNull() & F.col(f"_hit{i}").isNull(), 1)).alias(fk)
        for i, (fk, _, _) in enumerate(refs)
    ]
    counts = f.agg(*aggs)
    return counts.unpivot([], [fk for fk, _, _ in refs], "fk", "orphans")
