"""Repairing a saved star schema so that its audits pass.

Dimension members that cannot be told apart are merged, those that cannot be trusted
leave, and fact rows follow their members or are set aside with the reason.  Dimensions
are small next to the fact, which is read once and never shuffled for the lookups when
they fit a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import room_revenue
from staymart.operators.quality import expected_total
from staymart.session import maybe_broadcast


@dataclass
class RepairedDimension:
    """Members that stay, rows that leave (with a reason), and the member that each old key now means."""

    members: DataFrame
    refused: DataFrame
    moved: DataFrame


def repair_dimension(dim: DataFrame, key: str, natural: Sequence[str]) -> RepairedDimension:
    """Give every natural key one member and every member one key.

    Rows that share a key but differ in natural key leave, since nobody can say which of
    them the fact meant; so do rows without a key.  Rows with equal natural keys (NULL
    equals NULL) become the one with the lowest key.
    """
    named = F.struct(*natural)
    meanings = dim.groupBy(key).agg((~F.min(named).eqNullSafe(F.max(named))).alias("_shared"))
    marked = dim.join(meanings, key, "left")
    reason = F.when(F.col(key).isNull(), "no key").when(F.col("_shared"), "key shared by different members")
    marked = marked.withColumn("reason", reason).drop("_shared")
    sound = marked.where("reason is null").drop("reason")
    sound = sound.withColumn("_member", F.min(key).over(Window.partitionBy(*natural)))
    return RepairedDimension(
        members=sound.where(F.col(key) == F.col("_member")).dropDuplicates([key]).select(*dim.columns),
        refused=marked.where("reason is not null"),
        moved=sound.select(key, "_member").distinct(),
    )


def repair_fact(
    fact: DataFrame,
    moved: Mapping[str, DataFrame],
    rows: Mapping[str, int],
) -> DataFrame:
    """The fact with merged members' keys, recomputed nights and revenue, and a reason where a row must leave.

    ``moved`` maps each foreign key to (old key, ``_member``) pairs and ``rows`` to their
    number.  ``reason`` lists the foreign keys that are NULL or have no member; it is NULL
    for sound rows.  Rows with a reason keep their values.
    """
    found = fact
    for fk, pairs in moved.items():
        old, new = pairs.columns
        pairs = pairs.select(F.col(old).alias(f"_old_{fk}"), F.col(new).alias(f"_new_{fk}"))
        found = found.join(maybe_broadcast(pairs, rows.get(fk)), F.col(fk) == F.col(f"_old_{fk}"), "left")
    lost = F.concat_ws(",", *[F.when(F.col(f"_new_{fk}").isNull(), F.lit(fk)) for fk in moved])
    found = found.withColumn("reason", F.nullif(lost, F.lit("")))
    sound = F.col("reason").isNull()
    changed = {fk: F.when(sound, F.col(f"_new_{fk}")).otherwise(F.col(fk)) for fk in moved}
    nights = expected_total("stays_weekend_nights", "stays_week_nights").cast("int")
    changed["total_nights"] = F.when(sound, nights).otherwise(F.col("total_nights"))
    found = found.select(*[changed.get(c, F.col(c)).alias(c) for c in fact.columns], "reason")
    revenue = room_revenue("is_canceled", "adr", "total_nights")
    return found.withColumn("est_room_revenue", F.when(F.col("reason").isNull(), revenue).otherwise(F.col("est_room_revenue")))
