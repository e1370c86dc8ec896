"""How likely a coming booking is to be cancelled, learned from past bookings.

A logistic regression over what is known when a booking is made.  Stay length, party and
rate are numbers; hotel, month, market, customer and booking attributes are hashed
categories, so new members need no new model layout.  The assigned room and the revenue
are left out, since both are settled only later.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.schemas import UNKNOWN_DATE
from staymart.session import maybe_broadcast

NUMBERS = ("lead_time", "total_nights", "adults", "children", "babies", "adr")
#: Attributes taken from each dimension, by the fact's key.
ATTRIBUTES = {
    "arrival_date_key": ("dim_date", "date_key", ("full_date", "month_num")),
    "market_key": ("dim_market", "market_key", ("market_segment", "distribution_channel")),
    "customer_key": ("dim_customer", "customer_key", ("country", "customer_type", "is_repeated_guest")),
    "booking_attr_key": ("dim_booking_attr", "booking_attr_key", ("meal", "reserved_room_type", "deposit_type")),
}
CATEGORIES = ("hotel_key", *(c for _, _, columns in ATTRIBUTES.values() for c in columns if c != "full_date"))
#: How firmly a category is held to the average: as by this much evidence, whatever the number of bookings.
PRIOR_WEIGHT = 25.0


def known_beforehand(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One row per fact row with a known arrival day: booking_key, is_canceled, full_date and the features.

    Of members that share a key the least one counts, and a missing member leaves its
    attributes empty.
    """
    found = fact.select("booking_key", "is_canceled", "hotel_key", *ATTRIBUTES, *NUMBERS)
    for fk, (name, key, columns) in ATTRIBUTES.items():
        member = dims[name].groupBy(F.col(key).alias(fk)).agg(F.min(F.struct(*columns)).alias("member")).select(fk, "member.*")
        found = found.join(maybe_broadcast(member, member.count()), fk, "left")
    # Logarithms keep a few very long or dear stays from outweighing all others.
    numbers = [F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0))).alias(c) for c in NUMBERS]
    categories = [F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in CATEGORIES]
    known = found.where(F.col("full_date") != F.lit(UNKNOWN_DATE).cast("date"))
    return known.select("booking_key", "is_canceled", "full_date", *numbers, *categories)


def learn(bookings: DataFrame, path: str) -> None:
    """Fit the model to all bookings whose is_canceled is 0 or 1, and save it at ``path``."""
    past = bookings.where("is_canceled in (0, 1)").withColumn("label", F.col("is_canceled").cast("double"))
    rows = past.count()
    if not rows:
        raise ValueError("there are no past bookings to learn from")
    hasher = FeatureHasher(inputCols=[*NUMBERS, *CATEGORIES], outputCol="features")
    fit = LogisticRegression(regParam=PRIOR_WEIGHT / rows, standardization=False, maxIter=50)
    Pipeline(stages=[hasher, fit]).fit(past).write().save(path)


def risk(bookings: DataFrame, path: str) -> DataFrame:
    """booking_key, is_canceled as stored, and risk: the probability of a cancellation by the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(bookings)
    return scored.select("booking_key", "is_canceled", vector_to_array("probability")[1].alias("risk"))
