"""The quarantine list against a plain-Python reading of the same rules."""

from __future__ import annotations

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from staymart.operators.staging import quarantine
from staymart.plans import jobs
from staymart.schemas import ADR_MAX, STAGING_FIELDS
from tests.conftest import folder

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?")


def reasons(field, raw):
    value = None if raw is None or raw == "\\N" else raw
    if field.kind == "text":
        return ["too_long"] if value is not None and len(value) > field.length else []
    if field.kind == "children":
        if value is None or value.strip(" ").lower() in ("", "na", "n/a", "nan", "null"):
            return []
        t = value.strip(" ")
        return [] if re.fullmatch(r"[0-9]+", t) and int(t) <= 255 else ["lenient_cast"]
    if value is None:
        return ["null_flag"] if field.kind == "flag" else []
    t = value.strip(" ")
    m = NUMBER.match(t)
    if not m:
        return ["not_a_number"]
    num = m.group(0)
    out = []
    used = num.split(".")[0] if field.kind != "decimal" else num
    if len(used) < len(t):
        out.append("partly_numeric")
    if field.kind == "decimal":
        v = Decimal(num).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        if abs(v) > Decimal(ADR_MAX):
            out.append("out_of_range")
    else:
        v = Decimal(num).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
        if v < 0 or v > field.max_value:
            out.append("out_of_range")
    return out


def test_quarantine_matches_python_rules(spark):
    feed = jobs.read_feed(spark, folder("odd"))
    want = Counter()
    for row in feed.collect():
        for field in STAGING_FIELDS:
            raw = row[field.name]
            for reason in reasons(field, raw):
                want[(field.name, raw, reason)] += 1
    got = {(r.column_name, r.raw_value, r.reason): r.rows for r in quarantine(feed).collect()}
    assert got == dict(want)
