"""Shared lines are cut as a direct count over all lines would cut them.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymart.llm.lines import drop_shared_lines, filter_bits, long_keys, probes

RNG = random.Random(11)
NOTICE = "All rights are reserved by the authors of this text."
ACCENTS = "é" * 39 + "X"


def corpus() -> list[tuple[int | None, str | None]]:
    own = ["".join(RNG.choices("abcdefg ", k=50)) for _ in range(30)]
    texts = [None, "", "\n\n", NOTICE, f"  {NOTICE.upper()}\t\r\nshort\n{own[0]}", f"{NOTICE}\n{NOTICE}\n{own[1]}", *own]
    texts += [f"{own[2]}\n{ACCENTS}\nshort\n{NOTICE}\n{i}" for i in range(4)] + [ACCENTS, "é" * 39, f"{NOTICE}\n" * 3000]
    rows = list(enumerate(texts))
    return [*rows, rows[5], (6, f"another text under one id\n{NOTICE}"), (None, NOTICE)]


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    holders: dict[str, set] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(-1 if i is None else i)
    shared = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), i) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_lines_match_a_direct_count(spark, partitions):
    rows = corpus()
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    documents = documents.withColumn("key", F.lit("own")).withColumn("drop", F.lit(1)).withColumn("my col", F.lit(None).cast("int"))
    found = drop_shared_lines(documents)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "remaining"]
    assert in_order(found.collect()) == in_order(expected(rows))


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_keys_ignore_case_of_plain_letters_and_outer_space_only():
    assert long_keys(b" \tABC d\xc3\x89 \r\nabc d\xc3\x89", 6) == {b"abc d\xc3\x89"}
    assert long_keys("ééé".encode(), 4) == set()


def test_filters_grow_with_the_text_and_keep_every_hash():
    assert filter_bits(10**6, 40) < filter_bits(10**9, 40)
    hashes = np.random.default_rng(1).integers(0, 2**63, 1000).astype(np.uint64)
    first, second = probes(hashes, filter_bits(10**9, 40))
    assert (first != second).any() and max(first.max(), second.max()) < filter_bits(10**9, 40)
