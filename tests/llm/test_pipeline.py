"""Every cleaning stage over odd documents.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staymart.llm.storage import with_own_ids

SCHEMA = "doc_id long, text string, lang string, n_chars long"
RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(500)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Good texts, one of them twice, under repeated and missing ids."""
    own = [prose(120) for _ in range(6)]
    texts = [(1, own[0]), (2, own[1]), (2, own[2]), (None, own[3]), (None, own[4]), (6, own[0]), (7, None), (8, ""), (9, own[5])]
    rows = [(i, t, "en", None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).withColumn("present", F.lit("own")).withColumn("my col", F.lit(1)).withColumn("a-b", F.lit(2.5))


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    """A folder with labels for short junk and long good texts, and a benchmark that has the last text's words."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    (text,) = [r.text for r in odd.where("doc_id = 9").collect()]
    spark.createDataFrame([(1, text), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts(df) -> Counter:
    return Counter(r.text for r in df.select("text").collect())


def test_near_duplicates_go_and_all_others_stay(spark, odd, tables):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, tables)
    assert kept.columns == odd.columns and texts(kept) == Counter(set(texts(odd)))


def test_repeated_passages_go_from_all_but_one(spark, odd, tables):
    cut = corpus_pipeline.cut_repeated_passages(spark, odd, tables)
    assert cut.columns == odd.columns and cut.count() == odd.count()
    once = Counter({t: 1 for t in texts(odd)}) + Counter([""])
    assert texts(cut) == once
    assert {(r["present"], r["my col"], r["a-b"]) for r in cut.collect()} == {("own", 1, 2.5)}


def test_benchmark_copies_go(spark, odd, tables):
    clean = corpus_pipeline.drop_benchmark_copies(spark, odd, tables)
    assert clean.columns == odd.columns
    assert texts(clean) == texts(odd.where("doc_id is null or doc_id <> 9"))


def test_packing_places_every_document(spark, odd, tables):
    packed = corpus_pipeline.pack(spark, odd, tables).collect()
    assert len({r.doc_id for r in packed}) == odd.count() and all(r.doc_id is not None for r in packed)


def test_quality_keeps_columns_and_judges_every_row(spark, odd, tables):
    labelled = [(i, prose(100) if i % 2 else "buy now!!! " * 30, "en", 0) for i in range(100, 300)]
    docs = odd.unionByName(spark.createDataFrame(labelled, SCHEMA), allowMissingColumns=True)
    folder = f"{tables}/quality"
    spark.createDataFrame([(i, i % 2) for i in range(100, 300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.drop_poor_documents(spark, docs, folder)
    good = texts(odd.where("length(text) > 0"))
    assert kept.columns == docs.columns and not good - texts(kept)
    assert not any(t and t.startswith("buy now") for t in texts(kept))


def test_every_stage_takes_an_empty_table(spark, odd, tables):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.where("false"), tables).count() == 0, name


def test_own_ids_change_nothing_where_all_are_unique(spark, odd):
    unique = odd.where("doc_id in (1, 6, 7)")
    assert with_own_ids(unique) is unique
    ids = [r.doc_id for r in with_own_ids(odd).collect()]
    assert len(set(ids)) == odd.count() and {1, 6, 7, 8, 9} < set(ids)
