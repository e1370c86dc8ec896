"""Cleaning of a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept, as (spark, documents, folder),
and returns documents with the same columns; the last returns their places in training
sequences.  ``folder`` holds the tables that stages look things up in: labels and
benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.decontamination import find_contamination
from staymart.llm.neardup_text import near_duplicates
from staymart.llm.packing import pack_documents
from staymart.llm.quality import fit, keep_good
from staymart.llm.queries import read_corpus
from staymart.llm.repeats import remove_repeats
from staymart.llm.storage import saved, with_own_ids


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier scores as good."""
    return keep_good(docs, fit(docs, read_corpus(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates; texts without words are in none."""
    docs = with_own_ids(docs)
    kept = near_duplicates(docs.select("doc_id", "text")).where("kept").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(_columns(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents without any stay as they are."""
    docs = with_own_ids(docs)
    cleaned = remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("remaining")).otherwise(F.col("text"))
    columns = {c: F.col(f"rest.`{c}`") for c in docs.columns if c not in ("doc_id", "text")}
    columns |= {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.char_length(text).cast("long")}
    return cleaned.select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark passages to a notable part."""
    docs = with_own_ids(docs)
    found = find_contamination(docs.select("doc_id", "text"), read_corpus(spark, sf_dir, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(_columns(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048; the tokenizer lies in ``TOKENIZER_DIR``."""
    return pack_documents(with_own_ids(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder, saving what each one returns."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
