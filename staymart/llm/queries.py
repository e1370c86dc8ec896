"""Jobs over the corpus tables in a folder: each reads whole tables and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm import chat, decontamination, language, lines, lm, neardup_text, neardup_vectors, packing, quality, repeats, toxicity


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all embeddings of equal label with a cosine of 0.98 or more."""
    return neardup_vectors.near_duplicate_vectors(read_corpus(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 % or more."""
    return neardup_text.near_duplicates(read_corpus(spark, folder, "documents"))


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one fold; a document's fold comes from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    documents = read_corpus(spark, folder, "documents")
    labels = read_corpus(spark, folder, "labels").where(~held_out(4, 2))
    scored = quality.score_quality(documents, quality.fit(documents, labels))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences; the tokenizer lies in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_corpus(spark, folder, "documents"), tokenizer)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, with a digest of the items found."""
    found = decontamination.find_contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because 20 words in a row stood earlier, with a digest of the rest."""
    cleaned = repeats.remove_repeats(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("remaining", 256).alias("kept_sha256"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = read_corpus(spark, folder, "documents")
    found = language.identify_language(documents, language.fit(documents.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of toxic language in every document, learned from the labels of three quarters of them."""
    documents = read_corpus(spark, folder, "documents")
    model = toxicity.fit(documents, read_corpus(spark, folder, "labels").where(~held_out(4, 2)))
    scored = toxicity.score_severity(documents, model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "severity", "grade", "toxic")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from four fifths of them."""
    documents = read_corpus(spark, folder, "documents")
    scored = lm.score_texts(documents, documents.where(~held_out(5, 1)))
    return scored.select(
        "doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its speakers."""
    return chat.rotate_perspectives(read_corpus(spark, folder, "conversations"))


def remove_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because five documents or more have them, with a digest of the rest."""
    cleaned = lines.drop_shared_lines(read_corpus(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("remaining", 256).alias("kept_sha256"))
