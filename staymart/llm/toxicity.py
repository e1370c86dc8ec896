"""Severity of toxic language by ordinal regression.

A text's features are its words and their first letters, which stand for a word's other
forms.  Only telling features are used: those that stand in toxic documents too often
for chance.  Labels only say toxic or not, so the toxic training documents are first
graded by the number of telling features in them.  Grades are 0 (not toxic) and 1 to 3 (a
third of the toxic documents each).

A cumulative-link model then gives each feature one weight, shared by ordered thresholds:
the chance of a grade above k is the logistic function of the text's weight less
threshold k.  The reported severity is the expected grade.

The model is fitted on a bounded sample of labelled documents, the ones with the
smallest hashes of their ids; every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.words import find_words, lowered, mix, text_buffer

SAMPLE_DOCUMENTS = 8000
GRADES = 3
#: Log-likelihood ratio from which a feature is telling; chance gives one in half a million.
TELLING = 22.0
#: Lengths in bytes of the word beginnings that are features.
BEGINNINGS = (4, 6, 8)

BUCKETS = 1 << 24
STEPS = 600
PENALTY = 0.02
_SLICE = 512


@dataclass
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_chances(self, texts: pa.Array) -> np.ndarray:
        """Chance of a grade of at least 1, 2, ... for each text."""
        text, feature = text_features(texts)
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        weight = np.where(self.features[at] == feature, self.weights[at], 0)
        total = np.bincount(text, weight, len(texts))
        return _logistic(total[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features as (text, feature); punctuation parts words and A-Z count as a-z."""
    data, offsets = text_buffer(texts)
    data = lowered(data)
    wordlike = (data - np.uint8(0x61) < 26) | (data - np.uint8(0x30) < 10) | (data >= 0x80)
    words = find_words(np.where(wordlike, data, np.uint8(0x20)), offsets)
    text = np.repeat(np.arange(len(texts)), words.counts)
    begun = np.zeros(len(text), np.uint64)
    kinds = [words.hashes]
    for k in range(max(BEGINNINGS)):
        at = words.starts + k
        inside = at < words.ends
        begun[inside] = begun[inside] * np.uint64(0x100000001B3) + data[at[inside]]
        if k + 1 in BEGINNINGS:
            kinds.append(mix(begun + np.uint64(k)))
    feature = (np.concatenate(kinds) % np.uint64(BUCKETS)).astype(np.int64)
    keys = np.unique(np.tile(text, len(kinds)) * BUCKETS + feature)
    return keys // BUCKETS, keys % BUCKETS


def telling_features(in_toxic: np.ndarray, present: np.ndarray, toxic: int, total: int) -> np.ndarray:
    """Features that stand in toxic documents more often than chance explains."""
    part = lambda n, expected: n * np.log(np.maximum(n, 1e-9) / np.maximum(expected, 1e-9))
    share = toxic / max(total, 1)
    ratio = 2 * (part(in_toxic, present * share) + part(present - in_toxic, present * (1 - share)))
    return (ratio > TELLING) & (in_toxic > present * share)


def grade(text: np.ndarray, telling: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades of the training texts by the number of different telling features in them."""
    found = np.bincount(text, telling, len(toxic))
    edges = np.quantile(found[toxic == 1], np.arange(1, GRADES) / GRADES) if toxic.any() else np.zeros(GRADES - 1)
    return np.where(toxic == 1, 1 + np.searchsorted(edges, found), 0)


def _train(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> SeverityModel:
    vocabulary, column, present = np.unique(feature, return_inverse=True, return_counts=True)
    in_toxic = np.bincount(column, toxic[text], len(vocabulary))
    used = telling_features(in_toxic, present, int(toxic.sum()), len(toxic))
    grades = grade(text, used[column], toxic)

    keep = used[column]
    column, text = (np.cumsum(used) - 1)[column[keep]], text[keep]
    weights = np.zeros(int(used.sum()) + 1)  # one more, so that an empty sample works too
    thresholds = np.arange(1.0, GRADES + 1)
    above = (grades[:, None] >= np.arange(1, GRADES + 1)).astype(float)
    # Gradient steps with momentum, scaled by each parameter's recent gradients.
    first, second = np.zeros(len(weights) + GRADES), np.zeros(len(weights) + GRADES)
    for step in range(1, STEPS + 1):
        error = _logistic(np.bincount(text, weights[column], len(toxic))[:, None] - thresholds) - above
        slope = np.bincount(column, error.sum(axis=1)[text], len(weights)) + PENALTY * weights
        slope = np.concatenate([slope, -error.sum(axis=0)])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights = np.maximum(weights - move[: len(weights)], 0)  # a telling feature never lowers the severity
        thresholds = np.sort(thresholds - move[len(weights) :])
    return SeverityModel(np.append(vocabulary[used], BUCKETS), weights, thresholds)


def fit(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> SeverityModel:
    """Fit a model on documents (doc_id, text) with labels (doc_id, toxic: 1 or 0)."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                text, feature = text_features(part["text"])
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                listed = pa.ListArray.from_arrays(ends, feature.astype(np.int32))
                yield pa.RecordBatch.from_arrays([part["toxic"], listed], ["toxic", "features"])

    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("text", "toxic").mapInArrow(counted, "toxic int, features array<int>").toArrow()
    if not len(rows):
        return _train(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int))
    listed = rows["features"].combine_chunks()
    text = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
    return _train(text, listed.flatten().to_numpy().astype(np.int64), rows["toxic"].to_numpy().astype(int))


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every document (doc_id, text) over its whole text.

    Returns doc_id, severity (expected grade, 0 to 3), grade (the likeliest one) and toxic
    (a grade above 0 is likelier than not).  Null and empty texts have no words.
    """

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                above = model.grade_chances(part["text"])
                each = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]), axis=1)
                columns = [pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "severity", "grade", "toxic"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scored, "doc_id long, severity double, grade int, toxic boolean")
