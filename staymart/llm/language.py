"""Language identification with a string kernel.

Two texts are as similar as the sets of character sequences they share: runs of one,
two and three bytes, by presence and not by count, and scaled so that a text has
similarity 1 with itself.  A few hundred landmark texts span the kernel's space
(Nystroem's method), and ridge regression in it separates each language from the rest.
A batch of texts is scored by matrix products of its presence rows.

The model is fitted on a bounded sample, in each language the documents with the smallest
hashes of their ids.  Rare languages give all their documents and common ones share the
rest of the sample, so every language is learned however large the corpus is.  Every
document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.words import lowered, text_buffer

SAMPLE_DOCUMENTS = 3000
#: Documents that a language gives at least, if it has them, however many languages there are.
LEAST_DOCUMENTS = 20
LANDMARKS = 300
RIDGE = 1e-2
#: The answer for a text without letters.
UNKNOWN = "und"

SEQUENCES = 8192
_ORDERS = (1, 2, 3)
_SLICE = 256
_PIECE = 1 << 16


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Share of each language in the regression's answer for each presence row."""
        answer = np.clip(kernel(present, self.landmarks) @ self.weights, 1e-6, None)
        return answer / answer.sum(axis=1, keepdims=True)


def presence(texts: pa.Array) -> np.ndarray:
    """Which character sequences each text has, as rows of 0 and 1."""
    data, offsets = text_buffer(texts)
    rows = np.zeros((len(offsets) - 1, SEQUENCES), np.float32)
    for i in np.flatnonzero(np.diff(offsets)):
        for a in range(offsets[i], offsets[i + 1], _PIECE):
            piece = lowered(data[a : min(a + _PIECE + max(_ORDERS) - 1, offsets[i + 1])]).astype(np.uint32)
            key = np.zeros(len(piece), np.uint32)
            for order in _ORDERS:
                key = key[: len(piece) - order + 1] << np.uint32(8) | piece[order - 1 :]
                if len(key):
                    rows[i, (key + np.uint32(order)) * np.uint32(2654435761) >> np.uint32(19)] = 1
    return rows


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared sequences of each pair of rows, scaled by the rows' own counts."""
    size = lambda x: np.sqrt(np.maximum(x.sum(axis=1), 1))
    return (a @ b.T) / size(a)[:, None] / size(b)[None, :]


def has_letter(texts: pa.Array) -> np.ndarray:
    """True for texts with a letter of any script."""
    data, offsets = text_buffer(texts)
    plain = np.concatenate([[0], np.cumsum((data | 0x20) - np.uint8(0x61) < 26)])
    found = plain[offsets[1:]] > plain[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def fair_share(counts: list[int], total: int) -> int:
    """The most that each may give so that all together give no more than ``total``."""
    left = total
    for i, n in enumerate(sorted(counts)):
        share = left // (len(counts) - i)
        if n > share:
            return share
        left -= n
    return max(counts, default=0)


def draw_sample(usable: DataFrame, sample_documents: int) -> DataFrame:
    """The chosen documents (doc_id, lang) of each language."""
    counts = usable.groupBy("lang").agg(F.count("*").alias("n")).toArrow().to_pandas()
    share = max(fair_share(counts["n"].tolist(), sample_documents), LEAST_DOCUMENTS)
    sizes = usable.sparkSession.createDataFrame(counts.values.tolist(), "lang string, n long")
    # Of a common language only a few times its share is ranked.
    few = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < 4 * share)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return few.select("doc_id", "lang", rank.alias("rank")).where(F.col("rank") <= share).select("doc_id", "lang").distinct()


def fit(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Fit a model on documents (doc_id, text, lang); None when none has both a text and a language."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                bits = np.packbits(presence(part["text"]).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array([b.tobytes() for b in bits], pa.binary())], ["lang", "bits"])

    usable = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = usable.join(F.broadcast(draw_sample(usable, sample_documents)), ["doc_id", "lang"]).select("text", "lang")
    rows = sample.mapInArrow(packed, "lang string, bits binary").toArrow().to_pandas().sort_values(["lang", "bits"])
    if rows.empty:
        return None
    present = np.unpackbits(np.stack([np.frombuffer(b, np.uint8) for b in rows["bits"]]), axis=1).astype(np.float32)
    languages = sorted(rows["lang"].unique())
    truth = (rows["lang"].to_numpy()[:, None] == np.array(languages)[None, :]).astype(float)

    landmarks = present[np.random.default_rng(11).permutation(len(present))[:LANDMARKS]]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    useful = values > 1e-6 * values.max()
    basis = vectors[:, useful] / np.sqrt(values[useful])
    features = kernel(present, landmarks) @ basis
    balance = 1 / truth.sum(axis=0)[truth.argmax(axis=1)]
    weighted = features * (balance * len(truth) / len(languages))[:, None]
    solved = np.linalg.solve(features.T @ weighted + RIDGE * np.eye(features.shape[1]), weighted.T @ truth)
    return LanguageModel(languages, landmarks, basis @ solved)


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every document (doc_id, text).

    Returns doc_id, lang_pred and score (0 to 1).  A null text or one without any
    letter is ``UNKNOWN`` with score 0, and so is every text without a model.
    """

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                known = has_letter(part["text"]) if model else np.zeros(part.num_rows, bool)
                names, best = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if model:
                    scores = model.scores(presence(part["text"]))
                    names[known] = np.array(model.languages, object)[scores.argmax(axis=1)][known]
                    best[known] = scores.max(axis=1)[known]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(identified, "doc_id long, lang_pred string, score double")
