"""Document quality from word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and its meaning is the sum of the vectors of the words around it.  Besides
the word itself, its first and last characters have such a vector, which covers
words never seen in training and tells capitals, symbols and markup apart.  A
document is the mean of its words' vectors plus the share of words that repeat the
one before.  A network with one hidden layer turns that into a probability, which a
temperature fitted on documents kept out of the training makes honest.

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

from staymart.llm.storage import saved
from staymart.llm.words import find_words, mix, text_buffer

#: Labelled documents that the model is fitted on at most.
SAMPLE_DOCUMENTS = 6000
#: Score from which a document counts as good.
GOOD_SCORE = 0.7

BUCKETS = 1 << 14
DIMENSIONS = 24
WINDOW = 2
HIDDEN = 32
EPOCHS = 400
_SLICE = 256


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality for each pooled document."""
        return _sigmoid(_forward(self, (pooled - self.centre) / self.spread)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _forward(model: QualityModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.tanh(_with_one(x) @ model.hidden)
    return inner, _with_one(inner) @ model.output


def index_vectors() -> np.ndarray:
    """The fixed sparse random vector of each word bucket: four entries of 1 or -1."""
    rng = np.random.default_rng(3)
    out = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for _ in range(4):
        out[np.arange(BUCKETS), rng.integers(0, DIMENSIONS, BUCKETS)] = rng.choice([-1, 1], BUCKETS)
    return out


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its bucket, its form's bucket, whether it repeats the one before; and each text's bounds."""
    data, offsets = text_buffer(texts)
    words = find_words(data, offsets)
    word = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    last = words.ends - 1
    ends = data[last].astype(np.uint64) << np.uint64(16) | data[np.maximum(last - 1, words.starts)].astype(np.uint64) << np.uint64(8)
    form = (mix(ends | data[words.starts].astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    repeats = np.zeros(len(word), bool)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats[words.bounds[:-1][words.counts > 0]] = False
    return word, form, repeats, words.bounds


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text: word vectors, form vectors, share of repeated words, and whether it has words."""
    word, form, repeats, bounds = _buckets(texts)
    out = np.zeros((len(bounds) - 1, 2 * DIMENSIONS + 2))
    for i in np.flatnonzero(np.diff(bounds)):
        n = bounds[i + 1] - bounds[i]
        for a in range(bounds[i], bounds[i + 1], 1 << 16):
            part = slice(a, min(a + (1 << 16), bounds[i + 1]))
            out[i, :DIMENSIONS] += np.take(vectors, word[part], axis=0).sum(axis=0)
            out[i, DIMENSIONS:-2] += np.take(vectors, form[part], axis=0).sum(axis=0)
        out[i, -2] = repeats[bounds[i] : bounds[i + 1]].sum()
        out[i] /= n
        out[i, -1] = 1
    return out


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the neighbours' index vectors for each bucket, over one partition."""
    index, sums = index_vectors(), np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for batch in batches:
        word, form, _, bounds = _buckets(batch["text"])
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for step in range(1, WINDOW + 1):
            near = text[step:] == text[:-step]
            left, right = np.flatnonzero(near), np.flatnonzero(near) + step
            for target, source in ((left, right), (right, left)):
                for own in (word, form):
                    order = np.argsort(own[target], kind="stable")
                    keys = own[target][order]
                    if len(keys):
                        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                        sums[keys[first]] += np.add.reduceat(index[word[source][order]], first, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])


def _train(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the network by gradient steps on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(5)
    kept_out = np.arange(len(labels)) % 5 == 4
    centre, spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    model = QualityModel(
        vectors, centre, spread, rng.normal(0, 0.2, (pooled.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1), 1.0
    )
    x, y = (pooled - centre) / spread, labels.astype(float)
    tx, ty = (x[~kept_out], y[~kept_out]) if (~kept_out).any() else (x, y)
    state = [np.zeros_like(w) for w in (model.hidden, model.hidden, model.output, model.output)]
    for step in range(1, EPOCHS + 1):
        inner, logit = _forward(model, tx)
        error = (_sigmoid(logit) - ty) / len(ty)
        back = np.outer(error, model.output[:-1]) * (1 - inner**2)
        for k, (weights, slope) in enumerate(
            ((model.hidden, _with_one(tx).T @ back), (model.output, _with_one(inner).T @ error))
        ):
            slope = slope + 1e-5 * weights
            first, second = state[2 * k], state[2 * k + 1]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    if kept_out.any():
        logit = _forward(model, x[kept_out])[1]
        choices = np.geomspace(0.5, 8, 40)
        loss = [-np.log(np.where(y[kept_out] == 1, p, 1 - p) + 1e-9).mean() for p in (_sigmoid(logit / t) for t in choices)]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def fit(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit a model on documents (doc_id, text) with labels (doc_id, quality: 1 good, 0 bad).

    Rows without a text or a label are not used; without any labelled row every
    document scores the same.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    # All tasks look for the sample; what they find is small, and is then read in a few.
    few = saved(sample.select("text", "quality")).coalesce(8)
    sums = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for row in few.select("text").mapInArrow(_contexts, "sums binary").toLocalIterator():
        sums += np.frombuffer(row.sums, np.float32).reshape(sums.shape)
    vectors = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-6)

    def pooled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pool(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows)), batch["quality"]], ["pooled", "quality"])

    rows = few.mapInArrow(pooled, "pooled array<double>, quality int").toArrow().to_pandas()
    if rows.empty:
        width = 2 * DIMENSIONS + 2
        return QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width + 1, HIDDEN)), np.zeros(HIDDEN + 1), 1.0)
    return _train(vectors, np.stack(rows["pooled"]), rows["quality"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every document (doc_id, text) over its whole text.

    Returns doc_id, score (0 to 1, higher is better) and predicted (1 from
    ``GOOD_SCORE`` on, else 0).  Null, empty and blank texts are scored as texts
    without words.
    """

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                score = model.score(pool(part["text"], model.vectors))
                good = (score >= GOOD_SCORE).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score), pa.array(good)], ["doc_id", "score", "predicted"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scored, "doc_id long, score double, predicted int")


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents whose score reaches ``GOOD_SCORE``, with all their columns."""

    def good(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                yield part.filter(pa.array(model.score(pool(part["text"], model.vectors)) >= GOOD_SCORE))

    return documents.mapInArrow(good, documents.schema)
