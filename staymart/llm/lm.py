"""Log probabilities of texts under a hashed maximum-entropy language model.

The probability of a token is that of its class given the words before it, times its
share of the class.  Each very frequent word is a class of its own; other frequent
words are classed by their last letters, and all rarer words, known or not, share one
class.  Shares come from exact token counts over the whole training corpus.

Within the class of rarer words, every word pair of the training corpus is a feature of
its own, so what the model knows grows with the corpus.  With an exponential prior the
best weights follow from the pairs' counts, each less a fixed discount.  They form a
partitioned table, which scoring joins by the pair.

The class model is a softmax over hashed features: the word before, the last two words,
and the word before that one on its own (a skip).  Every partition of the training
documents improves its own copy of the weights by gradient steps, and the mean of all
copies, weighted by their tokens, is the model.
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

#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 1 << 17
CLASSES = 64
OWN_CLASS = 44
FEATURES = 1 << 13
PACE = 0.1
#: Groups that rarer words fall into as the first word of a pair; frequent words stand for themselves.
CONTEXTS = 1 << 17
#: Taken off the count of each pair, as the prior asks.
DISCOUNT = 0.75
_END, _RARE = CLASSES - 1, CLASSES - 2
_FORMS = _RARE - OWN_CLASS
_SLICE = 256
_STEP = 1 << 12
#: Stands for the end of a text among word hashes.
END_HASH = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Tokens:
    """The tokens of several texts; every text ends with ``END_HASH``."""

    hashes: np.ndarray
    forms: np.ndarray
    text: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    data, offsets = text_buffer(texts)
    words = find_words(data, offsets, lower=True)
    last = words.ends - 1
    letters = (data[last] | 0x20).astype(np.uint64) << np.uint64(8) | data[np.maximum(last - 1, words.starts)] | np.uint64(0x20)
    at = words.bounds[1:]
    hashes = np.insert(words.hashes, at, END_HASH)
    forms = np.insert((mix(letters) % np.uint64(_FORMS)).astype(np.int64), at, 0)
    return Tokens(hashes, forms, np.repeat(np.arange(len(at)), words.counts + 1))


@dataclass
class Vocabulary:
    """Sorted hashes of the most frequent tokens, their counts and classes, and the corpus's totals."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    class_share: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among the frequent) and class of each token."""
        at = np.minimum(np.searchsorted(self.hashes, tokens.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == tokens.hashes
        classes = np.where(self.classes[at] < 0, OWN_CLASS + tokens.forms, self.classes[at])
        return np.where(known, self.counts[at], -1), np.where(known, classes, _RARE)

    def words_before(self, tokens: Tokens, chosen: np.ndarray) -> np.ndarray:
        """The place of the word before each chosen token: its own if frequent, else that of its group."""
        places = np.flatnonzero(chosen)
        before = np.where(places > 0, tokens.hashes[places - 1], END_HASH)
        at = np.minimum(np.searchsorted(self.hashes, before), len(self.hashes) - 1)
        group = len(self.hashes) + (mix(before) % np.uint64(CONTEXTS)).astype(np.int64)
        return np.where(self.hashes[at] == before, at, group).astype(np.int32)


def features_of(tokens: Tokens) -> np.ndarray:
    """The three feature rows of each token, from the tokens before it in its text."""
    before = np.concatenate([[END_HASH, END_HASH], tokens.hashes[:-1]])
    one, two = before[1:], before[:-1].copy()
    two[one == END_HASH] = END_HASH  # nothing reaches into the text before
    rows = [mix(one), mix(one * np.uint64(3) + two), mix(two + np.uint64(1))]
    return np.stack([(r % np.uint64(FEATURES)).astype(np.int64) + k * FEATURES for k, r in enumerate(rows)])


def class_chances(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probability of each class for each token."""
    chances = np.take(weights, features[0], axis=0)
    for row in features[1:]:
        chances += np.take(weights, row, axis=0)
    chances += bias
    chances -= chances.max(axis=1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=1, keepdims=True)
    return chances


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 4 * _SLICE) for i in range(0, batch.num_rows, 4 * _SLICE)):
            tokens = tokens_of(part["text"])
            hashes, first, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
            columns = [pa.array(hashes.view(np.int64)), pa.array(tokens.forms[first].astype(np.int32)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "form", "n"])


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct combination of keys, in order, and how many times it occurs."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)
    return *(k[first] for k in keys), np.diff(np.append(first, len(order))).astype(np.int32)


def _count_pairs(vocabulary: Vocabulary):
    """Count the pairs of a word and the rarer word after it."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4 * _SLICE) for i in range(0, batch.num_rows, 4 * _SLICE)):
                tokens = tokens_of(part["text"])
                rare = vocabulary.look_up(tokens)[0] < 0
                word, before, n = _runs(tokens.hashes[rare], vocabulary.words_before(tokens, rare))
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(before), pa.array(n)], ["word", "before", "n"])

    return counted


def group_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the rows of each group; ``first`` has the groups' first rows.

    Most groups have a few rows.  Their second rows are added all at once, then their third
    and so on, which takes a fraction of the time of ``np.add.reduceat``.
    """
    sizes = np.diff(np.append(first, len(values)))
    sums = values[first]
    for group in np.flatnonzero(sizes > 8):
        sums[group] = values[first[group] : first[group] + sizes[group]].sum(axis=0)
    for k in range(1, 8):
        group = np.flatnonzero((sizes > k) & (sizes <= 8))
        sums[group] += values[first[group] + k]
    return sums


def _gradient_steps(vocabulary: Vocabulary):
    def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((3 * FEATURES, CLASSES), np.float32)
        pace = np.full(3 * FEATURES, 1e-3, np.float32)
        bias = np.log(vocabulary.class_share).astype(np.float32)
        seen = 0
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                tokens = tokens_of(part["text"])
                features, (_, classes) = features_of(tokens), vocabulary.look_up(tokens)
                seen += len(classes)
                for s in range(0, len(classes), _STEP):
                    rows, truth = features[:, s : s + _STEP], classes[s : s + _STEP]
                    error = class_chances(weights, bias, rows)
                    error[np.arange(len(truth)), truth] -= 1
                    for row in rows:
                        order = np.argsort((row % FEATURES).astype(np.uint16), kind="stable")
                        first = np.flatnonzero(np.append(True, np.diff(row[order]) > 0))
                        slope = group_sums(error[order], first)
                        at = row[order][first]
                        pace[at] += np.einsum("ij,ij->i", slope, slope) / CLASSES
                        weights[at] -= PACE * slope / np.sqrt(pace[at])[:, None]
        for s in range(0, len(weights), 512):
            columns = [pa.array([s]), pa.array([seen]), pa.array([weights[s : s + 512].tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["rows", "tokens", "weights"])

    return trained


def _mean(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one block of weights over all partitions, taken as they arrive."""
    total, seen = np.zeros(512 * CLASSES), 0
    for batch in parts:
        for n, raw in zip(batch["tokens"].to_pylist(), batch["weights"].to_pylist()):
            total += n * np.frombuffer(raw, np.float32)
            seen += n
    mean = (total / max(seen, 1)).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([mean.tobytes()], pa.binary())], ["rows", "weights"])


def _score(vocabulary: Vocabulary, weights: np.ndarray):
    scale = vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)
    share, bias = np.log10(vocabulary.class_share), np.log(vocabulary.class_share).astype(np.float32)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                tokens = tokens_of(part["text"])
                counts, classes = vocabulary.look_up(tokens)
                features, gain = features_of(tokens), np.zeros(len(classes))
                for s in range(0, len(classes), _STEP):
                    chances, own = class_chances(weights, bias, features[:, s : s + _STEP]), classes[s : s + _STEP]
                    gain[s : s + _STEP] = np.log10(np.maximum(chances[np.arange(len(own)), own], 1e-30)) - share[own]
                frequent = counts >= 0
                base = np.where(frequent, np.log10((np.maximum(counts, 0) + 0.5) / scale), 0)
                total = lambda x, n=part.num_rows, text=tokens.text: np.bincount(text, x, n)
                # Tokens that are not among the frequent and the words before them, with their number in each text.
                rare = ~frequent
                text, word, before, times = _runs(tokens.text[rare], tokens.hashes[rare], vocabulary.words_before(tokens, rare))
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                listed = lambda x, e=ends: pa.ListArray.from_arrays(e, x)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(total(np.ones(len(classes))).astype(np.int64)),
                        pa.array(total(frequent).astype(np.int64)),
                        pa.array(total(base)),
                        pa.array(total(gain)),
                        listed(word.view(np.int64)),
                        listed(before),
                        listed(times),
                    ],
                    ["doc_id", "n_tokens", "n_frequent", "base", "gain", "word", "before", "times"],
                )

    return scored


def fit(counts: DataFrame, training: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Vocabulary and class weights from all training texts and their token counts (word, form, n)."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().to_pandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    n, forms = top["n"].to_numpy(np.int64), top["form"].to_numpy(np.int64)
    own = np.arange(len(n))
    classes = np.where(own < OWN_CLASS, own, -1)
    classes[hashes == END_HASH] = _END
    if not len(n):
        hashes, n, classes, forms = np.zeros(1, np.uint64), np.full(1, -1), np.full(1, _RARE), np.zeros(1, int)
    mass = np.bincount(np.where(classes < 0, OWN_CLASS + forms, classes), n + 0.5, CLASSES)
    scale = totals.tokens + 0.5 * (totals.distinct + 1)
    mass[_RARE] = scale - np.delete(mass, _RARE).sum()
    order = np.argsort(hashes)
    # An unused class keeps a share too small to matter, so that its logarithm exists.
    vocabulary = Vocabulary(hashes[order], n[order], classes[order], totals.tokens, totals.distinct, np.maximum(mass / scale, 1e-12))

    steps = training.select("text").mapInArrow(_gradient_steps(vocabulary), "rows long, tokens long, weights binary")
    weights = np.zeros((3 * FEATURES, CLASSES), np.float32)
    for row in steps.groupBy("rows").applyInArrow(_mean, "rows long, weights binary").toLocalIterator():
        weights[row["rows"] : row["rows"] + 512] = np.frombuffer(row["weights"], np.float32).reshape(-1, CLASSES)
    return vocabulary, weights


def pair_weights(counts: DataFrame, training: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, DataFrame]:
    """What the word before tells about a rarer word, as changes of its log10 probability.

    Returns the pairs' weights (word, before, pair_gain) and, for words that never followed
    the one before, what the pairs leave to them (before, other_gain).  The second table
    has at most ``FREQUENT_WORDS + CONTEXTS`` rows.
    """
    mass = float(vocabulary.class_share[_RARE] * (vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    found = training.select("text").mapInArrow(_count_pairs(vocabulary), "word long, before int, n int")
    found = found.groupBy("word", "before").agg(F.sum("n").alias("n"))
    share = counts.select("word", ((F.col("n") + 0.5) / mass).alias("share"))
    pairs = saved(found.join(share.hint("merge"), "word"))
    followed = pairs.groupBy("before").agg(F.sum("n").alias("followed"))
    chance = (F.col("n") - DISCOUNT) / F.col("followed")
    told = pairs.join(F.broadcast(followed), "before").withColumn("chance", chance).where("chance > share")
    left = told.groupBy("before").agg((1 - F.sum("chance")).alias("left"), (1 - F.sum("share")).alias("usual"))
    return (
        told.select("word", "before", F.log10(F.col("chance") / F.col("share")).alias("pair_gain")),
        saved(left.select("before", F.log10(F.col("left") / F.greatest("usual", F.lit(0.5 / mass))).alias("other_gain"))),
    )


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score all documents (doc_id, text) with a model learned from ``training`` (text).

    Words are parted by white space with A-Z as a-z, and each text has one more token for
    its end; a null or blank text is that token alone.  Rows without a doc_id are left out,
    and rows that repeat one are scored together.

    Returns doc_id, n_tokens, n_known (tokens found in training), train_tokens, base_score
    (log10 probability by token counts alone, smoothed by a half) and score (the model's).
    """
    counted = training.select("text").mapInArrow(_count, "word long, form int, n long")
    counts = saved(counted.groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n")))
    vocabulary, weights = fit(counts, training)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    parts = saved(
        texts.mapInArrow(
            _score(vocabulary, weights),
            "doc_id long, n_tokens long, n_frequent long, base double, gain double, word array<long>, before array<int>, times array<int>",
        )
    )
    scale = vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)
    pairs, others = pair_weights(counts, training, vocabulary)
    rare = parts.select("doc_id", F.inline(F.arrays_zip("word", "before", "times")))
    joined = (
        rare.join(pairs.hint("merge"), ["word", "before"], "left")
        .join(counts.select("word", "n").hint("merge"), "word", "left")
        .join(F.broadcast(others), "before", "left")
    )
    chance = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)
    rest = joined.groupBy("doc_id").agg(
        F.sum(F.col("times") * chance).alias("rare_base"),
        F.sum(F.col("times") * F.coalesce("pair_gain", "other_gain", F.lit(0.0))).alias("rare_gain"),
        F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"),
    )
    whole = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_frequent", "base", "gain")))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return whole.join(rest, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))).alias("score"),
    )
