"""Packing tokenized documents into training sequences of a fixed length.

Every document is cut into full windows and one shorter rest.  The rests are put
together so that hardly any padding remains: combinations of up to three lengths
that fill a window exactly are listed, a non-negative least-squares fit against the
histogram of lengths says how often to repeat each, and what rounding leaves over is
packed greedily, largest first.  Pieces that fill no window in this way are laid end to end
and cut where a sequence is full, so only the last sequence has padding.  All of that works on the histogram, which is never
larger than the window.  The pieces themselves are numbered by length on the
executors and find their place from the resulting plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staymart.llm.storage import saved
from staymart.llm.words import find_words, text_buffer
from staymart.operators.keys import with_dense_key
from staymart.session import maybe_broadcast

WINDOW = 2048
END_ID = 1
#: Third lengths tried for each pair of a length and its most frequent partners.
PARTNERS = 24
FIT_STEPS = 400
#: Encoded words that a worker remembers.
KNOWN_WORDS = 1_000_000
_SLICE = 512


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    Only for tokenizers that treat words parted by white space independently.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(words) > KNOWN_WORDS:
            self._forget()
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        count = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.uint32)])
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and each text's bounds."""
        data, offsets = text_buffer(texts)
        words = find_words(data, offsets)
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        known = np.isin(distinct, self.hashes, assume_unique=True)
        if len(self.hashes) + (~known).sum() > KNOWN_WORDS:
            self._forget()
            known[:] = False
        if (~known).any():
            at = example[~known]
            self._learn(distinct[~known], [data[a:b].tobytes().decode() for a, b in zip(words.starts[at], words.ends[at])])
        place = np.searchsorted(self.hashes, distinct)[which]
        count = self.count[place]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.first[place] - before[:-1], count)]
        return ids, before[words.bounds]


_encoders: dict[str, WordEncoder] = {}


def _encoder(model: str) -> WordEncoder:
    """This worker's encoder for a tokenizer given as its JSON text."""
    if model not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[model] = WordEncoder(Tokenizer.from_str(model))
    return _encoders[model]


def _cut(model: str, window: int):
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
                ids, bounds = _encoder(model).encode(part["text"])
                rows = []
                for doc, a, b in zip(part["doc_id"].to_pylist(), bounds[:-1], bounds[1:]):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(own), window):
                        raw = own[start : start + window].tobytes()
                        rows.append((doc, start, len(raw) // 4, zlib.crc32(raw), len(own), raw))
                columns = list(zip(*rows)) or [()] * 6
                kinds = [*[pa.int64()] * 5, pa.binary()]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return pieces


def combinations(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths that fill a window exactly; 0 stands for no third piece."""
    window = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:window])
    lengths = lengths[lengths > 0]
    frequent = lengths[np.argsort(-histogram[lengths], kind="stable")[:PARTNERS]]
    spread = lengths[np.linspace(0, len(lengths) - 1, min(PARTNERS, len(lengths))).astype(int)] if len(lengths) else lengths
    partners = np.unique(np.concatenate([[0], frequent, spread])).astype(int)
    a, b = (x.ravel() for x in np.meshgrid(lengths, partners, indexing="ij"))
    c = window - a - b
    full = c > 0
    full[full] = histogram[c[full]] > 0
    return np.unique(np.sort(np.stack([a[full], b[full], c[full]], axis=1), axis=1), axis=0)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares by accelerated projected gradients."""
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0
    real = combos > 0
    uses = lambda x: np.bincount(combos.ravel(), (x[:, None] * real).ravel(), size)
    # A step that never overshoots: the largest row sum of the normal equations bounds their norm.
    step = 1 / max(1.0, (uses(np.full(len(combos), 3.0))[combos] * real).sum(axis=1).max(initial=0))
    x = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(FIT_STEPS):
        slope = ((uses(ahead) - target)[combos] * real).sum(axis=1)
        new = np.maximum(ahead - step * slope, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def plan_packing(histogram: np.ndarray) -> tuple[np.ndarray, int]:
    """Where the pieces of each length go.

    ``histogram[n]`` is the number of pieces of length n, up to the window's.
    Returns rows (length, first piece, place, stride), sorted, and the number of sequences.
    The pieces numbered first, first + 1, ... of a length begin ``stride`` tokens apart from
    ``place`` on, all sequences being thought of as one row of tokens.
    """
    left = histogram.astype(np.int64).copy()
    window = len(left) - 1
    next_piece = np.zeros(len(left), np.int64)
    plan: list[tuple[int, int, int, int]] = []
    place = 0

    def take(length: int, repeats: int, at: int, stride: int) -> None:
        plan.append((length, int(next_piece[length]), at, stride))
        next_piece[length] += repeats

    def fill(lengths: list[int], repeats: int) -> None:
        """Fill so many sequences with pieces of these lengths."""
        nonlocal place
        at = place
        for n in lengths:
            take(n, repeats, at, window)
            left[n] -= repeats
            at += n
        place += repeats * window

    if left[window]:
        fill([window], int(left[window]))
    combos = combinations(left)
    if len(combos):
        # Rounding the running sum keeps the total: many small fractions still give whole sequences.
        wanted = np.diff(np.rint(np.cumsum(repeat_counts(left, combos))), prepend=0)
        for k in np.flatnonzero(wanted):
            lengths = [int(n) for n in combos[k] if n]
            most = min(int(left[n]) // lengths.count(n) for n in lengths)
            repeats = min(int(wanted[k]), most)
            if repeats > 0:
                fill(lengths, repeats)
    uncut = np.zeros(len(left), np.int64)
    while left.any():
        lengths, room, free = [], window, left.copy()
        while room:
            fits = np.flatnonzero(free[: room + 1])
            if not len(fits):
                break
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        repeats = min(int(left[n]) // lengths.count(n) for n in lengths)
        if room:
            for n in lengths:
                left[n] -= repeats
                uncut[n] += repeats
        else:
            fill(lengths, repeats)
    for n in np.flatnonzero(uncut):
        take(int(n), int(uncut[n]), place, int(n))
        place += int(n * uncut[n])
    return np.array(sorted(plan), np.int64).reshape(-1, 4), -(-place // window)


def _assign(plan: np.ndarray, numbers_before: np.ndarray, window: int):
    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = int(plan[:, 1].max(initial=0)) + 1
        order = plan[:, 0] * last + plan[:, 1]
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "number"))
            rank = number - 1 - numbers_before[length]
            row = np.searchsorted(order, length * last + np.minimum(rank, last - 1), side="right") - 1
            place = plan[row, 2] + (rank - plan[row, 1]) * plan[row, 3]
            kept = [name for name in batch.schema.names if name != "number"]
            columns = [*(batch[name] for name in kept), pa.array(place // window), pa.array(place % window)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "sequence_id", "offset"])

    return assigned


def _cut_at_ends(pieces: DataFrame, window: int) -> DataFrame:
    """Pieces with their ids that reach over the end of a sequence, each as the two parts it makes."""
    own = F.lit(window) - F.col("offset")
    part = lambda skip, n, sequence, at: F.struct(
        (F.col("start") + skip).alias("start"),
        n.alias("length"),
        F.expr("ids").substr((skip * 4 + 1).cast("int"), (n * 4).cast("int")).alias("ids"),
        sequence.alias("sequence_id"),
        at.alias("offset"),
    )
    none = F.lit(0).cast("long")
    parts = F.array(
        part(none, own, F.col("sequence_id"), F.col("offset")), part(own, F.col("length") - own, F.col("sequence_id") + 1, none)
    )
    return pieces.select("doc_id", "doc_tokens", F.inline(parts)).withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``window`` tokens.

    A document is its ids followed by ``END_ID``; a null, empty or blank text is that
    id alone.  Returns one row per piece: doc_id, start (ids of its document before
    it), length, ids_crc32 (checksum of its ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id, offset (its place in the sequence, without gaps from
    0), and with ``with_ids`` also ids, the piece's ids as such numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = saved(texts.mapInArrow(_cut(model, window), kinds).withColumn("piece", F.monotonically_increasing_id()))
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().toLocalIterator():
        histogram[row["length"]] = row["count"]
    plan, sequences = plan_packing(histogram)
    # The ids stay where they are; only pieces that have to be cut are joined to theirs.
    light, ids = pieces.drop("ids"), pieces.select("piece", "ids")
    numbered = with_dense_key(light, "number", ["length", "doc_id", "start", "piece"])
    before = np.concatenate([[0], np.cumsum(histogram)[:-1]])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in light.schema)
    placed = numbered.mapInArrow(_assign(plan, before, window), f"{fields}, sequence_id long, offset long")
    over = F.col("offset") + F.col("length") > window
    whole = placed.where(~over)
    if with_ids:
        whole = whole.join(ids, "piece")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else []), "sequence_id", "offset"]
    # Each sequence from the first that is filled end to end has one cut at most.
    cuts = sequences - int(plan[plan[:, 3] < window, 2].min(initial=sequences * window)) // window
    cut = _cut_at_ends(ids.join(maybe_broadcast(placed.where(over), cuts), "piece"), window)
    return whole.select(*columns).unionByName(cut.select(*columns))
