"""Removal of passages that already stood in an earlier document.

Texts are compared as word sequences.  A word is a one-character symbol here, so a
phrase of eight words is a string of eight characters, and a document is a string
with one character per word.

1. Every window of 20 words names one of its phrases, the one with the smallest hash.
   Equal windows name equal phrases, so a window can only recur if its phrase does.
   Phrases named twice or more are the recurring ones.
2. Each document meets its recurring phrases, and an Aho-Corasick automaton compiled
   for every few hundred documents finds all their occurrences in one pass over the
   symbols.  The automata stay small however large the corpus is.
3. The windows around these occurrences are hashed word by word in full.  The earliest
   place of each window stays; all words of its later places are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staymart.llm.storage import saved
from staymart.llm.words import Words, find_words, mix, shingles, text_buffer

WINDOW_WORDS = 20
PHRASE_WORDS = 8
_SPAN = WINDOW_WORDS - PHRASE_WORDS + 1
_SLICE = 512
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def phrase_keys(words: Words) -> np.ndarray:
    """The phrase that starts at each word: its words' symbols as the bytes of one number."""
    symbols = np.concatenate([words.hashes & np.uint64(0xFF), np.zeros(PHRASE_WORDS, np.uint64)])
    keys = np.zeros(len(words.hashes), np.uint64)
    for k in range(PHRASE_WORDS):
        keys |= symbols[k : k + len(keys)] << np.uint64(8 * k)
    return keys


def named_phrases(words: Words, keys: np.ndarray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which words start a phrase that some window names, and which start a window.

    With ``among``, a mask of phrases, only windows that name one of these count.
    """
    total = len(keys)
    named, starts = np.zeros(total, bool), np.zeros(total, bool)
    if total < WINDOW_WORDS:
        return named, starts
    rank = mix(keys)
    least = _sliding(rank, _SPAN, np.minimum)[: total - WINDOW_WORDS + 1]
    end = np.repeat(words.bounds[1:], words.counts)[: len(least)]
    inside = np.arange(len(least)) + WINDOW_WORDS <= end
    if among is not None:
        inside &= _sliding(np.where(among, rank, _NONE), _SPAN, np.minimum)[: len(least)] == least
    starts[: len(least)] = inside
    edge = np.zeros(_SPAN - 1, np.uint64)
    reach = _sliding(np.concatenate([edge, np.where(inside, least, 0), edge]), _SPAN, np.maximum)
    named[: len(reach)] = rank[: len(reach)] == reach
    return named, starts


def _name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that each document's windows name, once each, and how many times they stand there."""
    for batch in batches:
        for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
            words = find_words(*text_buffer(part["text"]))
            keys = phrase_keys(words)
            at = np.flatnonzero(named_phrases(words, keys)[0])
            text = np.searchsorted(words.bounds, at, side="right") - 1
            order = np.lexsort((keys[at], text))
            text, phrase = text[order], keys[at][order]
            first = np.flatnonzero(np.append(True, (np.diff(text) > 0) | (phrase[1:] != phrase[:-1]))[: len(at)])
            times = np.diff(np.append(first, len(at)))
            columns = [part["doc_id"].take(pa.array(text[first])), pa.array(phrase[first].view(np.int64)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "phrase", "times"])


def _locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose phrase recurs: doc_id, first window, full hash of each window."""
    for batch in batches:
        for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for phrase in np.unique(part["phrases"].flatten().to_numpy()):
                automaton.add_word(phrase.tobytes().decode("latin-1"))
            automaton.make_automaton()
            words = find_words(*text_buffer(part["text"]))
            symbols = (words.hashes & np.uint64(0xFF)).astype(np.uint8).tobytes().decode("latin-1")
            found = np.zeros(len(symbols), bool)
            ends = np.fromiter((end for end, _ in automaton.iter(symbols)), np.int64)
            found[ends - PHRASE_WORDS + 1] = True
            windows = np.flatnonzero(named_phrases(words, phrase_keys(words), found)[1])
            hashes, bounds = shingles(words, WINDOW_WORDS)
            text = np.searchsorted(words.bounds, windows, side="right") - 1
            start = windows - words.bounds[text]
            first = np.flatnonzero(np.append(True, (np.diff(windows) > 1) | (np.diff(text) > 0))[: len(windows)])
            lists = pa.ListArray.from_arrays(
                np.append(first, len(windows)).astype(np.int32), hashes[bounds[text] + start].view(np.int64)
            )
            columns = [part["doc_id"].take(pa.array(text[first])), pa.array(start[first]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "windows"])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, _SLICE) for i in range(0, batch.num_rows, _SLICE)):
            sizes, removed, texts = [], [], []
            for text, spans, first in zip(*(part[c].to_pylist() for c in ("text", "spans", "kept"))):
                words = (text or "").encode().split()  # on space and tab to carriage return, nothing else
                sizes.append(len(words))
                if spans:
                    later = np.zeros(len(words) + 1, np.int64)
                    for span in spans:
                        later[span["start"] : span["start"] + span["n"]] = 1
                    later[first or []] = 0
                    covered = np.convolve(later, np.ones(WINDOW_WORDS, np.int64))[: len(words)] > 0
                    words = list(compress(words, ~covered))
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text"], *columns, part["rest"]],
                ["doc_id", "text", "n_words", "n_removed", "remaining", "rest"],
            )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every word that lies in 20 consecutive words found earlier in the corpus.

    ``documents`` has doc_id (long) and text, and may have more columns.  Earlier means
    in a document with a smaller doc_id, or further ahead in the same one.  Words are
    parted by white space and compared unchanged.  Null, empty and short texts lose
    nothing.  Rows that repeat a doc_id stand in the same place, so neither is earlier;
    rows without a doc_id are left out.

    Returns doc_id, text (as it was), n_words, n_removed, remaining (the words left, joined
    by one space) and rest (a struct of the document's other columns).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    # Dealt out by phrase once; the count and the join below both use it.
    named = texts.mapInArrow(_name, "doc_id long, phrase long, times long").repartition("phrase")
    recurring = named.groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1").select("phrase")
    own = named.join(recurring.hint("merge"), "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    runs = saved(
        texts.join(own.hint("merge"), "doc_id").select("doc_id", "text", "phrases").mapInArrow(_locate, "doc_id long, start long, windows array<long>")
    )
    windows = runs.select("doc_id", "start", F.posexplode("windows").alias("at", "window"))
    earliest = windows.groupBy("window").agg(F.min(F.struct("doc_id", (F.col("start") + F.col("at")).cast("int").alias("start"))).alias("first"))
    kept = earliest.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list("first.start").alias("kept"))
    spans = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", F.size("windows").alias("n"))).alias("spans"))
    marked = spans.join(kept, "doc_id", "left")
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    whole = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*(others or [F.lit(True).alias("present")])).alias("rest")
    ).where("doc_id is not null")
    joined = whole.join(marked.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans", "kept", "rest")
    schema = T.StructType(whole.schema.fields[:2]).add("n_words", "long").add("n_removed", "long").add("remaining", "string")
    return joined.mapInArrow(_remove, schema.add(whole.schema["rest"]))
