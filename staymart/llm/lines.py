"""Removal of lines that many documents share: menus, licences, disclaimers.

1. Every task notes which hashes of lines its documents have once, and which in two
   documents or more, as bits of two Bloom filters.  Merging the tasks' filters gives the
   filter of lines that the corpus has twice.  It may name a line too many, never one too few.
2. Only lines in that filter leave their task, as a SHA-256 digest with the document's id.
   They are counted exactly, and the document that keeps each line is chosen.
3. The lines to drop are joined to their documents and cut out.

The filters take two bits or more for each line that the corpus can have, up to
``FILTER_BITS``.  A corpus too large for that sends more lines to the exact count; the
result is the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.storage import saved

#: The largest filter: 64 MB, which is also the most that goes to the driver and to each task.
FILTER_BITS = 1 << 29
#: Bits of a filter that are merged in one group.
SEGMENT_BITS = 1 << 20
#: Line hashes that a task holds before it passes their bits on.
HELD_HASHES = 1 << 21
_SPACE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What lines are compared by: the line without outer white space, letters A-Z as a-z."""
    return line.strip(_SPACE).lower()


def long_keys(text: bytes, min_chars: int) -> set[bytes]:
    """The different keys of a text's lines that have ``min_chars`` characters or more."""
    keys = {line_key(line) for line in text.split(b"\n") if len(line) >= min_chars}
    return {k for k in keys if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars)}


def filter_bits(text_bytes: int, min_chars: int) -> int:
    """A power of two with at least two bits for every long line that so much text can have."""
    lines = text_bytes // (min_chars + 1) + 1
    return min(max(SEGMENT_BITS, 1 << (2 * lines - 1).bit_length()), FILTER_BITS)


def probes(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a filter."""
    mask = np.uint64(bits - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]


def _note_lines(min_chars: int, bits: int):
    def places(hashes: np.ndarray) -> np.ndarray:
        return np.unique(np.concatenate(probes(hashes, bits)))

    def segments(held: list[int]) -> pa.RecordBatch:
        hashes, documents = np.unique(np.array(held, np.uint64), return_counts=True)
        once, twice = places(hashes), places(hashes[documents > 1])
        edges = np.arange(0, bits + 1, SEGMENT_BITS, dtype=np.uint64)
        a, b = np.searchsorted(once, edges), np.searchsorted(twice, edges)
        used = np.flatnonzero(np.diff(a))
        within = np.uint64(SEGMENT_BITS - 1)
        cut = [[(x & within).astype(np.uint32)[c[i] : c[i + 1]].tobytes() for i in used] for x, c in ((once, a), (twice, b))]
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in cut)], names=["segment", "once", "twice"]
        )

    def note(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []
        for batch in batches:
            for text in _texts(batch):
                held += map(xxhash.xxh3_64_intdigest, long_keys(text, min_chars))
                if len(held) >= HELD_HASHES:
                    yield segments(held)
                    held = []
        if held:
            yield segments(held)

    return note


def _merge_segment(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one segment of all tasks' filters; what two tasks have once the corpus has twice."""
    once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
    for batch in batches:
        for first, second in zip(batch["once"], batch["twice"], strict=True):
            seen = np.frombuffer(first.as_py(), np.uint32)
            twice[seen[once[seen]]] = True
            once[seen] = True
            twice[np.frombuffer(second.as_py(), np.uint32)] = True
    bits = zlib.compress(np.packbits(twice, bitorder="little").tobytes(), 1)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([bits], pa.binary())], names=["segment", "bits"])


def _suspects(min_chars: int, bits: int, merged):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.zeros(bits // 8, np.uint8)
        size = SEGMENT_BITS // 8
        for segment, packed in merged.value:
            repeated[segment * size : (segment + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)

        def has(place: np.ndarray) -> np.ndarray:
            return (repeated[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

        for batch in batches:
            for row, text in enumerate(_texts(batch)):
                keys = list(long_keys(text, min_chars))
                first, second = probes(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)), bits)
                found = [hashlib.sha256(keys[i]).digest() for i in np.flatnonzero(has(first) & has(second))]
                if found:
                    ids = batch["doc_id"].take(pa.array([row] * len(found)))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], names=["doc_id", "key"])

    return find


def suspected_repeats(texts: DataFrame, min_chars: int) -> DataFrame:
    """Documents (doc_id) with digests (key) of those lines that another document may have too."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = filter_bits(size, min_chars)
    noted = texts.select("text").mapInArrow(_note_lines(min_chars, bits), "segment int, once binary, twice binary")
    merged = noted.groupBy("segment").applyInArrow(_merge_segment, "segment int, bits binary")
    repeated = spark.sparkContext.broadcast([(r.segment, bytes(r.bits)) for r in merged.collect()])
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return saved(texts.mapInArrow(_suspects(min_chars, bits, repeated), f"doc_id {id_type}, key binary"))


def _cut(min_chars: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, dropped, remaining = [], [], []
            for text, keys in zip(_texts(batch), batch["drop"].to_pylist(), strict=True):
                lines.append(text.count(b"\n") + 1)
                if keys:
                    drop = set(keys)
                    kept = [
                        line
                        for line in text.split(b"\n")
                        if len(line) < min_chars or hashlib.sha256(line_key(line)).digest() not in drop
                    ]
                    text = b"\n".join(kept)
                    dropped.append(lines[-1] - len(kept))
                else:
                    dropped.append(0)
                remaining.append(text)
            columns = [batch["doc_id"], pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
            columns.append(pa.array(remaining, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "remaining"])

    return cut


def drop_shared_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Cut lines that ``min_documents`` documents or more share; the one with the largest doc_id keeps them.

    Lines end at ``\\n`` and are compared without outer white space and with A-Z as a-z.
    Lines of fewer than ``min_chars`` characters always stay.  A null text is one empty
    line.  Rows with equal doc_id count as one document when lines are counted, and so do
    rows without a doc_id, which come before all others.  Every input row gives one row;
    columns other than doc_id and text are ignored.

    Returns doc_id, n_lines, n_dropped and remaining (the text that is left).
    """
    texts = documents.select("doc_id", "text")
    suspects = suspected_repeats(texts, min_chars)
    counted = suspects.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
    # A line that very many documents share makes a large partition of the join below.  Adaptive execution
    # splits it, as long as both sides are plain tables.
    shared = saved(counted.where(F.col("n") >= min_documents).select("key", "keeper"))
    lost = suspects.join(shared.hint("merge"), "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    drops = lost.groupBy(F.col("doc_id").alias("from")).agg(F.collect_set("key").alias("drop"))
    joined = texts.join(drops.hint("merge"), F.col("doc_id").eqNullSafe(F.col("from")), "left")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_lines long, n_dropped long, remaining string"
    return joined.select("doc_id", "text", "drop").mapInArrow(_cut(min_chars), schema)
