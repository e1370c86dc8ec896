"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  Two documents are linked when
their sets overlap by three quarters or more (Jaccard similarity), and linked
documents form a group.

1. Documents with equal sets are merged at once, so exact copies cost nothing
   later, however many there are.
2. Each remaining set gets 128 minima.  They are cut into 32 bands of four; two
   sets that agree on any band are candidates (at a similarity of 0.75 a pair
   is missed with a chance of 5 in a million).  Candidates are only chained
   into clusters here, never listed as pairs.
3. Within a cluster the lowest two bits of each minimum, packed into four
   words, estimate the similarity by counting equal bits, corrected for chance
   agreement.  Pairs that may reach the limit are confirmed on the full sets.

A cluster too large for one task is dealt out over blocks.  A few of its members
visit every block and tie the blocks' groups together.  Then sets that agree on a
band but are in different groups are compared: each band's sets are dealt out as
pairs of blocks, so no task holds more than two blocks and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.components import connected_components
from staymart.llm.groups import whole_groups
from staymart.llm.storage import saved
from staymart.llm.words import find_words, mix, shingles, text_buffer

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
HASHES = BANDS * BAND_ROWS
#: Bits kept of each minimum.
KEPT_BITS = 2
#: An estimate this far below the limit rules a pair out: over five standard deviations.
ESTIMATE_MARGIN = 0.25
#: Members of a cluster that are compared in one task.
BLOCK_DOCUMENTS = 1024
#: Members of a split cluster that visit all of its blocks in the first pass.
VISITORS = 16

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after another, and each text's bounds."""
    data, offsets = text_buffer(texts)
    hashes, bounds = shingles(find_words(data, offsets, lower=True), SHINGLE_WORDS)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, document))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.searchsorted(document[new], np.arange(len(bounds)))


def minima(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each set under each hash function; the sets must not be empty."""
    out = np.empty((len(bounds) - 1, HASHES), np.uint32)
    short = (sets >> np.uint64(32)).astype(np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], bounds[:-1])
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(least), 1), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys ^ least[:, k::BAND_ROWS].astype(np.uint64))
    return keys.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, packed: row i is the signature of set i."""
    low = (mix(least.astype(np.uint64)) & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
    planes = [np.packbits((low >> b) & 1, axis=1).view(np.uint64) for b in range(KEPT_BITS)]
    return np.stack(planes, axis=2)


def estimated_similarity(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to others: the share of equal values without those equal by chance."""
    differ = np.bitwise_or.reduce(signature ^ others, axis=-1)
    equal = 1 - np.bitwise_count(differ).sum(axis=-1) / HASHES
    chance = 0.5**KEPT_BITS
    return (equal - chance) / (1 - chance)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest and band keys of each document."""
    for batch in batches:
        for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
            sets, bounds = shingle_sets(part["text"])
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            digest = np.zeros((len(sizes), 2), np.uint64)
            keys = pa.nulls(len(sizes), pa.list_(pa.int64()))
            if len(full):
                starts = np.append(bounds[:-1][full], bounds[-1])
                digest[full, 0] = np.add.reduceat(sets, starts[:-1])
                digest[full, 1] = np.add.reduceat(mix(sets), starts[:-1])
                ends = np.zeros(len(sizes) + 1, np.int32)
                np.cumsum((sizes > 0) * BANDS, out=ends[1:])
                keys = pa.ListArray.from_arrays(ends, band_keys(minima(sets, starts)).ravel())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), *(pa.array(digest[:, k].view(np.int64)) for k in (0, 1)), keys],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
            )


def _sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle set and packed signature of each document."""
    for batch in batches:
        for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
            sets, bounds = shingle_sets(part["text"])
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            bounds = np.append(bounds[:-1][full], bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    *(part[c].take(pa.array(full)) for c in ("doc_id", "cluster", "members")),
                    pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    pa.array([s.tobytes() for s in packed_bits(minima(sets, bounds))], pa.binary()),
                ],
                ["doc_id", "cluster", "members", "shingles", "signature"],
            )


def linked_pairs(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets of different groups, as many as it takes to join all that belong together."""
    groups = np.unique(groups, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = owner[np.argsort(number, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(number))])
    at = np.concatenate([[0], np.cumsum(sizes)])
    links = []
    for i in range(1, len(sets)):
        likely = estimated_similarity(signatures[i], signatures[:i]) >= MIN_SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
        if not (likely & (groups[:i] != groups[i])).any():
            continue
        own = number[at[i] : at[i + 1]]
        runs = first[own + 1] - first[own]
        where = np.arange(runs.sum()) + np.repeat(first[own] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
        shared = np.bincount(holders[where], minlength=len(sets))[:i]
        linked = likely & (100 * shared >= MIN_SIMILARITY_PERCENT * (sizes[:i] + sizes[i] - shared))
        for j in np.flatnonzero(linked):
            if groups[j] != groups[i]:
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def _link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "bucket", "low", "high"):
        groups = table["component"].to_numpy()
        shingle_bytes, signature_bytes = table["shingles"].to_pylist(), table["signature"].to_pylist()
        links = []
        for a, b in zip(bounds, bounds[1:]):
            sets = [np.frombuffer(x, np.uint64) for x in shingle_bytes[a:b]]
            signatures = np.frombuffer(b"".join(signature_bytes[a:b]), np.uint64).reshape(b - a, -1, KEPT_BITS)
            links += linked_pairs(groups[a:b], groups[a:b], sets, signatures)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"]
        )


def _links_in_blocks(members: DataFrame) -> DataFrame:
    """Confirmed links among the rows of each (bucket, low, high), as pairs of their components."""
    keys = ["bucket", "low", "high"]
    dealt = members.select(*keys, "component", "shingles", "signature").repartition(*keys)
    return dealt.sortWithinPartitions(*keys).mapInArrow(_link, "u long, v long")


def pairs_of_blocks(placed: DataFrame, size: int) -> DataFrame:
    """Deal out the members of each bucket so that those of different components meet.

    ``placed`` has bucket, doc_id and component.  The largest component of a bucket and
    all its other members fill blocks of about ``size`` of their own, and every pair of
    blocks meets except two of the largest component.  Buckets of one component are left
    out.  Returns bucket, low, high (the two blocks), doc_id, component.
    """
    counted = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = counted.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("inside"), F.sum("n").alias("n")
    )
    blocks = lambda n: F.ceil(n / size).cast("int")
    buckets = buckets.where("n > inside").select(
        "bucket", "main", blocks(F.col("n") - F.col("inside")).alias("outer"), blocks(F.col("inside")).alias("inner")
    )
    inside = F.col("component") == F.col("main")
    deal = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    last = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return (
        placed.join(buckets, "bucket")
        .withColumn("home", F.when(inside, F.col("outer") + deal(F.col("inner"))).otherwise(deal(F.col("outer"))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .where("home <> other")  # members of one block meet wherever it is paired
        .select("bucket", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"), "doc_id", "component")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by 75 % or more.

    ``documents`` has doc_id (long) and text; other columns are ignored.  Words
    are parted by white space and A-Z count as a-z.  A text of one to four
    words is one shingle; a null, empty or blank text has none and links with
    nothing.  Rows that repeat a doc_id count as one document with that row's
    text each, and rows without a doc_id are left out.

    Returns doc_id, n_shingles, component_id (the smallest doc_id linked to it
    directly or through others, itself included), kept (it is that one).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = saved(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>")
    )

    # Equal sets become one, named by its smallest document.
    same = ["n_shingles", "digest_a", "digest_b"]
    distinct = (
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    ).select(*same, "first.doc_id", "first.bands")
    banded = distinct.select("doc_id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    chained = banded.join(buckets, "key").where("doc_id > hub").select("doc_id", "hub")
    clusters = connected_components(chained, "doc_id", "hub").withColumnRenamed("component", "cluster")

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    placed = clusters.join(sizes, "cluster").select(F.col("node").alias("doc_id"), "cluster", "members")
    # A repeated doc_id may come with several texts: each of them stands for the document.
    members = saved(
        texts.join(placed.hint("merge"), "doc_id")  # the members grow with the corpus, so they are never broadcast
        .mapInArrow(_sets_of, "doc_id long, cluster long, members long, shingles binary, signature binary")
        .withColumn("component", F.col("doc_id"))
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int"))
        .withColumn("home", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    visits = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("members")) < VISITORS
    first_pass = (
        members.where(~visits | (F.col("blocks") == 1)).withColumn("low", F.col("home"))
    ).unionByName(members.where(visits & (F.col("blocks") > 1)).withColumn("low", everywhere))
    links = saved(_links_in_blocks(first_pass.withColumn("high", F.col("low")).withColumnRenamed("cluster", "bucket")))

    found = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = distinct.select(*same, "doc_id").join(found, "doc_id", "left")
    grouped = grouped.select(*same, F.coalesce("component", "doc_id").alias("component_id"))

    split = members.where("blocks > 1")
    if not split.isEmpty():
        labelled = split.select("doc_id").distinct().join(found, "doc_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
        placed = saved(banded.withColumnRenamed("key", "bucket").join(labelled, "doc_id").distinct())
        dealt = pairs_of_blocks(placed, BLOCK_DOCUMENTS)
        sets = split.select("doc_id", "shingles", "signature")
        # Only groups are left to be joined, which are far fewer than documents.
        joined = connected_components(_links_in_blocks(dealt.join(sets.hint("merge"), "doc_id")))
        grouped = grouped.join(joined.withColumnRenamed("node", "component_id"), "component_id", "left")
        grouped = grouped.select(*same, F.coalesce("component", "component_id").alias("component_id"))

    labelled = signed.drop("bands").join(grouped, same, "left")
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
