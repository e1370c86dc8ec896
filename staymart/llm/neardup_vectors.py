"""Near-duplicate embeddings by random-hyperplane hashing.

Vectors with the same label are linked when their cosine is high enough.

1. Equal vectors are merged and weighted, so exact copies are compared once.
2. Each vector falls on one side of every hyperplane; the sides of one table's
   planes form its bucket.  A linked pair shares the bucket of at least one table
   with a chance of all but ``MISS_CHANCE``.  More vectors get more planes and
   tables, which keeps buckets of unrelated vectors small at any size.
3. The members of a bucket are compared exactly, in double precision, by matrix
   products.  Large buckets are dealt out as pairs of blocks.  A pair that shares
   several buckets counts in the first only, so no list of pairs is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.components import connected_components
from staymart.llm.groups import whole_groups
from staymart.llm.storage import saved
from staymart.llm.words import mix

MISS_CHANCE = 1e-6
#: Vectors of a bucket that are compared with as many others in one task.
BLOCK_VECTORS = 512


def table_shape(vectors: int, min_cosine: float) -> tuple[int, int]:
    """Planes per table and number of tables for so many vectors."""
    planes = max(8, math.ceil(math.log2(max(vectors, 2))))
    same_side = 1 - math.acos(min_cosine) / math.pi
    return planes, math.ceil(math.log(MISS_CHANCE) / math.log1p(-(same_side**planes)))


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(rows: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of each row in each table, a number that differs between tables."""
    normals = np.random.default_rng(rows.shape[1]).standard_normal((rows.shape[1], tables * planes))
    sides = (rows @ normals > 0).reshape(len(rows), tables, planes)
    codes = np.zeros((len(rows), tables), np.uint64) + np.arange(1, tables + 1, dtype=np.uint64)
    for k in range(planes):
        codes = mix(codes * np.uint64(2) + sides[:, :, k])
    return codes.view(np.int64)


def _hash(planes: int, tables: int):
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.diff(batch["embedding"].offsets.to_numpy())
            for size in np.unique(width):
                part = batch.take(pa.array(np.flatnonzero(width == size)))
                codes = bucket_codes(unit_vectors(part["embedding"]), planes, tables)
                ends = np.arange(len(codes) + 1, dtype=np.int32) * tables
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, codes.ravel())], [*part.schema.names, "codes"]
                )

    return hashed


def _compare(min_cosine: float):
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "label", "width", "code", "low", "high"):
            table = table.combine_chunks()
            ids, copies, home = (table[c].to_numpy() for c in ("vec_id", "copies", "home"))
            code, low, high = (table[c].to_numpy() for c in ("code", "low", "high"))
            vectors, codes = (table[c].chunk(0) for c in ("embedding", "codes"))
            rows, links, peers = [], [], []
            for a, b in zip(bounds, bounds[1:]):
                near = np.triu(np.ones((b - a, b - a), bool), 1)
                if low[a] != high[a]:  # each block's own pairs are compared where it stands alone
                    near &= home[a:b, None] != home[None, a:b]
                units = unit_vectors(vectors.slice(a, b - a))
                i, j = np.nonzero(near & (units @ units.T >= min_cosine))
                own = codes.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                for s in range(0, len(i), 65536):
                    x, y = i[s : s + 65536], j[s : s + 65536]
                    first = own[x, np.argmax(own[x] == own[y], axis=1)] == code[a]
                    x, y = x[first], y[first]
                    n = np.bincount(x, copies[a + y], b - a) + np.bincount(y, copies[a + x], b - a)
                    least = np.arange(b - a)
                    while True:  # spread the smallest position along the links
                        before = least.copy()
                        np.minimum.at(least, x, least[y])
                        np.minimum.at(least, y, least[x])
                        if (before == least).all():
                            break
                    at = np.flatnonzero(n)
                    rows.append(ids[a + at])
                    links.append(n[at].astype(np.int64))
                    peers.append(ids[a + least[at]])
            columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, links, peers)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["vec_id", "links", "peer"])

    return compared


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    ``embeddings`` has vec_id (long), embedding (array of numbers) and label; other
    columns are ignored.  A vector links with nothing when its label is null or
    when it is null, empty, zero or holds a null or non-finite component; vectors
    of different lengths are never linked.  Rows without a vec_id are left out.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, itself included), kept (it is that one).
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).where("vec_id is not null")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("label is not null").where(sound & F.exists("embedding", lambda x: x != 0))
    distinct = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))

    planes, tables = table_shape(distinct.count(), min_cosine)
    hashed = saved(
        distinct.mapInArrow(_hash(planes, tables), "label string, embedding array<double>, vec_id long, copies long, codes array<long>")
    ).withColumn("width", F.size("embedding"))
    bucket = ["label", "width", "code"]
    placed = hashed.select("label", "width", "vec_id", F.explode("codes").alias("code"))
    shared = placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")
    members = (
        placed.join(shared, bucket)
        .withColumn("blocks", blocks)
        .withColumn("home", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*bucket, "vec_id", "home", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"))
        .join(hashed.select("vec_id", "embedding", "copies", "codes"), "vec_id")
    )
    keys = [*bucket, "low", "high"]
    links = saved(
        members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(min_cosine), "vec_id long, links long, peer long")
    )
    component = connected_components(links, "vec_id", "peer").withColumnRenamed("node", "vec_id")
    per_vector = (
        distinct.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(component, "vec_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    out = vectors.join(per_vector, ["label", "embedding"], "left")
    component_id = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
