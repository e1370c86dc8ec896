"""A Merkle tree over a document collection, and a check of received copies against it.

Each document is a leaf.  The leaves of a source form a tree by doc_id, and the roots of
all sources form the tree above them.  Trees are cut into aligned blocks of eight levels.
A task builds a whole block, so no task holds more than ``BLOCK`` nodes of a tree, and
the blocks' tops are the nodes from which the next blocks are built.

A received document that differs makes a new version of the tree.  Versions are
persistent: they share all nodes with the published tree and copy only the ancestors of
the changed leaf, first in the leaf's block and then in each block above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.places import with_places
from staymart.llm.storage import saved

#: Consecutive nodes that have one parent.
WIDTH = 3
#: Levels that a block spans, and the nodes at its bottom.
BLOCK_LEVELS = 8
BLOCK = WIDTH**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: A node's siblings on its way up, as the text before and after it in each parent's input.
_PATH = "before array<string>, after array<string>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values in a row: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def parent(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def build_levels(bottom: list[str], block: int) -> list[list[str]]:
    """All nodes of a block, bottom first.

    The first block of a tree ends at a single node.  Later blocks always have all levels,
    as the tree goes on above them.
    """
    levels = [bottom]
    while len(levels) <= BLOCK_LEVELS and (block or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([parent(below[i : i + WIDTH]) for i in range(0, len(below), WIDTH)])
    return levels


def siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a node and its ancestors, level by level up to the block's top."""
    for level in levels[:-1]:
        first = place - place % WIDTH
        yield "".join(level[first:place]), "".join(level[place + 1 : first + WIDTH])
        place //= WIDTH


def changed_top(levels: list[list[str]], place: int, digest: str) -> str:
    """The top of the version in which one node is ``digest``: copies its ancestors, shares all other nodes."""
    for before, after in siblings(levels, place):
        digest = parent([before, digest, after])
    return digest


def _sorted_columns(table: pa.Table, *names: str) -> list[list]:
    table = table.sort_by("place")
    return [table[name].to_pylist() for name in names]


def _top(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    tree, block = (k.as_py() for k in key)
    (digests,) = _sorted_columns(nodes, "digest")
    return pa.table({"tree": [tree], "place": [block], "digest": [build_levels(digests, block)[-1][0]]})


def _extend(key: tuple[pa.Scalar, ...], nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Paths of a block's nodes: their siblings in the block, then the path of the block's top."""
    digests, places = _sorted_columns(nodes, "digest", "place")
    upper = above.to_pylist()[0]
    levels = build_levels(digests, key[1].as_py())
    paths = [list(siblings(levels, i)) for i in range(len(digests))]
    return pa.table(
        {
            "tree": pa.array([key[0].as_py()] * len(digests), pa.string()),
            "place": pa.array(places, pa.int64()),
            "before": pa.array([[b for b, _ in p] + upper["before"] for p in paths], pa.list_(pa.string())),
            "after": pa.array([[a for _, a in p] + upper["after"] for p in paths], pa.list_(pa.string())),
            "top": pa.array([upper["top"]] * len(digests), pa.string()),
        }
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))


def block_tops(nodes: DataFrame) -> DataFrame:
    """The top of each block of nodes (tree, place, digest), as nodes of the next blocks."""
    tops = _blocks(nodes).groupBy("tree", "block").applyInArrow(_top, "tree string, place long, digest string")
    return saved(tops)


def paths_up(nodes: DataFrame) -> DataFrame:
    """Path of every node to the top of its tree: (tree, place, before, after, top)."""
    if not nodes.where("place > 0").take(1):
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", none.alias("before"), none.alias("after"), F.col("digest").alias("top"))
    above = paths_up(block_tops(nodes)).withColumnRenamed("place", "block")
    grouped = _blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return saved(grouped.applyInArrow(_extend, f"tree string, place long, {_PATH}, top string"))


def _verify(key: tuple[pa.Scalar, ...], leaves: pa.Table, above: pa.Table) -> pa.Table:
    digests, received = _sorted_columns(leaves, "digest", "received")
    upper = above.to_pylist()[0]
    outer = list(zip(upper["before"], upper["after"], strict=True))
    levels = build_levels(digests, key[1].as_py())

    def root_over(top: str) -> str:
        for before, after in outer:
            top = parent([before, top, after])
        return top

    published = root_over(levels[-1][0])
    tail = "".join(before + after for before, after in outer)
    folded = [
        published if new == old else root_over(changed_top(levels, i, new))
        for i, (old, new) in enumerate(zip(digests, received, strict=True))
    ]
    return pa.table(
        {
            "doc_id": leaves.sort_by("place")["doc_id"],
            "leaf": digests,
            "subroot": [upper["subroot"]] * len(digests),
            "root": [upper["root"]] * len(digests),
            "proof_sha256": [parent([*(b + a for b, a in siblings(levels, i)), tail]) for i in range(len(digests))],
            "folded_root": folded,
            "verified": [root == upper["root"] for root in folded],
        }
    )


def verify_copies(documents: DataFrame, received_text: str) -> DataFrame:
    """Check received texts against the tree of the published documents.

    ``documents`` has the published doc_id, source, lang, n_chars and text, and in the
    column ``received_text`` the text as it was received.  Null fields are allowed
    everywhere; documents without a source form a source of their own, which comes first.
    Documents with equal source and doc_id stand in the order of their digests.  Every row
    gives one row, and columns with other names are ignored.

    Returns doc_id, the document's leaf, its source's subroot, the root, proof_sha256 (digest
    of all siblings up to the root), folded_root (the root that the received text leads to
    with these siblings) and verified (both roots are equal).
    """
    published = [F.col(c) for c in FIELDS]
    received = [*published[:-1], F.col(f"`{received_text}`")]
    # A mark before the name keeps a missing source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    digests = leaf_digest(*published).alias("digest"), leaf_digest(*received).alias("received")
    leaves = with_places(saved(documents.select("doc_id", tree, *digests)), "tree", "doc_id", "digest")

    within = paths_up(block_tops(leaves.select("tree", "place", "digest")))
    subroots = within.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    ordered = with_places(subroots, "tree", "source")
    outer = paths_up(ordered.select("tree", "place", "digest")).drop("tree").withColumnsRenamed({"top": "root", "before": "b", "after": "a"})
    outer = outer.join(ordered.select("place", F.col("source").alias("tree")), "place").drop("place")
    above = within.join(outer, "tree").select(
        "tree",
        F.col("place").alias("block"),
        F.concat("before", "b").alias("before"),
        F.concat("after", "a").alias("after"),
        F.col("top").alias("subroot"),
        "root",
    )
    grouped = _blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return grouped.applyInArrow(
        _verify,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean",
    )
