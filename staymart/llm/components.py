"""Connected components of a graph too large for one machine.

Edges are rewired round by round until every node points straight at the
smallest id of its component.  In a round each edge first moves its lower end on to that
node's own smallest neighbour.  Then the edges are dealt out by their upper end, and each
task replaces those it holds, a bounded number at a time, by as few as join the same nodes.
A node with very many edges makes a large partition in the join, which adaptive execution
splits, as both sides are plain tables.  The number of rounds grows with the logarithm of
the graph's size.  Each round is saved in the shared folder, so a lost executor never
forces a restart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.storage import saved

#: Edges that a task holds at once.
HELD_EDGES = 1 << 20


def smallest_reachable(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges (u, v), ascending, and the smallest node that each of them reaches."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[root]


def _join_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each node to the smallest one that it reaches, over some edges at a time.

    The last node's edge is handed on to the next edges, so that all edges of a node meet
    when they follow each other.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def joined(last: bool) -> pa.RecordBatch:
        u, v = (np.concatenate(x) for x in zip(*held))
        nodes, least = smallest_reachable(u, v)
        out = nodes != least
        held.clear()
        if not last:
            carried = nodes == u[-1]
            held.append((nodes[carried], least[carried]))
            out &= ~carried
        return pa.RecordBatch.from_arrays([pa.array(nodes[out]), pa.array(least[out])], ["u", "v"])

    for batch in batches:
        if batch.num_rows:
            held.append((batch["u"].to_numpy(), batch["v"].to_numpy()))
        if sum(len(u) for u, _ in held) >= HELD_EDGES:
            yield joined(last=False)
    if held:
        yield joined(last=True)


def _meet(edges: DataFrame) -> DataFrame:
    """Join up the edges (u, v), u > v, where they are, and then with all others of the same u."""
    near = edges.mapInArrow(_join_up, "u long, v long")
    return saved(near.repartition("u").sortWithinPartitions("u").mapInArrow(_join_up, "u long, v long"))


def _finished(edges: DataFrame) -> bool:
    """True when each u has one edge, and no v is the u of another."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("low")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("low"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("low").alias("low")).where("up > 0 and up + low > 1").isEmpty()


def connected_components(edges: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """The component of every node that has an edge to another one.

    ``edges`` holds pairs of long ids in the columns ``left`` and ``right``, in
    any direction; repeats, loops and pairs with a null are ignored.  Returns one
    row per node: node, component (the smallest id reachable from it).
    """
    pairs = edges.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")).where("a <> b")
    current = _meet(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while not _finished(current):
        least = saved(current.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m")))
        current = _meet(current.join(least, "v", "left").select("u", F.coalesce("m", "v").alias("v")))
    nodes = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
