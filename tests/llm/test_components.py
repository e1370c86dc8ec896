"""Connected components against a plain search, and the steps that they take."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm import components


def searched(edges):
    """Smallest node reachable from each node that has an edge to another."""
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            if (node := todo.pop()) not in found:
                found[node] = start
                todo += near[node]
    return found


def test_components_match_a_plain_search(spark):
    rng = np.random.default_rng(3)
    order = rng.permutation(300).tolist()
    path = list(zip(order, order[1:]))
    sparse = [(int(a), int(b)) for a, b in rng.integers(1000, 2000, (450, 2))]
    edges = [*path, *sparse, *sparse[:50], (5000, 5000), (None, 1), (-7, 3000), (3000, None)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == searched(edges)
    assert components.connected_components(spark.createDataFrame([], "u long, v long")).isEmpty()


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_edges_of_a_node_meet_however_few_are_held(monkeypatch, size):
    monkeypatch.setattr(components, "HELD_EDGES", size)
    edges = [(9, 4), (9, 2), (9, 7), (9, 1), (12, 11), (12, 10)]
    batches = [pa.RecordBatch.from_pydict({"u": [u], "v": [v]}) for u, v in edges]
    joined = [(r["u"], r["v"]) for batch in components._join_up(batches) for r in batch.to_pylist()]
    assert searched(joined) == searched(edges)
    assert [v for u, v in joined if u == 9] == [1] and [v for u, v in joined if u == 12] == [10]


def test_a_group_tied_by_many_hubs_takes_few_saved_steps(spark, monkeypatch):
    steps = []
    saved = components.saved
    monkeypatch.setattr(components, "saved", lambda df: steps.append(1) or saved(df))
    rng = np.random.default_rng(5)
    edges = [(int(node), int(hub)) for node in range(40, 600) for hub in rng.integers(0, 40, 6)]
    found = components.connected_components(spark.createDataFrame(edges, "u long, v long").repartition(8))
    assert {r.component for r in found.collect()} == {0}
    assert len(steps) <= 3
