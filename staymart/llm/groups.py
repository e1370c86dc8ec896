"""Streaming over rows that are sorted by a key, several whole groups at a time.

Starting Python once per group is slow when most groups have two or three
rows.  ``whole_groups`` hands on Arrow batches of a sorted partition cut so that
no group is parted; groups must be small enough for memory, which callers see
to by splitting large ones into blocks first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end of the last."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), len(new))


def whole_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables with the bounds of their groups; each group of equal ``keys`` is in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = group_bounds(*(batch[k].to_numpy(zero_copy_only=False) for k in keys))
        same = bool(held) and all(held[-1][k][-1].as_py() == batch[k][0].as_py() for k in keys)
        if len(bounds) == 2 and (same or not held):
            held.append(batch)
            continue
        cut = int(bounds[-2])
        yield _grouped([*held, batch.slice(0, cut)] if cut else held, keys)
        held = [batch.slice(cut)]
    if held:
        yield _grouped(held, keys)


def _grouped(parts: list[pa.RecordBatch], keys: tuple[str, ...]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    return table, group_bounds(*(table[k].to_numpy() for k in keys))
