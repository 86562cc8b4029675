"""Groups of rows in Arrow batches that arrive sorted by a key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no run of equal integer keys is split.

    Yields a table and the bounds of its runs.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        begins = not held or held[-1][key][-1].as_py() != keys[0]
        if not len(changes) and not begins:
            held.append(batch)
            continue
        last = int(changes[-1]) if len(changes) else 0
        if held or last:
            yield _bounded([*held, batch.slice(0, last)], key)
        held = [batch.slice(last)]
    if held:
        yield _bounded(held, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
