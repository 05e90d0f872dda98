"""Groups of rows in sorted partitions, read as a stream instead of one call for each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups only, each with the row where every group begins and the end.

    The rows must come sorted by ``keys`` (integers without null). At most one batch and one
    group are held at a time.
    """
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        changed = np.zeros(len(table) - 1, bool)
        for key in keys:
            changed |= np.diff(table.column(key).to_numpy()) != 0
        return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(table)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = held[-1] if held else batch
        if all(last.column(k)[-1] == batch.column(k)[-1] for k in keys) and held:
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        bounds = cut(table)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        held = table.slice(bounds[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)
