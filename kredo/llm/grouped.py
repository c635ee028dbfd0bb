"""Read sorted rows group by group inside a task, many small groups at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups, and where each of their groups starts.

    The rows must arrive with equal ``keys`` side by side, and the keys be whole numbers
    without nulls. The last number of the starts is the table's length.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(key).to_numpy() for key in keys]
        other = np.logical_or.reduce([value != value[-1] for value in values])
        cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        if cut or held and any(held[-1].column(key)[-1].as_py() != value[-1] for key, value in zip(keys, values)):
            yield _with_starts([*held, batch.slice(0, cut)], keys)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _with_starts(held, keys)


def _with_starts(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    new = np.ones(table.num_rows + 1, bool)
    new[1:-1] = np.logical_or.reduce([np.diff(table.column(key).to_numpy()) != 0 for key in keys])
    return table, np.flatnonzero(new)
