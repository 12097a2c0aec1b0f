"""Arrow batches cut at group borders, for task functions that need whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each value, the same for equal ones; nulls are equal, and so are NaNs."""
    return column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group begins; rows of a group must follow each other."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for key in keys:
        values = codes(table[key])
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables that never end inside a group."""
    held: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        last = int(group_starts(rows, keys)[-1])
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None:
        yield held
