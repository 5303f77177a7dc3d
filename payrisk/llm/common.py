"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from payrisk.operators.running import partitions, running_totals, stored

__all__ = ["WORD", "partitions", "running_totals", "stored", "whole_groups"]

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return."""


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted Arrow batches where the integer ``keys`` change.

    Yields tables that hold whole groups only, with the row offsets at which
    groups begin and the table's length as last offset. A group that spans
    batches is held until it ends, so callers bound the size of a group.
    """
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        change = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            change |= column[1:] != column[:-1]
        begins = np.flatnonzero(change) + 1
        if len(begins):
            yield table.slice(0, begins[-1]), np.concatenate([[0], begins])
            held = table.slice(begins[-1])
        else:
            held = table
    if held is not None:
        yield held, np.array([0, held.num_rows])
