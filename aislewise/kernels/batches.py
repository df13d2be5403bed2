"""Helpers for Arrow record batches and flattened list columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def rebatch(batches: Batches, n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows. The last table may be shorter."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows >= n_rows:
            yield pending.slice(0, n_rows)
            pending = pending.slice(n_rows)
    if pending is not None and pending.num_rows:
        yield pending


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an integer list column and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().astype(
        np.int64
    ), lists.value_lengths().to_numpy().astype(np.int64)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's position within its parent list."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
