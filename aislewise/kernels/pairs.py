"""Per-partition partial sums of the item co-occurrence matrix (the Gram matrix of the basket matrix)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import Batches, flatten, rebatch, element_positions

SUM_SCHEMA = "code_a int, code_b int, n bigint"

_MAX_DENSE_CELLS = 1 << 23
_BLOCK_ROWS = 1 << 17
_PRODUCTS_PER_DENSE_STEP = 1 << 16
_PRODUCTS_PER_SPARSE_STEP = 1 << 21

CellUpdates = tuple[np.ndarray, np.ndarray | int]


def sum_pair_products(batches: Batches, n_codes: int) -> Batches:
    """Sum the upper triangle, including the diagonal, over rows of ``codes``, ``anchors`` and optional ``units``.

    Each of a row's first ``anchors`` codes is paired with itself and every later code. A pair contributes 1 or,
    with ``units``, the number of ways to choose two distinct lines. The task emits only aggregates: one matrix
    for the whole partition if it fits in memory, otherwise the non-zero cells of each chunk.
    """
    is_dense = n_codes**2 <= _MAX_DENSE_CELLS
    chunk_size = _PRODUCTS_PER_DENSE_STEP if is_dense else _PRODUCTS_PER_SPARSE_STEP
    updates = (
        update
        for block in rebatch(batches, _BLOCK_ROWS)
        for update in _iter_pair_products(block, n_codes, chunk_size)
    )
    if is_dense:
        sums = _add_up(updates, n_codes**2)
        cells = np.flatnonzero(sums)
        yield _to_record_batch(cells, sums[cells], n_codes)
        return
    for cells, values in updates:
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        yield _to_record_batch(
            unique_cells, _add_up([(inverse, values)], len(unique_cells)), n_codes
        )


def _iter_pair_products(
    block: pa.Table, n_codes: int, chunk_size: int
) -> Iterator[CellUpdates]:
    """Yield flat matrix indices and their increments in chunks of about ``chunk_size``."""
    codes, lengths = flatten(block["codes"])
    units = flatten(block["units"])[0] if "units" in block.schema.names else None
    offsets = element_positions(lengths)
    anchors = np.flatnonzero(offsets < np.repeat(block["anchors"].to_numpy(), lengths))
    pair_counts = np.repeat(lengths, lengths) - offsets
    chunk_ids = np.cumsum(pair_counts[anchors]) // chunk_size
    for chunk in np.split(anchors, np.flatnonzero(np.diff(chunk_ids)) + 1):
        left = np.repeat(chunk, pair_counts[chunk])
        right = left + element_positions(pair_counts[chunk])
        a, b = codes[left], codes[right]
        cells = np.minimum(a, b) * n_codes + np.maximum(a, b)
        yield cells, (
            1
            if units is None
            else _count_line_pairs(units[left], units[right], left == right)
        )


def _count_line_pairs(
    left: np.ndarray, right: np.ndarray, same_item: np.ndarray
) -> np.ndarray:
    """Return ``left * right``, or ``n (n - 1) / 2`` for the same item, halving first to avoid intermediate overflow."""
    right = np.where(same_item, (right - 1) | 1, right)
    left = np.where(same_item, left // 2, left)
    if np.any(left > np.iinfo(np.int64).max // right):
        raise OverflowError("A pair count does not fit in 64 bits")
    return left * right


def _add_up(updates: Iterable[CellUpdates], size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    float_sums = np.zeros(size)
    for indices, values in updates:
        np.add.at(sums, indices, values)
        if np.ndim(values):
            np.add.at(float_sums, indices, values.astype(np.float64))
    if np.any(float_sums >= 2.0**63) or np.any(sums < 0):
        raise OverflowError("A pair count does not fit in 64 bits")
    return sums


def _to_record_batch(
    cells: np.ndarray, sums: np.ndarray, n_codes: int
) -> pa.RecordBatch:
    code_a, code_b = np.divmod(cells, max(n_codes, 1))
    return pa.record_batch(
        {
            "code_a": code_a.astype(np.int32),
            "code_b": code_b.astype(np.int32),
            "n": sums,
        }
    )
