"""Conversion of vector columns to matrices, and exact nearest neighbour search between two blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import element_positions
from aislewise.llm.kernels.ragged import run_starts

MATCH_SCHEMA = "query_id bigint, id bigint, distance double"

_MATRIX_CELLS = 1 << 19

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a float64 matrix. Shorter vectors are zero-padded; longer ones widen the matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def nearest(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> list[Matches]:
    """Return each query's ``k`` nearest rows, excluding self-matches, as one result per block of queries.

    A matrix product prunes rows that are too far away even allowing for its rounding error. Distances to the
    remaining candidates are computed directly.
    """
    if not len(rows):
        return []
    parts, sq_norms = [], np.square(rows).sum(axis=1)
    kth = min(k, len(rows)) - 1
    block_size = max(1, _MATRIX_CELLS // len(rows))
    chunk_size = max(1, _MATRIX_CELLS // rows.shape[1])
    for offset in range(0, len(queries), block_size):
        block = queries[offset : offset + block_size]
        block_ids = query_ids[offset : offset + block_size]
        sq_norm_sums = np.square(block).sum(axis=1)[:, None] + sq_norms
        not_self = block_ids[:, None] != ids
        approx_sq_dists = np.where(not_self, sq_norm_sums - 2 * block @ rows.T, np.inf)
        tolerance = 1e-12 * sq_norm_sums
        upper_bound = np.partition(approx_sq_dists + tolerance, kth, axis=1)[
            :, kth, None
        ]
        query_idx, row_idx = np.nonzero(
            not_self & (approx_sq_dists - tolerance <= upper_bound)
        )
        distances = np.empty(len(row_idx))
        for start in range(0, len(row_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            distances[chunk] = np.sqrt(
                np.square(block[query_idx[chunk]] - rows[row_idx[chunk]]).sum(axis=1)
            )
        parts.append(
            top_k_matches([(block_ids[query_idx], ids[row_idx], distances)], k)
        )
    return parts


def top_k_matches(parts: list[Matches], k: int) -> Matches:
    """Deduplicate ``(query_ids, ids, distances)`` and keep the ``k`` nearest per query, breaking ties by lowest id."""
    empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_ids, ids, distances = map(np.concatenate, zip(empty, *parts))
    order = np.lexsort((ids, distances, query_ids))
    order = order[run_starts(query_ids[order], ids[order])]
    order = order[
        element_positions(np.diff(run_starts(query_ids[order]), append=len(order))) < k
    ]
    return query_ids[order], ids[order], distances[order]


def matches_to_table(matches: Matches) -> pa.Table:
    return pa.table(list(matches), ["query_id", "id", "distance"])
