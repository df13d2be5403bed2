"""Bitset encodings of baskets: per-basket bitmasks (one bit per item) and per-item bitmaps (one bit per basket)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import Batches, rebatch

BLOCK_SCHEMA = "segment string, n_baskets bigint, bitmaps binary"
COUNT_SCHEMA = "segment string, candidate bigint, freq bigint"

_BLOCK_BASKETS = 1 << 15
_WORDS_PER_STEP = 1 << 15


def decode_bitmasks(batches: Batches, n_keys: int) -> Batches:
    """Decode the 64-bit words after the first ``n_keys`` columns into a sorted list of set bit positions."""
    for batch in batches:
        mask_bytes = _stack_bitmask_words(batch.columns[n_keys:]).view(np.uint8)
        rows, byte_positions = np.nonzero(mask_bytes)
        byte_idx, bit_positions = np.nonzero(
            np.unpackbits(
                mask_bytes[rows, byte_positions][:, None], axis=1, bitorder="little"
            )
        )
        offsets = np.searchsorted(rows[byte_idx], np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        codes = pa.ListArray.from_arrays(
            offsets, (8 * byte_positions[byte_idx] + bit_positions).astype(np.int32)
        )
        yield pa.record_batch(
            [*batch.columns[:n_keys], codes], [*batch.schema.names[:n_keys], "codes"]
        )


def build_item_bitmaps(batches: Batches, n_items: int) -> Batches:
    """Transpose baskets (a segment column, then 64-bit words with one bit per item) into blocks of item bitmaps."""
    for table in rebatch(batches, _BLOCK_BASKETS):
        words = _stack_bitmask_words(table.columns[1:])
        segments = (
            table.column(0).combine_chunks().dictionary_encode(null_encoding="encode")
        )
        segment_ids = segments.indices.to_numpy()
        for segment_id in range(len(segments.dictionary)):
            segment_words = words[segment_ids == segment_id]
            padded_words = np.pad(
                segment_words, ((0, -len(segment_words) % 64), (0, 0))
            )
            basket_item_matrix = np.unpackbits(
                padded_words.view(np.uint8), axis=1, count=n_items, bitorder="little"
            )
            bitmaps = np.packbits(
                np.ascontiguousarray(basket_item_matrix.T), axis=1
            ).tobytes()
            label = segments.dictionary.slice(segment_id, 1)
            yield pa.record_batch(
                {
                    "segment": label,
                    "n_baskets": [len(segment_words)],
                    "bitmaps": [bitmaps],
                }
            )


def count_candidates(batches: Batches, levels: Sequence[np.ndarray]) -> Batches:
    """Count the baskets that contain each candidate itemset, per segment.

    Each level is a matrix with one row of item indices per candidate. Candidates are numbered consecutively across
    all levels, and only non-zero counts are returned.
    """
    counts_by_segment = {}
    for batch in batches:
        for segment, n_baskets, payload in zip(*batch.columns):
            n_words = -(-n_baskets.as_py() // 64)
            bitmaps = np.frombuffer(payload.as_py(), np.uint64).reshape(-1, n_words)
            counts = np.concatenate(
                [_count_level_support(bitmaps, level) for level in levels]
            )
            counts_by_segment[segment.as_py()] = (
                counts_by_segment.get(segment.as_py(), 0) + counts
            )
    for label, counts in counts_by_segment.items():
        candidate_ids = np.flatnonzero(counts)
        labels = pa.repeat(pa.scalar(label, pa.string()), len(candidate_ids))
        yield pa.record_batch(
            {
                "segment": labels,
                "candidate": candidate_ids,
                "freq": counts[candidate_ids],
            }
        )


def _stack_bitmask_words(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.ascontiguousarray(
        np.column_stack([column.to_numpy() for column in columns]), "<i8"
    )


def _count_level_support(bitmaps: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(candidates), np.int64)
    chunk_size = max(1, _WORDS_PER_STEP // bitmaps.shape[1])
    for start in range(0, len(candidates), chunk_size):
        first_items, *remaining_items = candidates[start : start + chunk_size].T
        intersection = bitmaps[first_items]
        for items in remaining_items:
            intersection &= bitmaps[items]
        counts[start : start + chunk_size] = np.bitwise_count(intersection).sum(
            axis=1, dtype=np.int32
        )
    return counts
