"""Vectorized byte-level byte-pair encoding (BPE) of text batches using padded matrices."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from aislewise.llm.kernels.ragged import (
    to_byte_buffer,
    from_byte_buffer,
    joined,
    lengths_to_offsets,
    concat_ranges,
)
from aislewise.llm.kernels.words import GOLDEN_GAMMA, index_in

# Matches contractions, letters, digits, symbols and whitespace. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

_SINGLE_WORD_PATTERN = r"^ ?\p{L}+$"
_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
# Lookup table of the UTF-8 lead bytes of Unicode whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3]
)


class MergeRankTable:
    """Open-addressing hash table that maps a pair of adjacent token IDs to its merge rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - self._bits)).view(
            np.int64
        )


class Encoder:
    """BPE encoder that outputs token IDs packed as little-endian uint32. A token's ID is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ids = np.array(list(ranks.values()), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._padding = int(self._token_ids.max()) + 1
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = MergeRankTable(*np.array(merges, np.int64).reshape(-1, 3).T)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token IDs, deduplicating chunks and pieces so that each is processed only once."""
        chunks, n_chunks = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        pieces, n_pieces = _pretokenize(chunks.dictionary)
        pieces = pieces.dictionary_encode()
        chunk_ids = joined(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), n_pieces
        )
        return joined(chunk_ids.take(chunks.indices), n_chunks)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pre-tokenized pieces as packed token IDs.

        A piece never has more tokens than bytes, so its IDs can be written at its byte offsets.
        """
        data, offsets = to_byte_buffer(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), self._padding, "<i4")
        vocab_indices = index_in(pieces, self._tokens)
        ids[starts[vocab_indices >= 0]] = self._token_ids[
            vocab_indices[vocab_indices >= 0]
        ]
        buckets = np.where(
            vocab_indices >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths)
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            columns = np.arange(width + 2)
            mask = (columns > 0) & (columns <= lengths[rows, None])
            matrix = np.full(mask.shape, self._padding, np.int32)
            matrix[mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged_ids = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged_ids)] = merged_ids
        is_token = ids != self._padding
        return from_byte_buffer(
            ids[is_token], 4 * lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-rank pair in each row. Rows must be padded at both ends."""
        result = np.full_like(ids, self._padding)
        row_ids = np.arange(len(ids))
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), pos]
            active = merged != _NO_MERGE
            if not active.all():
                result[row_ids[~active], : ids.shape[1]] = ids[~active]
                active_rows = np.flatnonzero(active)
                ids, ranks, row_ids, pos, merged = (
                    arr.take(active_rows, 0)
                    for arr in (ids, ranks, row_ids, pos, merged)
                )

            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(ids))
            ids[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.ranks(ids[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.ranks(merged, ids[rows, pos + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a long piece using a heap, with the same merge order as ``_merge_rows``.

        This avoids the cost of the matrix approach, which is quadratic in the row width.
        """
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary], start_by_end[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs and the number of IDs in each row."""
    data, offsets = to_byte_buffer(packed)
    if (offsets % 4).any():
        raise ValueError("Packed ids take four bytes each")
    return data.view("<i4"), np.diff(offsets) // 4


def decode(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode each row of packed or list-typed IDs to bytes. Unknown IDs map to the last entry of ``tokens``."""
    if pa.types.is_nested(ids.type):
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        counts = ids.value_lengths().fill_null(0).to_numpy()
    else:
        flat_ids, counts = unpack_token_ids(ids.fill_null(b""))
    return joined(
        tokens.take(
            np.where(
                (flat_ids < 0) | (flat_ids >= len(tokens)), len(tokens) - 1, flat_ids
            )
        ),
        counts,
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at ``SPLIT_PATTERN`` boundaries detectable from ASCII alone, so most chunks are single words.

    Boundaries fall before the last whitespace character of a run, also after it unless it is a space, and at the
    end of a run of letters. Trailing whitespace is not split. Returns the chunks and the chunk count per text.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 32 >= ord("a")) & (data | 32 <= ord("z"))
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[offsets] = True
    whitespace = np.flatnonzero(
        ((data == 32) | (data >= 9) & (data <= 13)) & ~is_boundary[1:]
    )
    run_ends = whitespace[~_IS_WHITESPACE_LEAD_BYTE[data[whitespace + 1]]]
    is_boundary[run_ends] = is_boundary[run_ends[data[run_ends] != 32] + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, True), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _pretokenize(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches as bytes and the match count per chunk. Single words skip the split."""
    needs_split = ~pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    matches = list(
        map(
            regex.compile(SPLIT_PATTERN).findall,
            chunks.filter(needs_split).to_numpy(zero_copy_only=False),
        )
    )
    counts = np.ones(len(chunks), np.int64)
    counts[needs_split] = np.fromiter(map(len, matches), np.int64)
    # The matches cover every character, so their lengths are enough to compute the split offsets.
    data, offsets = to_byte_buffer(chunks)
    lengths = np.diff(offsets).repeat(counts)
    lengths[needs_split.repeat(counts)] = pc.binary_length(
        pa.array(list(chain.from_iterable(matches)), pa.large_string())
    )
    return from_byte_buffer(data, lengths_to_offsets(lengths)), counts
