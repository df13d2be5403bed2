"""Recompression of word sequences (Jeż, 2015), used to assign anchors to sliding windows of words.

Each level replaces every run of a repeated symbol, and then every pair of a "left" and a "right" symbol, with a new
symbol. A symbol's id is a hash of what it replaces, and one bit of that hash determines its side, so all tasks
agree on both without a shared dictionary.

A symbol's *context* is the range of words that determines it: wherever those words occur, so does the symbol. A
window's *interior* is the set of symbols whose context lies inside it. Equal windows have equal interiors, so they
share the same *anchor*, the leftmost interior symbol of the highest level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from aislewise.kernels.batches import Batches, parent_indices
from aislewise.llm.kernels.ragged import (
    to_struct_array,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slices_by_size,
    sums,
)
from aislewise.llm.kernels.words import GOLDEN_GAMMA, Words, mix64

WINDOW_SCHEMA = "doc_id bigint, text_key bigint, first int, high bigint, low bigint"
WINDOW_RANGE_SCHEMA = f"{WINDOW_SCHEMA}, n_windows int, anchor bigint"

_BLOCK_BYTES = 1 << 19
_MAX_LEVELS = 64


class Level(NamedTuple):
    """The symbols of one recompression level, in text order.

    ``names`` holds the symbol ids, ``starts`` the index of each symbol's first word, and ``[lo, hi)`` its context.
    ``starts``, ``lo`` and ``hi`` are all sorted in ascending order.
    """

    names: np.ndarray
    starts: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


def compress_runs(level: Level, word_hashes: np.ndarray) -> Level:
    """Replace each run of a repeated symbol with a single symbol."""
    first = run_starts(level.names)
    last = np.append(first[1:], len(level.names)) - 1
    symbol_ids = level.names[first]
    starts = level.starts[first]
    runs = np.flatnonzero(last > first)
    symbol_ids[runs] = mix64(symbol_ids[runs] + mix64((last - first)[runs]))

    # One extra word of context is usually enough to show that the neighbouring symbol differs. When it is not,
    # extend the context to cover the neighbour's.
    ends = np.append(starts[1:], len(word_hashes))
    lo = np.minimum(level.lo[first], starts - 1)
    hi = np.maximum(level.hi[last], ends + 1)
    heads = word_hashes[starts]
    tails = word_hashes[ends - 1]
    same_tail = np.flatnonzero(tails[1:] == tails[:-1])
    same_head = np.flatnonzero(heads[1:] == heads[:-1])
    lo[same_tail + 1] = level.lo[last[same_tail]]
    hi[same_head] = level.hi[first[same_head + 1]]
    return Level(symbol_ids, starts, lo, hi)


def compress_pairs(level: Level, level_idx: int, n_words: int) -> Level:
    """Replace each adjacent (left, right) pair of symbols with a single symbol."""
    is_left = (level.names >> np.uint64(level_idx) & np.uint64(1)).astype(bool)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    symbol_ids = level.names[first]
    pairs = np.flatnonzero(is_pair_start[first])
    symbol_ids[pairs] = mix64(
        symbol_ids[pairs] * GOLDEN_GAMMA + level.names[first[pairs] + 1]
    )

    # Whether a symbol is paired depends on the next symbol if it is left, and on the previous one if it is right.
    context_idx = first + is_left[first]
    lo = np.append(-1, level.lo)[context_idx]
    hi = np.append(level.hi, n_words + 1)[context_idx]
    return Level(symbol_ids, level.starts[first], lo, hi)


def compute_anchors(
    word_hashes: np.ndarray, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a hash of the anchor and its context for the window at each of ``window_starts``.

    Contexts are capped at two fifths of a window: long enough to be rare, and short enough that many consecutive
    windows share an anchor. A single word is always interior, so every window has an anchor.
    """
    max_context = max(1, 2 * window // 5)
    positions = np.arange(len(word_hashes))
    level = Level(word_hashes, positions, positions, positions + 1)
    eligible_levels = [level]
    while len(eligible_levels) < _MAX_LEVELS and len(eligible_levels[-1].names):
        level = compress_pairs(
            compress_runs(level, word_hashes), len(eligible_levels), len(word_hashes)
        )
        eligible_idx = np.flatnonzero(level.hi - level.lo <= max_context)
        eligible_levels.append(Level(*(column[eligible_idx] for column in level)))

    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
    anchors = np.zeros(len(word_hashes), np.uint64)
    is_resolved = np.ones(len(word_hashes), bool)
    is_resolved[window_starts] = False
    for symbol_ids, _, lo, hi in reversed(eligible_levels):
        pending = np.flatnonzero(~is_resolved)
        leftmost = np.searchsorted(lo, pending)
        is_interior = (
            np.append(hi, len(word_hashes) + window)[leftmost] <= pending + window
        )
        matched = pending[is_interior]
        symbol_idx = leftmost[is_interior]
        anchors[matched] = (
            symbol_ids[symbol_idx] * GOLDEN_GAMMA
            + prefix_sums[hi[symbol_idx]]
            - prefix_sums[lo[symbol_idx]]
        )
        is_resolved[matched] = True
    return anchors[window_starts]


def stretches(batches: Batches, window: int) -> Batches:
    """Group each document's consecutive windows into ranges that share an anchor, and fingerprint each range."""
    for docs in _split_batches(batches):
        words = Words(docs["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_windows)
        rows = parent_indices(n_windows)
        anchors = compute_anchors(words.hashes(), starts, window)
        boundaries = run_starts(anchors, rows)
        sizes = np.diff(boundaries, append=len(starts))
        columns = _compute_fingerprints(
            docs, words, rows[boundaries], starts[boundaries], sizes + window - 1
        )
        yield pa.record_batch(
            {
                **columns,
                "n_windows": sizes.astype(np.int32),
                "anchor": anchors[boundaries].view(np.int64),
            }
        )


def windows(batches: Batches, window: int) -> Batches:
    """Fingerprint every window in the ranges listed in each document's ``stretches`` column."""
    for docs in _split_batches(batches):
        words = Words(docs["text"])
        rows, starts, sizes = _flatten_window_ranges(docs["stretches"], words)
        yield pa.record_batch(
            _compute_fingerprints(
                docs,
                words,
                np.repeat(rows, sizes),
                concat_ranges(starts, sizes),
                window,
            )
        )


def cut(docs: pa.StructArray, window: int) -> pa.StructArray:
    """Remove the words covered by the ranges in ``stretches`` from each ``text``, with their trailing whitespace."""
    words = Words(docs.field("text"))
    _, starts, sizes = _flatten_window_ranges(docs.field("stretches"), words)
    coverage_deltas = np.bincount(starts, minlength=len(words) + 1)
    coverage_deltas -= np.bincount(
        starts + sizes + window - 1, minlength=len(coverage_deltas)
    )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    keep_mask = np.repeat(
        np.append(True, ~is_removed),
        np.diff(words.starts, prepend=0, append=len(words.data)),
    )
    text_starts = words.offsets[:-1]
    terminators = words.offsets[1:] - 1
    first_word_starts = np.append(words.starts, len(words.data))[
        lengths_to_offsets(words.counts)[:-1]
    ]
    keep_mask[
        concat_ranges(
            text_starts, np.minimum(first_word_starts, terminators) - text_starts
        )
    ] = True
    keep_mask[terminators] = False
    texts = from_byte_buffer(
        words.data[keep_mask],
        lengths_to_offsets(sums(keep_mask, np.diff(words.offsets))),
        True,
    )
    return to_struct_array(
        text=texts, n_words=words.counts, n_removed=sums(is_removed, words.counts)
    )


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_size(batch.to_struct_array(), _BLOCK_BYTES):
            yield pa.RecordBatch.from_struct_array(rows)


def _flatten_window_ranges(
    ranges: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document row, the first word's index within the batch, and the window count of each range."""
    rows = parent_indices(ranges.value_lengths().fill_null(0).to_numpy())
    starts, sizes = (field.to_numpy() for field in ranges.flatten().flatten())
    return rows, lengths_to_offsets(words.counts)[rows] + starts, sizes


def _compute_fingerprints(
    docs: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    n_words: np.ndarray | int,
) -> dict[str, pa.Array | np.ndarray]:
    """Return the ``WINDOW_SCHEMA`` columns for word ranges: each range's location and a 128-bit hash of its words."""
    normalized, offsets = words.single_spaced()
    bounds = zip(offsets[starts].tolist(), offsets[starts + n_words].tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in bounds]
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    first = (starts - lengths_to_offsets(words.counts)[rows]).astype(np.int32)
    return {name: docs[name].take(rows) for name in ("doc_id", "text_key")} | {
        "first": first,
        "high": high,
        "low": low,
    }
