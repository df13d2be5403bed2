"""Word shape features, which describe a word's character pattern rather than its meaning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.batches import element_positions
from aislewise.llm.kernels.ragged import to_byte_buffer, lengths_to_offsets, sums
from aislewise.llm.kernels.words import index_in, mix64

EDGE_PUNCTUATION = ".,;:!?'()[]{}"

_LOWER, _UPPER, _DIGIT = b"aA0"
# Lowercase letters, uppercase letters and digits map to one class each; every ASCII symbol is its own class.
_CHAR_CLASSES = np.arange(256, dtype=np.uint8)
_CHAR_CLASSES[ord("a") : ord("z") + 1] = _CHAR_CLASSES[128:] = _LOWER
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_CHAR_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_SIZE_BUCKET_BOUNDS = [1, 2, 3, 4, 6, 9, 13, 18, 26, 36]


def plain(words: pa.Array) -> pa.Array:
    """Lowercase words and strip their surrounding punctuation."""
    return pc.ascii_trim(pc.ascii_lower(words), EDGE_PUNCTUATION)


def shape_features(words: pa.Array, cue_words: pa.Array) -> np.ndarray:
    """Return one row of 64-bit feature hashes per word.

    The features are the word's character class runs with and without digit run lengths, its length, its number of
    runs, its first and last class, the symbols it contains, and its index among the frequent ``cue_words``.
    """
    data, offsets = to_byte_buffer(words)
    classes = _CHAR_CLASSES.take(data)
    accented = np.flatnonzero(data == 0xC3)
    accented_upper = accented[data[accented + 1] < 0x9F]
    classes[accented_upper] = classes[accented_upper + 1] = _UPPER
    is_run_start = np.ones(len(data), bool)
    is_run_start[1:] = classes[1:] != classes[:-1]
    is_run_start[offsets[:-1]] = True
    run_offsets = np.flatnonzero(is_run_start)
    run_classes = classes[run_offsets].astype(np.int64)
    n_runs = np.diff(np.searchsorted(run_offsets, offsets))
    run_keys = element_positions(n_runs) << 16 | run_classes
    digit_lengths = np.where(
        run_classes == _DIGIT, np.minimum(np.diff(run_offsets, append=len(data)), 20), 0
    )

    def compute_class_bitmask(target_classes: bytes) -> np.ndarray:
        bits = np.zeros(256, np.int64)
        bits[list(target_classes)] = 1 << np.arange(len(target_classes))
        return np.bitwise_or.reduceat(bits[run_classes], bounds[:-1])

    bounds = lengths_to_offsets(n_runs)
    alnum_bitmask = compute_class_bitmask(b"aA0")
    features = [
        sums(mix64(run_keys | digit_lengths << 8), n_runs),
        sums(mix64(run_keys), n_runs),
        np.searchsorted(_SIZE_BUCKET_BOUNDS, np.diff(offsets)) << 8 | alnum_bitmask,
        np.searchsorted(_SIZE_BUCKET_BOUNDS, n_runs) << 8 | alnum_bitmask,
        run_classes[bounds[:-1]] << 8 | run_classes[bounds[1:] - 1],
        compute_class_bitmask(b"@+-_:/[") << 8 | alnum_bitmask,
        index_in(plain(words), cue_words),
    ]
    return np.column_stack(
        [
            mix64(mix64(values) + np.uint64(salt))
            for salt, values in enumerate(features, 1)
        ]
    )
