"""Word tokenization and hashing for a batch of texts, operating directly on UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.batches import element_positions
from aislewise.llm.kernels.ragged import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    sums,
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class Words:
    """Texts split into words on ASCII whitespace and any additional ``separators``.

    ``data`` holds the concatenated texts, each terminated by a newline and starting at its entry in ``offsets``.
    ``starts`` and ``ends`` are the words' byte offsets in ``data``, and ``counts`` is the number of words per text.
    """

    def __init__(self, texts: pa.Array, separators: bytes = b"") -> None:
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        self.data, self.offsets = to_byte_buffer(terminated)
        self._inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        for separator in separators:
            self._inside &= self.data != separator
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> pa.Array:
        """Return all words in order as a string array."""
        return from_byte_buffer(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts), True
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index among them."""
        encoded = self.texts().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words as one byte string, each followed by a single space, and their offsets in it."""
        keep_mask = self._inside.copy()
        data = self.data.copy()
        keep_mask[self.ends], data[self.ends] = True, 32
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * element_positions(n_tail_chunks) + 8
        tail_hashes = hash_chunks(
            np.repeat(self.starts[long_words], n_tail_chunks) + chunk_offsets,
            np.repeat(lengths[long_words], n_tail_chunks) - chunk_offsets,
        )
        hashes[long_words] += sums(tail_hashes, n_tail_chunks)
        return hashes


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()
