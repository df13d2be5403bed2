"""Helpers for ragged arrays: variable-length sequences stored contiguously in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.batches import parent_indices, element_positions


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    totals = np.zeros(len(lengths), non_empty_sums.dtype)
    totals[lengths > 0] = non_empty_sums
    return totals


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, as_text: bool = False
) -> pa.Array:
    """Build a binary or string array from a data buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(
        pa.large_string() if as_text else pa.large_binary(), len(offsets) - 1, buffers
    )


def joined(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values, combining ``counts[i]`` of them into output value ``i``."""
    data, offsets = to_byte_buffer(parts)
    return from_byte_buffer(data, offsets[lengths_to_offsets(counts)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices_by_size(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``target_size`` bytes or list elements, never splitting a value.

    Structs are measured by their ``text`` field.
    """
    column = values.field("text") if pa.types.is_struct(values.type) else values
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    starts = run_starts(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // target_size
    )
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


class PackedSequences:
    """Non-empty sequences in time-major order, longest first, so that a recurrence can be vectorized across them.

    ``flat[index]`` packs a flat array. The slice ``steps[t]`` of the result holds element ``t`` of every sequence
    that is long enough, and those sequences form a prefix of every earlier step.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        order = np.argsort(-lengths, kind="stable")
        step_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        bounds = lengths_to_offsets(step_sizes).tolist()
        self.index = lengths_to_offsets(lengths)[order][
            element_positions(step_sizes)
        ] + parent_indices(step_sizes)
        self.steps = [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]

    def moves(self) -> list[tuple[slice, slice]]:
        """Return ``(previous, current)`` slices over the same sequences for each step after the first."""
        return [
            (
                slice(previous.start, previous.start + current.stop - current.start),
                current,
            )
            for previous, current in zip(self.steps, self.steps[1:])
        ]

    def restore(self, packed: np.ndarray) -> np.ndarray:
        """Unpack values into the original order of the flat array."""
        flat = np.empty_like(packed)
        flat[self.index] = packed
        return flat
