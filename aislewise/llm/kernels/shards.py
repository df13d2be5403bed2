"""A matrix with any number of rows, stored in a table as shards of consecutive rows.

Each task holds one shard in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import Batches
from aislewise.llm.kernels.ragged import from_byte_buffer, run_starts

SHARD_BITS = 14
SHARD_ROWS = 1 << SHARD_BITS

SHARD_UPDATE_SCHEMA = "shard bigint, offsets binary, cells binary"
SHARD_SCHEMA = "shard bigint, cells binary, totals array<double>"
LOOKUP_RESULT_SCHEMA = "block bigint, shard bigint, cells binary"


def split_into_shard_updates(rows: np.ndarray, deltas: np.ndarray) -> Batches:
    """Pack the ``deltas`` to add to ``rows`` into one update per shard. Rows must be distinct and sorted by shard."""
    if len(rows):
        starts = run_starts(rows >> SHARD_BITS)
        bounds = np.append(starts, len(rows))
        offsets = from_byte_buffer(
            (rows % SHARD_ROWS).astype("<u2").view(np.uint8), 2 * bounds
        )
        packed = from_byte_buffer(
            deltas.astype("<f4").ravel().view(np.uint8), 4 * deltas.shape[1] * bounds
        )
        columns = [
            rows[starts] >> SHARD_BITS,
            offsets.cast(pa.binary()),
            packed.cast(pa.binary()),
        ]
        yield pa.record_batch(columns, ["shard", "offsets", "cells"])


def summed(batches: Batches, width: int) -> Batches:
    """Sum updates into dense shards with their column ``totals``. The input must be sorted by shard."""
    for shard, updates in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        cells = np.zeros((SHARD_ROWS, width))
        n_rows = 0
        for update in updates:
            offsets = np.frombuffer(update["offsets"], "<u2")
            cells[offsets] += unpack_cells(update["cells"], width)
            n_rows = max(n_rows, int(offsets.max()) + 1)
        cells = cells[:n_rows].astype("<f4")
        yield pa.record_batch(
            {
                "shard": [shard],
                "cells": [cells.tobytes()],
                "totals": [cells.sum(0, np.float64)],
            }
        )


def replies(batches: Batches, width: int) -> Batches:
    """Look up the cells at the ``offsets`` each block requests. A shard must immediately precede its requests."""
    for row in iter_records(batches):
        if row["cells"].is_valid:
            cells = unpack_cells(row["cells"].as_py(), width)
        else:
            packed = cells.take(row["offsets"].values.to_numpy(), axis=0).tobytes()
            yield pa.record_batch(
                {
                    "block": [row["block"].as_py()],
                    "shard": [row["shard"].as_py()],
                    "cells": [packed],
                }
            )


def unpack_cells(packed: bytes, width: int) -> np.ndarray:
    """Deserialize packed float32 cells into a matrix with ``width`` columns."""
    return np.frombuffer(packed, "<f4").reshape(-1, width)


def iter_records(batches: Batches) -> Iterator[pa.StructScalar]:
    """Yield the rows of all batches as Arrow scalars, without converting their values to Python objects."""
    for batch in batches:
        yield from batch.to_struct_array()
