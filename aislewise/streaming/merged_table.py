"""Keyed upserts on plain Parquet, for streaming jobs without access to a transactional table format."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import DataFrame

from aislewise.sources.folders import Location
from aislewise.sources.tables import create_local_table

SEED_BATCH = -1

ALWAYS_REWRITE_BYTES = 64 << 20
MAX_PENDING_SHARE = 0.25
MAX_PENDING_BATCHES = 64


@dataclass(frozen=True)
class MergedTable:
    """A table with one immutable directory per batch, holding a full snapshot (``whole``) or a delta (``changes``).

    ``merge`` must combine rows with the same key associatively, like a sum or a set union. A small table is
    rewritten on every batch. A large table accumulates deltas, which are merged on read, until their size justifies
    a new snapshot; in the meantime, many small deltas are compacted into one directory (``gathered``). A directory
    is visible only once it is complete, and a batch with a complete directory is skipped, so replays are idempotent.
    """

    location: Location
    schema: str
    merge: Callable[[DataFrame], DataFrame] = methodcaller("distinct")

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state prior to the batch ID ``before``."""
        versions = self._live_versions(before)
        df = self._rows(versions)
        return self.merge(df) if len(versions) > 1 else df

    def seed(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot of a new table. Do nothing if the table already exists."""
        if not self._live_versions():
            self.replace(build_initial_df(), SEED_BATCH)

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge one batch's rows into the table."""
        if self.has(batch_id):
            return
        versions = self._live_versions()
        snapshot_size, *delta_sizes = [version.n_bytes() for version in versions] or [0]
        if snapshot_size <= max(
            ALWAYS_REWRITE_BYTES, sum(delta_sizes) / MAX_PENDING_SHARE
        ):
            self._write(
                self.merge(changes_df.unionByName(self._rows(versions))),
                batch_id,
                "whole",
            )
        elif len(delta_sizes) >= MAX_PENDING_BATCHES:
            self._write(
                self.merge(changes_df.unionByName(self._rows(versions[1:]))),
                batch_id,
                "gathered",
            )
        else:
            self._write(self.merge(changes_df), batch_id, "changes")

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the full snapshot of the table as of ``batch_id``."""
        if not self.has(batch_id):
            self._write(df, batch_id, "whole")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed to the table. A stream only ever replays its last batch."""
        last_batch_id = self.last_batch()
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.location.path} is at batch {last_batch_id}, not {batch_id}; was its checkpoint lost?"
            )
        return last_batch_id == batch_id

    def last_batch(self) -> float:
        """Return the ID of the latest committed batch, or negative infinity for a new table."""
        versions = self._live_versions()
        return _parse_batch_id(versions[-1]) if versions else -math.inf

    def superseded(self) -> list[Location]:
        """List the directories a retention job can delete: those not needed by readers or a replay of the last batch."""
        last_batch_id = self.last_batch()
        retained_versions = self._live_versions(before=last_batch_id)
        return [
            child
            for child in self.location.children()
            if _parse_batch_id(child) < last_batch_id and child not in retained_versions
        ]

    def _live_versions(self, before: float = math.inf) -> list[Location]:
        """Return the latest complete snapshot and the complete deltas after it, skipping those already compacted."""
        versions, is_compacted = [], False
        for child in reversed(self.location.children()):
            is_snapshot = "-whole-" in child.name
            if (
                _parse_batch_id(child) < before
                and (is_snapshot or not is_compacted)
                and child.is_complete()
            ):
                versions.insert(0, child)
                is_compacted = "-gathered-" in child.name
                if is_snapshot:
                    break
        return versions

    def _rows(self, versions: list[Location]) -> DataFrame:
        spark = self.location.spark
        if not versions:
            return create_local_table(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        (
            self.location
            / f"{batch_id - SEED_BATCH:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        ).write(df)


def _parse_batch_id(version: Location) -> int:
    return int(version.name.partition("-")[0]) + SEED_BATCH
