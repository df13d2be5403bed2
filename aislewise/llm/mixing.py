"""Interleave sources to match target weights with proportionate-fair scheduling, using only Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import (
    checkpoint,
    checkpoint_with,
    get_shuffle_partitions,
    spread,
)
from aislewise.llm.pfair import (
    PfairScheduler,
    deadline_slot,
    release_slot,
    build_schedule,
)
from aislewise.llm.rows import pack_rows, unpack_rows

BLOCK_SIZE = 4

_RANGE_KEYS = ["stream", "part"]


class MixtureWeights(NamedTuple):
    """Relative weights by ``source``. Null is a valid source, and all unlisted sources share the ``others`` weight."""

    weights: Mapping[str | None, float]
    others: float = 0


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Weight each source by its size, damping larger-than-average sources with the power ``exponent``.

    Returns one ``(source, quota)`` row for every source, however small, with the weight measured in blocks.
    """
    n_blocks = _count_blocks(F.col("count"), block_size)
    source_counts, metrics = checkpoint_with(
        docs.groupBy(F.col("source").cast("string")).count(),
        n_blocks=F.sum(n_blocks),
        n_sources=F.count("*"),
    )
    mean_blocks = (
        metrics["n_blocks"] / metrics["n_sources"] if metrics["n_sources"] else 1
    )
    return source_counts.select(
        "source",
        F.least(
            n_blocks, F.ceil(n_blocks**exponent * mean_blocks ** (1 - exponent))
        ).alias("quota"),
    )


def mix_sources(
    docs: DataFrame,
    targets: MixtureWeights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``weight``, ``block``, ``release``, ``deadline``, ``slot`` and ``in_mix`` for every row.

    Each source is shuffled by a hash of ``doc_id`` and split into blocks of ``block_size`` rows; its last block may
    be shorter. Ordering the blocks by ``slot`` gives the mixture, in which every source stays less than one block
    from its target share. The mixture ends when a scheduled source has run out of blocks; later rows, and rows of
    zero-weight sources, get a null slot and are not ``in_mix``. Deadline ties go to the source listed first. Rows
    with null or duplicate ids are treated like any others, and empty input gives empty output.

    ``targets`` may also be a ``(source, quota)`` table of any size with integer weights. Its sources are ordered
    by name, null first, and sources missing from it have zero weight.
    """
    output_cols = ["weight", "block", "release", "deadline", "slot", "in_mix"]
    return unpack_rows(
        _assign_slots(docs, targets, block_size, seed),
        **{name: F.col(name) for name in output_cols},
    )


def select_mixture(
    docs: DataFrame,
    targets: MixtureWeights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``mix_sources`` marks as ``in_mix``, unchanged and in mixture order."""
    return unpack_rows(
        _assign_slots(docs, targets, block_size, seed)
        .filter("in_mix")
        .orderBy("slot", "position")
    )


def _assign_slots(
    docs: DataFrame, targets: MixtureWeights | DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Number each stream's rows within hash ranges, offset by the sizes of the preceding ranges, and assign slots.

    No task sorts a whole source, and the result does not depend on the number of ranges. Each range's offset, quota
    and slots are unioned in as metadata rows, so the documents are shuffled only once and nothing is broadcast.
    """
    if block_size < 1:
        raise ValueError("A block has at least one row")
    stream, streams, period = (
        _streams_from_weights(docs, targets)
        if isinstance(targets, MixtureWeights)
        else _streams_from_table(targets)
    )
    rows = _with_shuffle_key(docs, stream, seed)
    # Break ties between duplicate ids by content, so that row numbering is deterministic across task retries.
    hashable_cols = [
        F.col("doc").getField(name)
        for name, dtype in docs.dtypes
        if not re.search("map<|variant", dtype)
    ]
    running_window = Window.partitionBy(*_RANGE_KEYS).orderBy(
        "draw", F.xxhash64(*hashable_cols)
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = (
        F.max("earlier").over(running_window) + F.count("draw").over(running_window) - 1
    )
    quota, block = F.col("quota"), F.col("block")
    return (
        rows.unionByName(
            _get_slots_by_range(rows, streams, period, block_size),
            allowMissingColumns=True,
        )
        .withColumns({"position": position, "quota": F.max(quota).over(running_window)})
        .withColumn(
            "block", F.coalesce(block, _block_index(F.col("position"), block_size))
        )
        .withColumn(
            "slot", F.max("slot").over(Window.partitionBy(*_RANGE_KEYS, "block"))
        )
        .filter(F.isnotnull("draw"))
        .withColumns(
            {
                "weight": F.coalesce(quota / period, F.lit(0.0)),
                "release": release_slot(block, quota, period),
                "deadline": deadline_slot(block, quota, period),
                "in_mix": F.isnotnull("slot"),
            }
        )
    )


def _streams_from_weights(
    docs: DataFrame, targets: MixtureWeights
) -> tuple[Column, DataFrame, int]:
    """Return the stream id column, the ``(stream, quota)`` table and its period. Unlisted sources use the last stream."""
    scheduler = PfairScheduler.of_weights([*targets.weights.values(), targets.others])
    sources = list(targets.weights)
    source = F.col("source").cast("string")
    source_index = (
        F.nullif(
            F.array_position(F.lit(sources).cast("array<string>"), source), F.lit(0)
        )
        - 1
    )
    null_source_index = F.when(
        source.isNull(), sources.index(None) if None in sources else None
    )
    return (
        F.coalesce(source_index, null_source_index, F.lit(len(sources))).cast("int"),
        scheduler.streams(docs.sparkSession),
        scheduler.period,
    )


def _streams_from_table(targets: DataFrame) -> tuple[Column, DataFrame, int]:
    """Like ``_streams_from_weights``, but stream ids are non-null strings that preserve the sort order of the sources."""
    stream = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    quota = F.col("quota")
    stream_quotas = targets.groupBy(stream.alias("stream")).agg(
        F.sum(quota).alias("quota")
    )
    streams, metrics = checkpoint_with(
        stream_quotas,
        period=F.sum(quota),
        n_unfit=F.count_if((quota < 0) | (quota % 1 != 0)),
    )
    if metrics["n_unfit"]:
        raise ValueError("Quotas must be whole numbers and not negative")
    return (
        stream,
        streams.withColumn("quota", quota.cast("long")),
        int(metrics["period"] or 1),
    )


def _with_shuffle_key(docs: DataFrame, stream: Column, seed: int) -> DataFrame:
    """Pack each row with its ``stream``, a pseudorandom sort key ``draw``, and that key's hash range ``part``."""
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    hash_range = F.shiftright(
        shuffle_key, 64 - (16 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    ).alias("part")
    return pack_rows(
        docs, stream.alias("stream"), hash_range, shuffle_key.alias("draw")
    )


def _get_slots_by_range(
    rows: DataFrame, streams: DataFrame, period: int, block_size: int
) -> DataFrame:
    """Return each ``block`` a range overlaps, its ``slot`` if it is in the mix, and the range's row offset ``earlier``."""
    range_offset = F.sum("count").over(
        Window.partitionBy("stream").orderBy("part")
    ) - F.col("count")
    ranges = checkpoint(
        rows.groupBy(*_RANGE_KEYS).count().withColumn("earlier", range_offset)
    )
    block_counts = ranges.groupBy("stream").agg(
        _count_blocks(F.sum("count"), block_size).alias("n_blocks")
    )
    stream_stats = checkpoint(
        streams.join(block_counts.hint("merge"), "stream", "left").fillna(
            {"n_blocks": 0}
        )
    )
    # At least one stream is guaranteed to run out of blocks within this many slots.
    horizon = (
        stream_stats.agg(
            F.min(deadline_slot(F.col("n_blocks"), F.col("quota"), period))
        ).first()[0]
        or 0
    )
    schedule = checkpoint(build_schedule(stream_stats, period, horizon))
    first_missing_blocks = stream_stats.select(
        "stream", F.col("n_blocks").alias("block")
    )
    cutoff_slot = (
        schedule.join(first_missing_blocks.hint("merge"), ["stream", "block"])
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    block_bounds = (
        _block_index(F.col("earlier") + offset, block_size)
        for offset in (0, F.col("count") - 1)
    )
    ranges_with_quota = spread(
        ranges.join(stream_stats.hint("merge"), "stream", "left"), *_RANGE_KEYS
    )
    blocks = ranges_with_quota.select(
        *_RANGE_KEYS,
        "earlier",
        "quota",
        F.explode(F.sequence(*block_bounds)).alias("block"),
    )
    return blocks.join(
        schedule.filter(F.col("slot") < cutoff_slot).hint("merge"),
        ["stream", "block"],
        "left",
    )


def _block_index(position: Column, block_size: int) -> Column:
    return F.call_function("div", position, F.lit(block_size))


def _count_blocks(n_rows: Column, block_size: int) -> Column:
    return _block_index(n_rows + (block_size - 1), block_size)
