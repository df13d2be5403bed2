"""Proportionate-fair (Pfair) scheduling of blocks, using only Spark expressions.

Block ``j`` (zero-based) of a stream with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline. This meets all deadlines, so
after any number of slots each stream is less than one block away from its share (Baruah et al., 1996).

The rule looks sequential but can be parallelised: a block is never delayed by a lower-priority one, and the set of
slots filled by the highest-priority blocks follows from running counts of their releases. Blocks are therefore ranked
by deadline, and the slots are recursively partitioned among narrower *bands* of ranks, which are then scheduled in
parallel. No step holds all streams in memory, so there may be as many streams as blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.execution import checkpoint, spread
from aislewise.functions.nulls import zero_if_null
from aislewise.sources.tables import create_local_table

SEGMENT_SLOTS = 512

# Preserve shares to the precision of a double.
_RESOLUTION = 10**17
_BANDS_PER_SPLIT = 16


@dataclass(frozen=True)
class PfairScheduler:
    """Schedules zero-indexed streams so that each gets ``quotas[stream]`` of every ``period`` slots."""

    quotas: tuple[int, ...]

    @classmethod
    def of_weights(cls, weights: Sequence[float]) -> PfairScheduler:
        """Create a scheduler with quotas proportional to the weights. Every positive weight gets a nonzero quota."""
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Weights must be finite and not negative")
        exact_weights = [_to_fraction(weight) for weight in weights]
        total = sum(exact_weights) or 1
        shares = [weight / total for weight in exact_weights]
        period = min(math.lcm(*(share.denominator for share in shares)), _RESOLUTION)
        return cls(tuple(math.ceil(share * period) for share in shares))

    @property
    def period(self) -> int:
        return max(sum(self.quotas), 1)

    def streams(self, spark: SparkSession) -> DataFrame:
        """Return the quotas as a ``(stream, quota)`` DataFrame."""
        return create_local_table(
            spark, enumerate(self.quotas), "stream int, quota bigint"
        )

    def release(self, stream: Column, block: Column) -> Column:
        """Return the ``release_slot`` of a block in the given stream."""
        return release_slot(block, self._quota(stream), self.period)

    def deadline(self, stream: Column, block: Column) -> Column:
        """Return the ``deadline_slot`` of a block in the given stream."""
        return deadline_slot(block, self._quota(stream), self.period)

    def schedule(
        self, spark: SparkSession, n_slots: int, segment_slots: int = SEGMENT_SLOTS
    ) -> DataFrame:
        """Run ``build_schedule`` on this scheduler's streams."""
        return build_schedule(self.streams(spark), self.period, n_slots, segment_slots)

    def _quota(self, stream: Column) -> Column:
        return F.get(F.lit(list(self.quotas)).cast("array<bigint>"), stream)


def release_slot(block: Column, quota: Column, period: int) -> Column:
    """Return the earliest slot a block may be scheduled in, or null for a zero-weight stream."""
    return _floor_divide_capped(
        _multiply_exact(block, F.lit(period)), F.when(quota > 0, quota)
    )


def deadline_slot(block: Column, quota: Column, period: int) -> Column:
    """Return a block's exclusive deadline slot, or null for a zero-weight stream."""
    return (
        _floor_divide_capped(
            _multiply_exact(block + 1, F.lit(period)) - 1, F.when(quota > 0, quota)
        )
        + 1
    )


def build_schedule(
    streams: DataFrame, period: int, n_slots: int, segment_slots: int = SEGMENT_SLOTS
) -> DataFrame:
    """Return ``(slot, stream, block)`` for the first ``n_slots`` slots. Deadline ties go to the smaller stream id.

    ``streams`` has one ``(stream, quota)`` row per stream, and the quotas sum to ``period``.
    ``segment_slots`` is the size of a unit of work, and has no effect on the result.
    """
    chunk_size = max(math.isqrt(n_slots), segment_slots)
    blocks, n_blocks = _rank_by_urgency(
        _generate_released_blocks(streams, period, n_slots, chunk_size)
    )
    slots = (
        streams.sparkSession.range(n_slots).toDF("slot").withColumn("band", F.lit(0))
    )
    width = segment_slots
    while width < n_blocks:
        width *= _BANDS_PER_SPLIT
    while width > segment_slots:
        width //= _BANDS_PER_SPLIT
        slots = checkpoint(_split_bands(slots, blocks, width, chunk_size))
    return _assign_band_slots(slots, blocks, width)


def _generate_released_blocks(
    streams: DataFrame, period: int, n_slots: int, chunk_size: int
) -> DataFrame:
    """Generate the blocks released within ``n_slots`` slots, with release and deadline, ``chunk_size`` at a time."""
    quota = F.col("quota")
    first_block = F.col("first")
    block = F.col("block")
    chunks = (
        streams.filter((quota > 0) & F.lit(n_slots > 0))
        .withColumn(
            "last",
            _floor_divide_capped(
                _multiply_exact(F.lit(n_slots), quota) - 1, F.lit(period)
            ),
        )
        .withColumn("first", F.explode(F.sequence(F.lit(0), "last", F.lit(chunk_size))))
    )
    return (
        spread(chunks, "stream", "first")
        .withColumn(
            "block",
            F.explode(
                F.sequence(first_block, F.least(first_block + chunk_size - 1, "last"))
            ),
        )
        .withColumns(
            {
                "release": release_slot(block, quota, period),
                "deadline": deadline_slot(block, quota, period),
            }
        )
        .select("stream", "block", "release", "deadline")
    )


def _rank_by_urgency(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return the blocks with a zero-based ``rank`` by deadline and then stream, and the total block count."""
    sorted_blocks = checkpoint(
        blocks.orderBy("deadline", "stream").withColumn(
            "rank", F.monotonically_increasing_id()
        )
    )
    # monotonically_increasing_id puts the partition id in the upper bits and the row index in the lower 33 bits.
    partition_id = F.shiftright("rank", 33).cast("int")
    row_index = F.col("rank") % (1 << 33)
    partition_sizes = dict(sorted_blocks.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    return (
        sorted_blocks.withColumn(
            "rank", F.get(F.lit(offsets), partition_id) + row_index
        ),
        offsets[-1],
    )


def _split_bands(
    slots: DataFrame, blocks: DataFrame, width: int, chunk_size: int
) -> DataFrame:
    """Split every band into sub-bands of ``width`` ranks, and assign each of its slots to one of them.

    For each boundary between sub-bands, a running *balance* increases by one when a block ranked before the boundary
    is released, and decreases by one at each slot of the band. When it reaches a new minimum below zero, no such
    block is pending, so the slot goes to a sub-band past that boundary. Balances are prefix sums within chunks of
    slots (the ``stretch`` column), and each chunk gets the minimum over the preceding chunks as its ``floor``.
    """
    boundaries = range(1, _BANDS_PER_SPLIT)
    sub_band = _integer_divide("rank", width)
    is_slot = F.isnull("place")
    releases = blocks.select(
        _integer_divide(sub_band, _BANDS_PER_SPLIT),
        "release",
        sub_band % _BANDS_PER_SPLIT,
    )
    deltas = {
        f"step{b}": F.count_if(F.col("place") < b) - F.count_if(is_slot)
        for b in boundaries
    }
    chunk_window = Window.partitionBy("band", "stretch").orderBy("slot")
    running_window, preceding_rows = (
        chunk_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    balances = checkpoint(
        slots.unionByName(
            releases.toDF("band", "slot", "place"), allowMissingColumns=True
        )
        .groupBy("band", "slot")
        .agg(
            F.max(is_slot).alias("is_slot"),
            *(delta.alias(name) for name, delta in deltas.items()),
        )
        .withColumn("stretch", _integer_divide("slot", chunk_size))
        .withColumns(
            {f"balance{b}": F.sum(f"step{b}").over(running_window) for b in boundaries}
        )
        .drop(*deltas)
    )
    preceding_chunks = (
        Window.partitionBy("band")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_mins = {
        b: F.least(
            F.min(F.col(f"opening{b}") + F.col(f"low{b}")).over(preceding_chunks),
            F.lit(0),
        )
        for b in boundaries
    }
    floors = (
        balances.groupBy("band", "stretch")
        .agg(
            *(F.max_by(f"balance{b}", "slot").alias(f"change{b}") for b in boundaries),
            *(F.min(f"balance{b}").alias(f"low{b}") for b in boundaries),
        )
        .withColumns(
            {
                f"opening{b}": zero_if_null(F.sum(f"change{b}").over(preceding_chunks))
                for b in boundaries
            }
        )
        .select(
            "band",
            "stretch",
            *(
                (running_mins[b] - F.col(f"opening{b}")).alias(f"floor{b}")
                for b in boundaries
            ),
        )
    )
    new_min_flags = (
        F.col(f"balance{b}")
        < F.least(F.min(f"balance{b}").over(preceding_rows), f"floor{b}")
        for b in boundaries
    )
    return (
        balances.join(floors.hint("merge"), ["band", "stretch"])
        .withColumn(
            "place", sum(is_new_min.cast("long") for is_new_min in new_min_flags)
        )
        .filter("is_slot")
        .select(
            "slot", (F.col("band") * _BANDS_PER_SPLIT + F.col("place")).alias("band")
        )
    )


def _assign_band_slots(slots: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """Assign each block, in rank order, the first free slot of its band at or after its release."""

    def assign_next_slot(acc: Column, release: Column) -> Column:
        def claim_slot(slot: Column) -> Column:
            free_slots = F.array_remove(acc["free"], F.coalesce(slot, F.lit(-1)))
            return F.struct(
                free_slots.alias("free"),
                F.array_append(acc["taken"], slot).alias("taken"),
            )

        # Wrap the slot expression in a single-element array so that it is evaluated only once.
        return F.transform(
            F.array(F.array_min(F.filter(acc["free"], lambda slot: slot >= release))),
            claim_slot,
        )[0]

    entry = F.struct("rank", "release", "stream", "block").alias("entry")
    blocks_and_slots = blocks.select(
        _integer_divide("rank", width).alias("band"), entry
    ).unionByName(slots, allowMissingColumns=True)
    initial_state = F.struct("free", F.array()).cast(
        "struct<free: array<bigint>, taken: array<bigint>>"
    )
    return (
        spread(blocks_and_slots, "band")
        .groupBy("band")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("entry"),
            F.collect_list("slot").alias("free"),
        )
        .withColumn(
            "slot",
            F.aggregate("entry.release", initial_state, assign_next_slot)["taken"],
        )
        .select(F.inline(F.arrays_zip("slot", "entry")))
        .filter(F.isnotnull("slot"))
        .select("slot", "entry.stream", "entry.block")
    )


def _integer_divide(value: Column | str, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _to_fraction(weight: float) -> Fraction:
    """Convert a float such as 0.1 or 1 / 3 to the simple fraction it represents, falling back to its exact value."""
    simplified = Fraction(weight).limit_denominator(10**6)
    return simplified if float(simplified) == weight else Fraction(weight)


def _multiply_exact(count: Column, factor: Column) -> Column:
    """Multiply as decimals, because slots times quotas can overflow 64 bits at a few billion blocks."""
    return count.cast("decimal(18, 0)") * factor.cast("decimal(18, 0)")


def _floor_divide_capped(dividend: Column, divisor: Column) -> Column:
    """Floor-divide, capping the quotient at 2 ** 59 (beyond any real schedule) so that it fits in a long."""
    return F.call_function(
        "div", F.least(dividend, _multiply_exact(F.lit(2**59), divisor)), divisor
    )
