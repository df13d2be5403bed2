"""Sequential pattern mining: sequences of items that many members bought in the same order on different days.

Lines are shuffled by member once. Each pass broadcasts the frequent sequences of one length, and every task counts
their extensions within its own partition. If the number of items or candidates exceeds its limit, mining falls back
to ``pattern_growth``, which gives the same result but is slower because it reshuffles the members for each length.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import MEMBER_KEYS, MEMBER_MODEL
from aislewise.execution import checkpoint_with, checkpoint_to_parquet
from aislewise.functions.arrays import collect_sorted_set
from aislewise.kernels import timelines
from aislewise.operators.itemsets import compute_min_count
from aislewise.operators.leading_items import LeadingItems, SearchTooLargeError
from aislewise.operators.pattern_growth import grow_sequences
from aislewise.sources.tables import create_local_table

log = logging.getLogger(__name__)

MAX_CANDIDATES = 2_000_000


def mine_frequent_sequences(
    lines: DataFrame, min_support: float = MEMBER_MODEL.min_support
) -> DataFrame:
    """Return ``(items, n_members, support)`` for every sequence of two or more items that meets ``min_support``."""
    valid_lines = lines.dropna(subset=["member_id", "purchase_date", "item"])
    try:
        sequences, n_members = _mine_levelwise(valid_lines, min_support)
    except SearchTooLargeError:
        sequences, n_members = _grown(valid_lines, min_support)
    return sequences.withColumn("support", F.col("n_members") / n_members)


def _mine_levelwise(lines: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    items = LeadingItems.find(lines, MEMBER_KEYS, min_support)
    day = F.unix_date("purchase_date").cast("long") + 2 ** (timelines.DAY_BITS - 1)
    # Deduplicate to at most one event per leading item and day, regardless of how many lines a member has.
    events = F.collect_set(
        F.shiftleft(F.col("code").cast("long"), timelines.DAY_BITS) + day
    )
    member_events, metrics = checkpoint_with(
        items.encode(lines)
        .groupBy(*MEMBER_KEYS)
        .agg(events.alias("events"))
        .select("events"),
        n=F.count("*"),
    )
    min_count = compute_min_count(min_support, metrics["n"])
    n_codes = len(items.names)
    items.require_complete(min_count)

    sequence_counts: dict[tuple[int, ...], int] = {}
    prefixes = [(code,) for code in range(n_codes)]
    while prefixes:
        if len(sequence_counts) + len(prefixes) * n_codes > MAX_CANDIDATES:
            raise SearchTooLargeError(f"more than {MAX_CANDIDATES} candidate sequences")
        extensions = _count_frequent_extensions(
            member_events, prefixes, n_codes, min_count
        )
        sequence_counts.update(extensions)
        prefixes = list(extensions)
    rows = ((items.decode(codes), n) for codes, n in sequence_counts.items())
    return (
        create_local_table(
            lines.sparkSession, rows, "items array<string>, n_members bigint"
        ),
        metrics["n"],
    )


def _count_frequent_extensions(
    member_events: DataFrame,
    prefixes: list[tuple[int, ...]],
    n_codes: int,
    min_count: int,
) -> dict[tuple[int, ...], int]:
    broadcast_prefixes = member_events.sparkSession.sparkContext.broadcast(
        np.array(prefixes)
    )
    partial_counts = member_events.mapInArrow(
        lambda batches: timelines.count_extensions(
            batches, broadcast_prefixes.value, n_codes
        ),
        timelines.EXTENSION_SCHEMA,
    )
    totals = partial_counts.groupBy("prefix", "code").agg(F.sum("n_members").alias("n"))
    return {
        (*prefixes[row.prefix], row.code): row.n
        for row in totals.filter(F.col("n") >= min_count).collect()
    }


def _grown(lines: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    log.info("Too many candidate sequences to broadcast; growing lists by joins.")
    purchases = checkpoint_to_parquet(
        lines.groupBy(*MEMBER_KEYS, "item").agg(
            collect_sorted_set("purchase_date").alias("days")
        )
    )
    n_members = purchases.select(*MEMBER_KEYS).distinct().count()
    return (
        grow_sequences(purchases, compute_min_count(min_support, n_members)),
        n_members,
    )
