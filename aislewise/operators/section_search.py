"""Balanced partitioning of frequent items into sections, keeping co-purchased items in the same section."""

from __future__ import annotations

import math
from itertools import combinations, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_MODEL, BasketModel
from aislewise.execution import checkpoint, checkpoint_with, measure, spread
from aislewise.functions.nulls import zero_if_null
from aislewise.kernels import swaps
from aislewise.operators.cooccurrence import Cooccurrence
from aislewise.operators.ranking import with_row_index

BLOCK_ITEMS = 512


def assign_sections(
    lines: DataFrame,
    n_sections: int = 7,
    model: BasketModel = VISIT_MODEL,
    n_starts: int = 8,
) -> DataFrame:
    """Return ``(item, n_visits, section_no, affinity)`` such that no swap of two items increases total affinity.

    An item's affinity is the sum of its co-occurrence counts with the other items in its section. Items are split
    into blocks, and two blocks at a time are optimised while the rest stay fixed, which bounds the matrix size per
    task. ``n_starts`` tasks run a local search from different initial permutations, and the best result is kept.
    The search is deterministic and stops when no pair of blocks can be improved.
    """
    counts = Cooccurrence.of_frequent_items(lines, model)
    frequent_items = measure(counts.items())
    # Zero-weight self-loops keep items with no co-occurrences in the search.
    self_loops = frequent_items.frame.select(
        "code", F.col("code").alias("other"), F.lit(0).alias("n")
    )
    edges = checkpoint(counts.links().unionByName(self_loops))
    layout = with_row_index(frequent_items, "position", ["code"]).select(
        "code",
        F.floor(F.col("position") / BLOCK_ITEMS).alias("block"),
        (F.col("position") % n_sections).alias("section"),
    )

    block_pairs = list(
        combinations(range(max(2, math.ceil(frequent_items.n_rows / BLOCK_ITEMS))), 2)
    )
    n_converged = 0
    for blocks in cycle(block_pairs):
        layout, gain = _optimise_blocks(layout, edges, blocks, n_sections, n_starts)
        n_converged = 1 if gain else n_converged + 1
        if n_converged == len(block_pairs):
            break

    affinity = F.sum(F.when(F.col("section") == F.col("other_section"), F.col("n")))
    assignments = (
        _locate(edges, layout)
        .groupBy("code", "section")
        .agg(affinity.alias("affinity"))
    )
    return counts.catalogue.decode(
        assignments.join(frequent_items.lookup, "code"), item="item"
    ).select(
        "item",
        F.col("freq").alias("n_visits"),
        (F.col("section") + 1).alias("section_no"),
        "affinity",
    )


def _locate(edges: DataFrame, layout: DataFrame) -> DataFrame:
    return edges.join(layout, "code").join(
        layout.toDF("other", "other_block", "other_section"), "other"
    )


def _optimise_blocks(
    layout: DataFrame,
    edges: DataFrame,
    blocks: tuple[int, ...],
    n_sections: int,
    n_starts: int,
) -> tuple[DataFrame, int]:
    """Apply the best reassignment found for the items in ``blocks``, and return the new layout and affinity gain."""
    other_code = F.when(F.col("other_block").isin(*blocks), F.col("other")).otherwise(
        -1
    )
    trials = (
        _locate(edges, layout)
        .filter(F.col("block").isin(*blocks))
        .groupBy("code", "section", other_code.alias("other"), "other_section")
        .agg(F.sum("n").alias("n"))
        .withColumn("start", F.explode(F.lit(list(range(n_starts)))))
    )
    reassignments = (
        spread(trials, "start")
        .groupBy("start")
        .applyInArrow(
            lambda table: swaps.propose_sections(table, n_sections),
            swaps.PROPOSAL_SCHEMA,
        )
        .orderBy(F.desc("gain"), "start")
        .limit(1)
        .select(
            F.explode(F.map_from_arrays("codes", "sections")).alias("code", "moved_to"),
            "gain",
        )
    )
    updated, metrics = checkpoint_with(
        layout.join(F.broadcast(reassignments), "code", "left"),
        gain=zero_if_null(F.max("gain")),
    )
    return (
        updated.select(
            "code", "block", F.coalesce("moved_to", "section").alias("section")
        ),
        metrics["gain"],
    )
