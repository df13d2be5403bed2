"""Connected components and PageRank centrality on the item co-purchase graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import (
    checkpoint,
    checkpoint_with,
    measure,
    checkpoint_to_parquet,
)
from aislewise.functions.nulls import zero_if_null
from aislewise.operators.cooccurrence import Cooccurrence, symmetrize_pairs
from aislewise.operators.itemsets import Itemsets

_STEPS_PER_CHECKPOINT = 4
_LINKS_PER_ROW = 4096


def find_affinity_groups(itemsets: Itemsets) -> DataFrame:
    """Return ``(item, group_item, group_size, n_links)`` for the components of frequent pairs with lift above 1."""

    def get_itemset_counts(size: int, *column_names: str) -> DataFrame:
        df = itemsets.frame.filter(F.size("items") == size)
        # Decimals keep the comparison of products exact beyond 64 bits.
        return df.select(
            *(F.get("items", i) for i in range(size)), F.col("freq").cast("decimal(18)")
        ).toDF(*column_names)

    associated_pairs = (
        get_itemset_counts(2, "a", "b", "both")
        .join(get_itemset_counts(1, "a", "freq_a"), "a")
        .join(get_itemset_counts(1, "b", "freq_b"), "b")
        .filter(F.col("both") * itemsets.n_baskets > F.col("freq_a") * F.col("freq_b"))
    )
    edges = checkpoint(
        symmetrize_pairs(associated_pairs.select("a", "b"), "a", "b", ("item", "other"))
    )
    components = find_connected_components(edges)
    component_sizes = components.groupBy("group_item").agg(
        F.count("*").alias("group_size")
    )
    degrees = edges.groupBy("item").agg(F.count("*").alias("n_links"))
    return components.join(component_sizes, "group_item").join(degrees, "item")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(item, group_item)`` with the smallest item reachable over symmetric ``(item, other)`` edges.

    Labels are parent pointers that form trees. In each iteration an item adopts its grandparent, which halves the
    tree depth, and propagates it to its neighbours and their parents, which hooks whole trees together (FastSV;
    Zhang, Azad and Hu, 2020). A chain of n items therefore converges in about log n iterations.
    """
    labels = checkpoint(
        edges.groupBy("item").agg(F.least("item", F.min("other")).alias("label"))
    )
    while True:
        nodes = labels.join(labels.toDF("label", "above"), "label").select(
            "item", "label", "above"
        )
        messages = edges.join(
            nodes.select(F.col("item").alias("other"), "above"), "other"
        ).join(labels, "item")
        candidate_labels = messages.select(
            F.explode(F.array("item", "label")).alias("item"), "above"
        )
        # A regular checkpoint would retain the planner's size estimate, which the self-joins cube in every iteration.
        updated_labels = checkpoint_to_parquet(
            nodes.withColumnRenamed("label", "previous")
            .unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy("item")
            .agg(F.min("above").alias("label"), F.min("previous").alias("previous"))
        )
        labels = updated_labels.drop("previous")
        if updated_labels.filter(F.col("label") != F.col("previous")).isEmpty():
            return labels.toDF("item", "group_item")


def compute_pagerank(
    lines: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``(item, strength, score)`` from PageRank with edges weighted by shared visits. Scores sum to 1.

    Dangling nodes (items without edges) distribute their score over all items. They have no incoming edges either,
    so the base score that every item receives can be precomputed instead of aggregated in each iteration.
    Iteration stops once the total absolute change in scores is within ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-14:
        raise ValueError(
            "The scores converge only for a damping in [0, 1) and a tolerance of at least 1e-14"
        )
    counts = Cooccurrence.count(lines)
    catalogue = counts.catalogue
    strengths = measure(
        counts.links().groupBy("code").agg(F.sum("n").alias("strength"))
    )
    base_score = (1 - damping) / (
        max(catalogue.size, 1) - damping * (catalogue.size - strengths.n_rows)
    )
    transition = F.struct(
        "other", (damping * F.col("n") / F.col("strength")).alias("share")
    )
    out_edges = checkpoint(
        counts.links()
        .join(strengths.lookup, "code")
        .groupBy("code", F.floor(F.col("other") / _LINKS_PER_ROW).alias("part"))
        .agg(F.collect_list(transition).alias("flows"))
    )

    def propagate(scores: DataFrame) -> DataFrame:
        """Advance ``score`` by one iteration, along with ``previous`` so that convergence can be measured."""
        messages = out_edges.join(strengths.as_lookup(scores), "code").select(
            F.inline("flows"), "score", "previous"
        )
        aggs = [
            (base_score + F.sum(F.col("share") * F.col(name))).alias(name)
            for name in ("score", "previous")
        ]
        return messages.groupBy(F.col("other").alias("code")).agg(*aggs)

    initial = F.lit(base_score / (1 - damping))
    scores = propagate(
        strengths.frame.withColumns({"score": initial, "previous": initial})
    ).withColumn("previous", initial)
    delta = math.inf
    while delta > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = propagate(scores)
        scores, metrics = checkpoint_with(
            scores, moved=zero_if_null(F.sum(F.abs(F.col("score") - F.col("previous"))))
        )
        delta = metrics["moved"]
    return (
        catalogue.frame.join(strengths.lookup, "code", "left")
        .join(strengths.as_lookup(scores), "code", "left")
        .select(
            "item",
            zero_if_null("strength").alias("strength"),
            F.coalesce("score", F.lit(base_score)).alias("score"),
        )
    )
