"""All-pairs item-to-item similarity.

Output size is quadratic in the number of items that share a term, so the self-joins are partitioned into tiles
of bounded size. For top-k neighbors per item use ``neighbors`` instead, which does not enumerate all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint, spread
from aislewise.functions.nulls import zero_if_null
from aislewise.operators.cooccurrence import symmetrize_pairs
from aislewise.operators.features import ItemVectors

TILE_ITEMS = 256


def compute_dot_products(
    postings: DataFrame, probe_condition: Column | None = None
) -> DataFrame:
    """Return ``(code, other, similarity)`` in both directions for items that share a term.

    ``postings`` has ``code``, ``term``, ``weight`` and ``holders`` (the number of items with the term). With
    ``probe_condition``, a shared term contributes only if the condition holds for the posting of at least one of
    the two items. The join key is salted with a tile number, so a skewed term is split across many tasks.
    """
    postings = postings.withColumn(
        "starts", F.lit(True) if probe_condition is None else probe_condition
    )
    n_tiles = F.ceil(F.col("holders") / TILE_ITEMS)
    left = postings.filter("starts").select(
        "term",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        "code",
        "weight",
    )
    right = postings.select(
        "term",
        F.pmod(F.xxhash64("code"), n_tiles).alias("tile"),
        F.col("code").alias("other"),
        F.col("weight").alias("other_weight"),
        "starts",
    )
    pairs = (
        spread(left, "term", "tile")
        .join(spread(right, "term", "tile").hint("merge"), ["term", "tile"])
        .filter((F.col("code") < F.col("other")) | ~F.col("starts"))
        .groupBy(
            F.least("code", "other").alias("low"),
            F.greatest("code", "other").alias("high"),
        )
        .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
    )
    return symmetrize_pairs(pairs, "low", "high")


def find_similar_pairs(vectors: ItemVectors, include_zero: bool = False) -> DataFrame:
    """Return ``(item_a, item_b, similarity, line_pairs)``, sorted by descending dot product.

    ``line_pairs`` is the number of purchase line pairs that the row represents.
    """
    scores = compute_dot_products(vectors.postings).toDF(
        "code_a", "code_b", "similarity"
    )
    if include_zero:
        all_pairs = _generate_ordered_pairs(
            vectors.catalogue.frame.select("code"), vectors.catalogue.size
        )
        scores = all_pairs.join(scores, ["code_a", "code_b"], "left").fillna(
            {"similarity": 0.0}
        )
    decoded = vectors.catalogue.decode(
        checkpoint(scores), "code_a", item_a="item", n_lines_a="n_lines"
    )
    decoded = vectors.catalogue.decode(
        decoded, "code_b", item_b="item", n_lines_b="n_lines"
    )
    return _build_similarity_table(decoded, F.col("similarity")).orderBy(
        F.desc("similarity"), "item_a", "item_b"
    )


def compute_single_slot_similarity(vectors: ItemVectors, slot: int = 0) -> DataFrame:
    """Score all item pairs on one hash slot; like ``find_similar_pairs``, but unsorted and with zeros included."""
    weights = vectors.only(slot).postings.select("code", "weight")
    items = vectors.catalogue.frame.join(weights, "code", "left").withColumn(
        "weight", zero_if_null("weight")
    )
    return _build_similarity_table(
        _generate_ordered_pairs(items, vectors.catalogue.size),
        F.col("weight_a") * F.col("weight_b"),
    )


def _generate_ordered_pairs(items: DataFrame, n_items: int) -> DataFrame:
    """Return all ordered pairs of distinct items via a tiled self-join, with columns suffixed ``_a`` and ``_b``."""
    item_tile = F.floor(F.col("code") / TILE_ITEMS).cast("int")
    all_tiles = F.explode(
        F.sequence(F.lit(0), F.lit(max(1, math.ceil(n_items / TILE_ITEMS)) - 1))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        columns = [F.col(name).alias(f"{name}_{suffix}") for name in items.columns]
        tiled = items.select(
            item_tile.alias(f"tile_{suffix}"),
            all_tiles.alias(f"tile_{other_suffix}"),
            *columns,
        )
        return spread(tiled, "tile_a", "tile_b")

    joined = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"]
    )
    return joined.filter(F.col("code_a") != F.col("code_b")).drop("tile_a", "tile_b")


def _build_similarity_table(pairs: DataFrame, similarity: Column) -> DataFrame:
    line_pairs = F.col("n_lines_a") * F.col("n_lines_b")
    return pairs.select(
        "item_a",
        "item_b",
        similarity.alias("similarity"),
        line_pairs.alias("line_pairs"),
    )
