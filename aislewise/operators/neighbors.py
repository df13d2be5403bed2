"""Exact nearest-neighbor search for an item or a cart, without an all-pairs comparison.

Few items share a *rare* term, so they are paired directly. Items that share only *common* terms can be a
large part of the catalogue, but are interchangeable: all items with the same weights on the shared terms get
the same score, and ties are broken by name. Each item is therefore added to a *bucket* for every subset of its
common terms and weights. Buckets are sorted by name, and a search reads only the first entries of each matching
bucket. A later entry cannot rank higher, because all earlier ones score at least as much. Items with too many
common terms to enumerate their subsets are paired directly on all their terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import (
    SizedCheckpoint,
    checkpoint,
    measure,
    get_shuffle_partitions,
)
from aislewise.functions.arrays import dot, collect_sorted_set, non_empty_subsets
from aislewise.functions.nulls import zero_if_null
from aislewise.operators.features import ItemVectors
from aislewise.operators.ranking import top_k_per_group, with_row_index
from aislewise.operators.similarity import compute_dot_products

COMMON_TERM_HOLDERS = 256
MAX_COMMON_TERMS = 7
SCORE_DECIMALS = 6
CARTS_PER_SALT = 256


def similarity_order() -> list[Column]:
    """Return the sort order for matches. Scores are rounded so that floating-point noise cannot break a tie."""
    return [F.round("similarity", SCORE_DECIMALS).desc(), F.col("other")]


def get_top_matches(matches: DataFrame) -> DataFrame:
    """Return the top ``wanted`` ``other`` items per ``cart``, each with its maximum ``similarity`` and its ``rank``."""
    scores = matches.groupBy("cart", "wanted", "other").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k_per_group(scores, ["cart"], similarity_order(), F.col("wanted"))


@dataclass(frozen=True)
class NeighborIndex:
    """Precomputed ``pairs`` of ``(code, other, similarity)``, plus buckets (``shelves``) if any term is common."""

    pairs: DataFrame
    shelves: _CommonTermBuckets | None

    @classmethod
    def build(cls, vectors: ItemVectors) -> NeighborIndex:
        """Index the vectors. The index tables are checkpointed, so they can be reused across searches."""
        if vectors.most_holders <= COMMON_TERM_HOLDERS:
            return cls(measure(compute_dot_products(vectors.postings)).lookup, None)
        is_common = F.col("holders") > COMMON_TERM_HOLDERS
        common_terms = collect_sorted_set(F.struct("term", "weight")).alias("common")
        common_vectors = checkpoint(
            vectors.postings.filter(is_common).groupBy("code").agg(common_terms)
        )
        exceeds_term_limit = F.size("common") > MAX_COMMON_TERMS
        flagged_postings = vectors.postings.join(
            common_vectors.select("code", exceeds_term_limit.alias("wordy")),
            "code",
            "left",
        )
        bucketed_vectors = common_vectors.filter(~exceeds_term_limit)
        pairs = _add_common_term_scores(
            compute_dot_products(flagged_postings, ~is_common | F.col("wordy")),
            bucketed_vectors,
        )
        return cls(measure(pairs).lookup, _CommonTermBuckets.build(bucketed_vectors))

    def matches(self, cart_items: DataFrame) -> DataFrame:
        """Return candidates as ``(cart, wanted, other, similarity)`` for rows of ``(cart, wanted, code)``.

        Candidates may include the cart's own items and duplicates with lower scores. Apart from those, they are
        guaranteed to include the cart's top ``wanted`` items with positive similarity, at their full scores.
        """
        direct_matches = cart_items.join(self.pairs, "code").select(
            "cart", "wanted", "other", "similarity"
        )
        return (
            direct_matches
            if self.shelves is None
            else direct_matches.unionByName(self.shelves.matches(cart_items))
        )

    def nearest(self, items: DataFrame, k: int) -> DataFrame:
        """Return ``(code, other, similarity, rank)`` for each item's top ``k`` neighbors with positive similarity."""
        matches = self.matches(
            items.select(F.col("code").alias("cart"), F.lit(k).alias("wanted"), "code")
        )
        scores = (
            matches.filter(F.col("cart") != F.col("other"))
            .groupBy(F.col("cart").alias("code"), "other")
            .agg(F.max("similarity").alias("similarity"))
        )
        return top_k_per_group(scores, ["code"], similarity_order(), k)


def find_nearest_neighbors(vectors: ItemVectors, k: int = 2) -> DataFrame:
    """Return ``(item, rank, neighbor, similarity)`` for each item's ``k`` nearest neighbors that share a term with it."""
    catalogue = vectors.catalogue
    neighbors = NeighborIndex.build(vectors).nearest(catalogue.frame, k)
    decoded_df = catalogue.decode(
        catalogue.decode(neighbors, item="item"), "other", neighbor="item"
    )
    return decoded_df.select("item", "rank", "neighbor", "similarity")


def _add_common_term_scores(pairs: DataFrame, bucketed_vectors: DataFrame) -> DataFrame:
    """Add the common-term contribution to the scores of bucketed items that were paired on a rare term."""
    other_vectors = bucketed_vectors.select(
        F.col("code").alias("other"), F.map_from_entries("common").alias("other_common")
    )
    common_score = F.aggregate(
        "common",
        F.lit(0.0),
        lambda acc, entry: acc
        + entry["weight"]
        * zero_if_null(F.try_element_at("other_common", entry["term"])),
    )
    joined_df = pairs.join(bucketed_vectors, "code", "left").join(
        other_vectors, "other", "left"
    )
    return joined_df.select(
        "code",
        "other",
        (F.col("similarity") + zero_if_null(common_score)).alias("similarity"),
    )


@dataclass(frozen=True)
class _CommonTermBuckets:
    """Items bucketed by subsets of their common terms and weights.

    ``places`` has ``(terms, weights, place, code)`` per entry; ``sizes`` has ``(terms, weights, size)`` per bucket.
    """

    places: SizedCheckpoint
    sizes: SizedCheckpoint

    @classmethod
    def build(cls, common_vectors: DataFrame) -> _CommonTermBuckets:
        entries = common_vectors.select(
            "code", F.explode(non_empty_subsets(F.col("common"))).alias("part")
        ).select(
            F.col("part.term").alias("terms"),
            F.col("part.weight").alias("weights"),
            "code",
        )
        indexed_entries = measure(
            with_row_index(measure(entries), "place", ["code"], ["terms", "weights"])
        )
        return cls(
            indexed_entries,
            measure(
                indexed_entries.frame.groupBy("terms", "weights").agg(
                    F.count("*").alias("size")
                )
            ),
        )

    def matches(self, cart_items: DataFrame) -> DataFrame:
        cart_buckets = (
            cart_items.join(self.places.lookup, "code")
            .groupBy("cart", "wanted", "terms", F.col("weights").alias("own_weights"))
            .agg(F.count("*").alias("n_own"))
        )
        # The cart's own items may be the first entries of a bucket, so read that many extra entries.
        n_own_in_bucket = F.sum(
            F.when(F.col("own_weights") == F.col("weights"), F.col("n_own")).otherwise(
                0
            )
        )
        scan_depth = F.least(F.col("size"), F.col("wanted") + F.col("n_own")).cast(
            "int"
        )
        return (
            self.with_same_terms(cart_buckets)
            .groupBy("cart", "wanted", "terms", "weights", "size")
            .agg(
                F.max(dot(F.col("own_weights"), F.col("weights"))).alias("similarity"),
                n_own_in_bucket.alias("n_own"),
            )
            .withColumn("place", F.explode(F.sequence(F.lit(0), scan_depth - 1)))
            .join(self.places.lookup, ["terms", "weights", "place"])
            .select("cart", "wanted", F.col("code").alias("other"), "similarity")
        )

    def with_same_terms(self, touched: DataFrame) -> DataFrame:
        """Join rows with ``cart`` and ``terms`` columns to every bucket with the same terms.

        The join key is skewed towards a few very common terms. If the buckets are too large to broadcast, the carts
        of those terms are spread over several salts and their buckets are replicated for each salt.
        """
        if self.sizes.is_small:
            return touched.join(self.sizes.lookup, "terms")
        touched = checkpoint(touched)
        n_salts = F.least(
            F.ceil(F.count("*") / CARTS_PER_SALT),
            F.lit(4 * get_shuffle_partitions(touched.sparkSession)),
        )
        salt_counts = measure(
            touched.groupBy("terms").agg(n_salts.alias("n_salts"))
        ).lookup
        salted_carts = touched.join(salt_counts, "terms").withColumn(
            "salt", F.pmod(F.xxhash64("cart"), "n_salts")
        )
        salted_buckets = self.sizes.frame.join(salt_counts, "terms").withColumn(
            "salt", F.expr("explode(sequence(0, n_salts - 1))")
        )
        return (
            salted_carts.drop("n_salts")
            .join(salted_buckets.drop("n_salts").hint("merge"), ["terms", "salt"])
            .drop("salt")
        )
