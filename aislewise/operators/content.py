"""Content-based recommendations, using the TF-IDF similarity of item names to the items in a cart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.defaults import NUM_HASH_FEATURES, MEMBER_KEYS, NUM_RECOMMENDATIONS
from aislewise.execution import (
    get_broadcast_limit,
    checkpoint,
    checkpoint_with,
    run_concurrently,
    measure,
    spread,
)
from aislewise.functions.arrays import smallest_missing_codes
from aislewise.kernels import shortlists
from aislewise.operators.baskets import build_request_carts
from aislewise.operators.catalogue import Catalogue
from aislewise.operators.features import ItemVectors
from aislewise.operators.neighbors import (
    SCORE_DECIMALS,
    NeighborIndex,
    get_top_matches,
    similarity_order,
)
from aislewise.sources.tables import request_table

MAX_SHORTLIST_ITEMS = 1024
_BYTES_PER_ENTRY = 24


@dataclass(frozen=True)
class ContentRecommender:
    """Content-based recommender that is fitted once on purchase lines and reused for any number of carts.

    A candidate's ``similarity`` is its maximum dot product with a known item in the cart. Candidates with zero
    similarity are eligible, and ties are broken by name. A cart with no known items gets no recommendations.
    """

    catalogue: Catalogue
    index: NeighborIndex

    @classmethod
    def fit(
        cls, lines: DataFrame, num_features: int | None = NUM_HASH_FEATURES
    ) -> ContentRecommender:
        """Compute and index the TF-IDF vectors of the items sold in ``lines``."""
        return cls.of_vectors(ItemVectors.of_names(lines, num_features))

    @classmethod
    def of_vectors(cls, vectors: ItemVectors) -> ContentRecommender:
        """Build a recommender from precomputed item vectors."""
        return cls(vectors.catalogue, NeighborIndex.build(vectors))

    def recommend(
        self, purchased_items: Sequence[str], top_n: int = NUM_RECOMMENDATIONS
    ) -> list[str]:
        """Return the names of the ``top_n`` recommended items for a single cart."""
        request = request_table(
            self.catalogue.frame.sparkSession, [purchased_items], top_n
        )
        recommendations = self._named(
            self._from_index(self._carts(request)), "request_id"
        )
        return [row.item for row in recommendations.orderBy("rank").collect()]

    def for_requests(self, requests: DataFrame) -> DataFrame:
        """Return ``(request_id, rank, item, similarity)`` for a log of ``request_id, purchased_items, top_n``."""
        return self._answer(self._carts(requests), "request_id")

    def for_members(
        self, lines: DataFrame, top_n: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return ``(member_id, rank, item, similarity)``, using each member's full purchase history as the cart."""
        members = self.catalogue.baskets(
            lines.filter(F.isnotnull("member_id")), MEMBER_KEYS
        ).filter(F.size("codes") > 0)
        carts = members.select(
            F.col("member_id").alias("cart"), F.lit(top_n).alias("wanted"), "codes"
        )
        return self._answer(carts, "member_id")

    def for_requests_with_repeats(self, requests: DataFrame) -> DataFrame:
        """Like ``for_requests``, but rank pairs of purchase *lines*.

        An item can therefore occupy several ranks, and one cart item can recommend another. Line pairs are never
        materialised: each item pair occupies one rank per line pair.
        """
        cart_items = checkpoint(self._holdings(requests))
        candidates = cart_items.join(self._partner_lists(cart_items), "code").select(
            "cart",
            "wanted",
            F.inline(F.slice("partners", 1, F.least("wanted", F.size("partners")))),
        )
        rank_window = Window.partitionBy("cart").orderBy(
            *similarity_order(), F.desc("similarity")
        )
        last_rank = F.sum("line_pairs").over(
            rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        first_rank = F.col("last_rank") - F.col("line_pairs") + 1
        ranked = (
            candidates.withColumn("last_rank", last_rank)
            .filter(first_rank <= F.col("wanted"))
            .withColumn(
                "rank",
                F.explode(F.sequence(first_rank, F.least("last_rank", "wanted"))),
            )
        )
        return self._named(ranked, "request_id")

    def _holdings(self, requests: DataFrame) -> DataFrame:
        items = build_request_carts(requests).withColumn("item", F.explode("items"))
        return self.catalogue.encode(items).select(
            F.col("request_id").alias("cart"), "wanted", "code"
        )

    def _carts(self, requests: DataFrame) -> DataFrame:
        return (
            self._holdings(requests)
            .groupBy("cart", "wanted")
            .agg(F.collect_set("code").alias("codes"))
        )

    def _answer(self, carts: DataFrame, id_column: str) -> DataFrame:
        """Score carts map-side from broadcast shortlists, falling back to the full index for those that need more.

        A cart excludes at most one shortlist entry per cart item, so a shortlist whose length is the cart size
        plus ``wanted`` gives the same result as the full neighbour list.
        """
        if self._depth == 0:
            return self._named(self._from_index(checkpoint(carts)), id_column)
        required_depth = F.least(
            F.col("wanted").cast("long") + F.size("codes"), F.lit(self.catalogue.size)
        )
        fits_shortlist = required_depth <= self._depth
        (carts, metrics), shortlists_bc = run_concurrently(
            carts.sparkSession,
            partial(checkpoint_with, carts, n_large=F.count_if(~fits_shortlist)),
            lambda: self._shortlists,
        )
        recommendations = carts.filter(fits_shortlist).mapInArrow(
            lambda batches: shortlists.recommend_for_carts(
                batches, shortlists.NeighborLists(*shortlists_bc.value)
            ),
            shortlists.RECOMMENDATION_SCHEMA,
        )
        if metrics["n_large"]:
            recommendations = recommendations.unionByName(
                self._from_index(carts.filter(~fits_shortlist)).drop("wanted")
            )
        return self._named(recommendations, id_column)

    def _from_index(self, carts: DataFrame) -> DataFrame:
        cart_items = spread(
            carts.select("cart", "wanted", F.explode("codes").alias("code")),
            "cart",
            "code",
        )
        excluded = cart_items.select("cart", F.col("code").alias("other"))
        candidates = self.index.matches(cart_items).join(
            excluded.hint("merge"), excluded.columns, "left_anti"
        )
        return get_top_matches(candidates.unionByName(self._fillers(carts)))

    @cached_property
    def _depth(self) -> int:
        """The shortlist length, capped so that all shortlists together fit within the broadcast limit."""
        max_entries = (
            get_broadcast_limit(self.catalogue.frame.sparkSession) // _BYTES_PER_ENTRY
        )
        return min(MAX_SHORTLIST_ITEMS, max_entries // max(self.catalogue.size, 1))

    @cached_property
    def _shortlists(self) -> Broadcast:
        neighbors = self.index.nearest(self.catalogue.frame, self._depth)
        entries = (
            neighbors.drop("rank")
            .withColumn("rounded", F.round("similarity", SCORE_DECIMALS))
            .toArrow()
        )
        neighbor_lists = shortlists.build_neighbor_lists(
            entries, self.catalogue.size, self._depth
        )
        # A plain tuple can be unpickled on executors that do not have this library.
        return neighbors.sparkSession.sparkContext.broadcast(tuple(neighbor_lists))

    def _fillers(self, carts: DataFrame) -> DataFrame:
        """Return the first items by name not in each cart, as zero-similarity padding when too few score higher."""
        fallback_codes = F.explode(
            smallest_missing_codes(F.col("codes"), F.col("wanted"), self.catalogue.size)
        )
        return carts.select(
            "cart",
            "wanted",
            fallback_codes.alias("other"),
            F.lit(0.0).alias("similarity"),
        )

    def _partner_lists(self, cart_items: DataFrame) -> DataFrame:
        """Return each cart item's top ``partners``, up to the largest ``wanted`` of any cart that contains it."""
        items = checkpoint(
            cart_items.groupBy("code").agg(F.max("wanted").alias("wanted"))
        )
        queries = items.withColumns({"cart": F.col("code"), "codes": F.array("code")})
        matches = (
            self.index.matches(queries)
            .filter(F.col("cart") != F.col("other"))
            .unionByName(self._fillers(queries))
        )
        top_matches = self.catalogue.decode(
            get_top_matches(matches), "cart", own_lines="n_lines"
        )
        # Cap the line pair count at ``wanted`` to avoid overflow; higher counts do not affect the result.
        line_pairs = F.least(
            F.least("own_lines", "wanted") * F.least("other_lines", "wanted"),
            F.col("wanted"),
        )
        partner = F.struct(
            F.col("rank").alias("place"),
            "other",
            "similarity",
            line_pairs.alias("line_pairs"),
        )
        partner_lists = (
            self.catalogue.decode(top_matches, "other", other_lines="n_lines")
            .groupBy(F.col("cart").alias("code"))
            .agg(F.sort_array(F.collect_list(partner)).alias("partners"))
        )
        return measure(partner_lists).lookup

    def _named(self, ranked: DataFrame, id_column: str) -> DataFrame:
        decoded = self.catalogue.decode(ranked, "other", item="item")
        return decoded.select(
            F.col("cart").alias(id_column), "rank", "item", "similarity"
        )
