"""Text feature, similarity and content-based recommendation jobs on item names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import checkpoint
from aislewise.operators import features, similarity
from aislewise.operators.catalogue import count_sold_items
from aislewise.operators.content import ContentRecommender
from aislewise.operators.features import ItemVectors
from aislewise.operators.neighbors import find_nearest_neighbors
from aislewise.sources.tables import read_lines, read_table


def item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the item name of each line into lower-case words."""
    return features.tokenise_lines(
        read_lines(spark, data_dir).select("member_id", "purchase_date", "item")
    )


def item_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's term frequencies over 100 hash slots."""
    terms = features.compute_term_frequencies(
        count_sold_items(read_lines(spark, data_dir))
    )
    return terms.select("item", F.col("term").alias("slot"), "tf", "n_lines")


def item_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per item and hash slot, treating each purchase line as a document."""
    weights = features.compute_tfidf_weights(
        checkpoint(count_sold_items(read_lines(spark, data_dir)))
    )
    return weights.select("item", F.col("term").alias("slot"), "idf", "weight")


def dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each item's weights as a dense array of length 100, for tools without sparse vector support."""
    return features.build_dense_item_features(read_lines(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all item pairs that share a hash slot by the dot product of their TF-IDF vectors."""
    return similarity.find_similar_pairs(
        ItemVectors.of_names(read_lines(spark, data_dir))
    )


def item_similarity_first_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all item pairs on slot 0 only, for comparison with tables that were built that way."""
    return similarity.compute_single_slot_similarity(
        ItemVectors.of_names(read_lines(spark, data_dir))
    )


def item_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's two nearest neighbors on unhashed tokens, avoiding hash collisions in large catalogues."""
    return find_nearest_neighbors(
        ItemVectors.of_names(read_lines(spark, data_dir), slots=None)
    )


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend, for each cart request, the items with the highest name similarity to any item in the cart."""
    recommender = ContentRecommender.fit(read_lines(spark, data_dir))
    return recommender.for_requests(read_table(spark, data_dir, "cart_requests"))


def recommend_items_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items for each cart request by ranking line pairs; results may include duplicates and cart items."""
    recommender = ContentRecommender.fit(read_lines(spark, data_dir))
    return recommender.for_requests_with_repeats(
        read_table(spark, data_dir, "cart_requests")
    )


def recommend_items_first_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank line pairs on slot 0 only, to validate recommendations that were served that way before a migration."""
    recommender = ContentRecommender.of_vectors(
        ItemVectors.of_names(read_lines(spark, data_dir)).only(0)
    )
    return recommender.for_requests_with_repeats(
        read_table(spark, data_dir, "cart_requests")
    )


def member_content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each member the two unpurchased items with the highest name similarity to any past purchase."""
    lines = read_lines(spark, data_dir)
    return ContentRecommender.fit(lines).for_members(lines)
