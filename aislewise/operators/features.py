"""TF-IDF features of item names.

Every purchase line counts as a document, so the words of popular items get lower weights. All lines of an item
have the same words, so each name is tokenised once and weighted by its line count.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import NUM_HASH_FEATURES
from aislewise.execution import checkpoint, checkpoint_with, measure
from aislewise.functions.nulls import zero_if_null
from aislewise.functions.text import words
from aislewise.operators.catalogue import Catalogue


def with_words(df: DataFrame) -> DataFrame:
    """Drop rows with a null item and tokenise the item name into ``words``."""
    return df.filter(F.isnotnull("item")).withColumn("words", words(F.col("item")))


def tokenise_lines(lines: DataFrame) -> DataFrame:
    """Apply ``with_words`` to a large table, tokenising each name only once if the catalogue can be broadcast."""
    names = measure(with_words(lines.select("item").distinct()))
    return (
        lines.join(names.lookup, "item").select(*lines.columns, "words")
        if names.is_small
        else with_words(lines)
    )


def with_term_vector(df: DataFrame, slots: int = NUM_HASH_FEATURES) -> DataFrame:
    """Add ``words`` and ``raw_features``, an ML vector of term frequencies hashed into ``slots`` buckets."""
    return HashingTF(
        inputCol="words", outputCol="raw_features", numFeatures=slots
    ).transform(with_words(df))


def with_tfidf_vector(lines: DataFrame, slots: int = NUM_HASH_FEATURES) -> DataFrame:
    """Add ``features``, the TF-IDF weights as an ML vector on every line, for use in ML pipelines."""
    term_vectors = with_term_vector(lines, slots)
    return (
        IDF(inputCol="raw_features", outputCol="features")
        .fit(term_vectors)
        .transform(term_vectors)
    )


def with_dense_features(df: DataFrame, column: str = "features") -> DataFrame:
    """Add ``dense_features``, an ML vector converted to a plain array. A null vector becomes an empty array."""
    dense_features = F.when(
        F.isnotnull(column), vector_to_array(F.col(column))
    ).otherwise(F.array())
    return df.withColumn("dense_features", dense_features)


def compute_term_frequencies(
    items: DataFrame, slots: int | None = NUM_HASH_FEATURES
) -> DataFrame:
    """Return one row per distinct item and ``term``, with its term frequency ``tf``.

    A term is one of ``slots`` hash buckets, or the word itself when ``slots=None``.
    """
    if slots is None:
        occurrences = with_words(items).withColumn("term", F.explode("words"))
        return occurrences.groupBy(*items.columns, "term").agg(F.count("*").alias("tf"))
    sparse_vector = F.unwrap_udt(F.col("raw_features"))
    tf_by_term = F.map_from_arrays(
        sparse_vector["indices"], sparse_vector["values"].cast("array<bigint>")
    )
    return with_term_vector(items, slots).select(
        *items.columns, F.explode(tf_by_term).alias("term", "tf")
    )


def compute_tfidf_weights(
    items: DataFrame, slots: int | None = NUM_HASH_FEATURES
) -> DataFrame:
    """Return the output of ``compute_term_frequencies`` with ``idf`` and ``weight`` added.

    ``items`` is a materialised table of ``item`` and ``n_lines``. ``holders`` is the number of distinct items
    that contain the term.
    """
    terms = compute_term_frequencies(items, slots)
    total_lines = items.filter(F.isnotnull("item")).select(F.sum("n_lines")).scalar()
    idf_by_term = (
        terms.groupBy("term")
        .agg(F.sum("n_lines").alias("term_lines"), F.count("*").alias("holders"))
        .select(
            "term",
            "holders",
            F.log((total_lines + 1) / (F.col("term_lines") + 1)).alias("idf"),
        )
    )
    return terms.join(idf_by_term, "term").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )


def build_dense_item_features(
    lines: DataFrame, slots: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Return ``(item, n_lines, dense_features)`` with one weight per hash bucket; a null item gets an empty array."""
    items = checkpoint(lines.groupBy("item").agg(F.count("*").alias("n_lines")))
    weight_array = F.transform(
        F.sequence(F.lit(0), F.lit(slots - 1)),
        lambda slot: zero_if_null(F.try_element_at("weights", slot)),
    )
    weight_map = F.map_from_entries(F.collect_list(F.struct("term", "weight")))
    weights = (
        compute_tfidf_weights(items, slots)
        .groupBy("item")
        .agg(weight_map.alias("weights"))
    )
    dense_features = F.when(F.isnotnull("item"), weight_array).otherwise(F.array())
    return items.join(weights, "item", "left").select(
        "item", "n_lines", dense_features.alias("dense_features")
    )


@dataclass(frozen=True)
class ItemVectors:
    """Sparse item vectors: checkpointed ``postings`` of ``(code, term, weight, holders)`` with positive weights."""

    catalogue: Catalogue
    postings: DataFrame
    most_holders: int

    @classmethod
    def of_names(
        cls, lines: DataFrame, slots: int | None = NUM_HASH_FEATURES
    ) -> ItemVectors:
        """Build unnormalised TF-IDF vectors from the names of the items sold in ``lines``."""
        catalogue = Catalogue.of_lines(lines)
        weights = compute_tfidf_weights(catalogue.frame, slots)
        postings = weights.filter(F.col("weight") > 0).select(
            "code", "term", "weight", "holders"
        )
        checkpointed, metrics = checkpoint_with(
            postings, most=zero_if_null(F.max("holders"))
        )
        return cls(catalogue, checkpointed, metrics["most"])

    def only(self, term: int | str) -> ItemVectors:
        """Return a copy with the weights of all terms except ``term`` set to zero."""
        return replace(self, postings=self.postings.filter(F.col("term") == term))
