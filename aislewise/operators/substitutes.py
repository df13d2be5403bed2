"""Substitute detection: items that co-occur with the same items, but not with each other. Item names are not used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import checkpoint, measure
from aislewise.operators.cooccurrence import Cooccurrence
from aislewise.operators.neighbors import similarity_order
from aislewise.operators.ranking import top_k_per_group
from aislewise.operators.similarity import compute_dot_products

# Two items are positively associated if they co-occur this many standard deviations more often than expected.
_MIN_Z_SCORE = 2.0
# Added to each squared L2 norm, so that two items with a single weak association each do not score as identical.
_SHRINKAGE = 0.5


def find_item_substitutes(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(item, rank, substitute, similarity)`` for each item's top ``k`` substitutes.

    Each item's context vector holds its positively associated items, weighted by log lift, and ``similarity``
    approximates the cosine similarity of two such vectors. Complements, such as pasta and sauce, also have
    similar vectors, but are excluded because they are positively associated with each other.
    """
    counts = Cooccurrence.count(lines)
    catalogue = counts.catalogue
    associations = checkpoint(_compute_positive_associations(counts))
    scores = compute_dot_products(checkpoint(_build_context_postings(associations)))
    top_k = top_k_per_group(
        scores.join(associations, ["code", "other"], "left_anti"),
        ["code"],
        similarity_order(),
        k,
    )
    decoded = catalogue.decode(
        catalogue.decode(top_k, item="item"), "other", substitute="item"
    )
    return decoded.select("item", "rank", "substitute", "similarity")


def _compute_positive_associations(counts: Cooccurrence) -> DataFrame:
    """Return ``(code, other, log_lift)`` for pairs that co-occur significantly more than their marginals predict."""
    marginals = measure(
        counts.links().groupBy("code").agg(F.sum("n").cast("double").alias("strength"))
    )
    total = marginals.frame.select(F.sum("strength")).scalar()
    return (
        counts.links()
        .join(marginals.lookup, "code")
        .join(marginals.lookup.toDF("other", "other_strength"), "other")
        .withColumn("chance", F.col("strength") * F.col("other_strength") / total)
        .filter(
            F.col("n") - F.col("chance") > _MIN_Z_SCORE * F.sqrt(F.col("chance") + 1)
        )
        .select(
            "code",
            "other",
            F.log((F.col("n") + 1) / (F.col("chance") + 1)).alias("log_lift"),
        )
    )


def _build_context_postings(associations: DataFrame) -> DataFrame:
    """Return one normalised posting per association, with the term's document frequency as ``holders``."""
    norm = F.sqrt(
        F.sum(F.pow("log_lift", 2)).over(Window.partitionBy("code")) + _SHRINKAGE
    )
    doc_freq = measure(
        associations.groupBy(F.col("other").alias("term")).agg(
            F.count("*").alias("holders")
        )
    )
    weighted = associations.select(
        "code", F.col("other").alias("term"), (F.col("log_lift") / norm).alias("weight")
    )
    return weighted.join(doc_freq.lookup, "term")
