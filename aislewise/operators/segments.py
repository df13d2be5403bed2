"""Member segmentation by the mix of product categories purchased."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import OTHER_CATEGORY
from aislewise.execution import checkpoint, checkpoint_with, measure
from aislewise.operators.ranking import top_k, top_k_per_group, with_row_index
from aislewise.operators.taxonomy import with_category
from aislewise.sources.tables import create_local_table


def build_category_profiles(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return ``(member_id, n_lines, profile)``, where ``profile`` is the share of lines per category, in name order."""
    fallback = create_local_table(
        lines.sparkSession, [(OTHER_CATEGORY,)], "category string"
    )
    categories = measure(taxonomy.select("category").union(fallback).distinct())
    category_index = measure(with_row_index(categories, "axis", ["category"]))
    category_shares = [
        F.expr(f"count_if(axis = {axis}) / count(*)")
        for axis in range(categories.n_rows)
    ]
    return (
        with_category(lines.dropna(subset=["member_id", "item"]), taxonomy)
        .join(category_index.lookup, "category")
        .groupBy("member_id")
        .agg(F.count("*").alias("n_lines"), F.array(*category_shares).alias("profile"))
    )


def cluster_members(
    lines: DataFrame, taxonomy: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster members by category profile with k-means and return ``(member_id, n_lines, segment)``.

    Identical profiles always get the same segment. The model is fitted on distinct profiles weighted by member
    count, as there are far fewer distinct profiles than members.
    """
    members = checkpoint(build_category_profiles(lines, taxonomy))
    profiles, metrics = checkpoint_with(
        members.groupBy("profile").count(), n=F.count("*")
    )
    if not metrics["n"]:
        return members.select("member_id", "n_lines", F.lit(0).alias("segment"))
    # Use the row solver: the block solver fails when initialised with fewer than k distinct centroids.
    kmeans = KMeans(
        k=n_segments,
        predictionCol="segment",
        weightCol="count",
        solver="row",
        seed=seed,
        maxIter=100,
        tol=2e-3,
    )
    model = kmeans.fit(_with_features(profiles))
    segmented = model.transform(_with_features(members))
    if empty_segments := [
        segment
        for segment, n_profiles in enumerate(model.summary.clusterSizes)
        if not n_profiles
    ]:
        reassignments = _reassign_to_empty_segments(
            model.transform(_with_features(profiles)), empty_segments
        )
        segmented = segmented.join(F.broadcast(reassignments), "profile", "left")
        segmented = segmented.withColumn("segment", F.coalesce("moved_to", "segment"))
    return segmented.select("member_id", "n_lines", "segment")


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(F.col("profile")))


def _reassign_to_empty_segments(
    segmented: DataFrame, empty_segments: list[int]
) -> DataFrame:
    """Return ``(profile, moved_to)``, filling each empty segment with a profile from a segment that has several."""
    order_by = [F.desc("count"), "profile"]
    top_profiles = top_k_per_group(
        segmented, ["segment"], order_by, len(empty_segments) + 1
    )
    selected = top_k(
        top_profiles.filter(F.col("rank") > 1).drop("rank"),
        order_by,
        len(empty_segments),
    )
    return selected.select(
        "profile",
        F.element_at(F.lit(empty_segments), F.col("rank").cast("int")).alias(
            "moved_to"
        ),
    )
