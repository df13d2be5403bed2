"""Near-duplicate detection for embeddings using an exact range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_to_parquet
from aislewise.functions.nulls import zero_if_null
from aislewise.llm.batching import apply_kernel
from aislewise.llm.embeddings import get_vector_shape, filter_valid_vectors
from aislewise.llm.kernels.links import LINK_SUMMARY_SCHEMA
from aislewise.llm.kernels.pivots import Pivots
from aislewise.llm.rows import bounded_sample
from aislewise.llm.tiles import compare_in_tiles, with_connected_components

MIN_COSINE = 0.95
TILE_ROWS = 8192
ROWS_PER_PIVOT = 4096
MIN_PIVOTS, MAX_PIVOTS = 8, 4096


def find_similar_embeddings(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, n_pivots: int | None = None
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` per id, linking all pairs with cosine >= ``min_cosine``.

    The join is exact. Each connected component is labeled with its smallest id, which is the one kept. Ids without
    a valid vector (see ``filter_valid_vectors``) have no links. Null ids are dropped and duplicate ids produce one
    row. Other columns are ignored, and vectors of different lengths are compared as if zero-padded.

    Identical vectors are deduplicated before the join. Each vector is assigned to the cell of its nearest pivot and
    also probes cells with a nearby boundary. Cells are then joined independently, in tiles. ``n_pivots`` affects
    only performance; by default it scales with the number of vectors.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("The least cosine must be in [-1, 1)")
    vectors = checkpoint_to_parquet(filter_valid_vectors(embeddings))
    distinct_vectors = checkpoint_to_parquet(
        vectors.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    n_rows, n_dims = get_vector_shape(distinct_vectors)
    n_pivots = n_pivots or min(max(n_rows // ROWS_PER_PIVOT, MIN_PIVOTS), MAX_PIVOTS)
    sample = bounded_sample(distinct_vectors, "id", 2 * n_pivots, n_rows).toArrow()
    components = with_connected_components(
        distinct_vectors,
        _compute_link_summaries(
            distinct_vectors, Pivots(sample["vector"], n_dims, n_pivots, min_cosine)
        ),
    )

    linked = vectors.join(components.drop("id"), "vector").select(
        F.col("id").alias("vec_id"), "n_links", "class_id"
    )
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).dropna()
    return (
        linked.unionByName(ids, allowMissingColumns=True)
        .groupBy("vec_id")
        .agg(
            zero_if_null(F.max("n_links")).alias("n_links"),
            F.coalesce(F.min("class_id"), "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _compute_link_summaries(distinct_vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """Summarize the links in each cell. Links within its core are only counted, which keeps dense clusters cheap."""
    assignment_schema = "struct<home: int, is_core: boolean, visits: array<int>>"
    assignment = apply_kernel(
        pivots.place, "vector", assignment_schema, block_size=256 * max(pivots.width, 1)
    )
    assigned = checkpoint_to_parquet(
        distinct_vectors.withColumn("place", assignment).select(
            *distinct_vectors.columns, "place.*"
        )
    )
    payload_cols = [*distinct_vectors.columns, "home", "is_core"]
    probe_cells = F.when(F.col("is_core"), F.col("visits")).otherwise(
        F.array_append("visits", F.col("home"))
    )
    build_side = assigned.select(*payload_cols, F.col("home").alias("cell"))
    probe_side = assigned.select(*payload_cols, F.explode(probe_cells).alias("cell"))
    tile_links = compare_in_tiles(
        build_side, probe_side, pivots.link, LINK_SUMMARY_SCHEMA, TILE_ROWS
    )

    core_members = assigned.filter("is_core")
    core_stats = core_members.groupBy("home").agg(
        F.sum("copies").alias("core_size"), F.min("id").alias("root")
    )
    core_links = core_members.join(F.broadcast(core_stats), "home").select(
        "id", F.col("core_size") - F.col("copies"), "root"
    )
    return tile_links.union(core_links)
