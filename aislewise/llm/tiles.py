"""Pairwise row comparison in size-bounded tiles, and clustering of the matches into connected components."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import measure, checkpoint_to_parquet, spread
from aislewise.functions.nulls import zero_if_null
from aislewise.operators.cooccurrence import symmetrize_pairs
from aislewise.operators.graph import find_connected_components


def compare_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``kernel`` to the left and right rows that share the blocking key ``cell``. Both inputs are read twice.

    To handle skew, a side with more than ``tile_rows`` rows in a cell is bucketed by a hash of ``id``, and each
    pair of buckets forms one tile. Each left-right pair in a cell is compared exactly once, and no task has to
    hold an entire skewed cell.
    """
    is_left = F.col("is_left")
    combined_df = left_df.withColumn("is_left", F.lit(True)).unionByName(
        right_df.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    bucket_counts_df = combined_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_left) / tile_rows).alias("n_left"),
        F.ceil(F.count_if(~is_left) / tile_rows).alias("n_right"),
    )
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    left_bucket = F.pmod(F.xxhash64("id"), n_left)
    right_bucket = F.pmod(F.xxhash64("id"), n_right)
    tile_ids = F.when(
        is_left, F.sequence(left_bucket * n_right, (left_bucket + 1) * n_right - 1)
    ).otherwise(F.sequence(right_bucket, n_left * n_right - 1, n_right))
    tiled_df = combined_df.join(
        measure(bucket_counts_df.filter((n_left > 0) & (n_right > 0))).lookup, "cell"
    ).select(*combined_df.columns, F.explode(tile_ids).alias("tile"))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return kernel(
            tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        )

    return (
        spread(tiled_df, "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(compare_tile, schema)
    )


def with_connected_components(
    representatives_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` to deduplicated rows, each with the minimum ``id`` of its ``copies`` duplicates.

    Tiles never emit individual pairs. Each ``(id, n_links, root)`` row of ``matches_df`` holds the number of rows
    a tile linked to ``id`` and one id connected to it. ``class_id`` is the minimum id in the connected component.
    """
    matches_df = checkpoint_to_parquet(matches_df)
    edges_df = matches_df.filter(F.col("id") != F.col("root")).select("id", "root")
    components_df = find_connected_components(
        symmetrize_pairs(edges_df, "id", "root", ("item", "other"))
    )
    match_summary_df = (
        matches_df.unionByName(
            components_df.toDF("id", "class_id"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"), F.min("class_id").alias("class_id"))
    )
    return representatives_df.join(match_summary_df, "id", "left").withColumns(
        {
            "n_links": zero_if_null("n_links") + F.col("copies") - 1,
            "class_id": F.coalesce("class_id", "id"),
        }
    )
