"""Near-duplicate document detection using the Jaccard similarity of word n-grams."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_to_parquet, spread
from aislewise.functions.nulls import zero_if_null
from aislewise.llm.batching import apply_kernel, sanitize_text
from aislewise.llm.joins import (
    join_aggregate,
    split_by_bloom_filter,
    with_group_aggregates,
)
from aislewise.llm.kernels.links import LINK_SUMMARY_SCHEMA
from aislewise.llm.kernels.lsh_forest import DIGIT_BYTES, LshForest
from aislewise.llm.rows import pack_rows, text_key, unpack_rows
from aislewise.llm.tiles import with_connected_components
from aislewise.operators.ranking import top_k_per_group

# Target number of texts per block. Blocks hold fewer if their total shingle count would exceed BLOCK_SHINGLES.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 18
# Number of texts sampled from a large group to vote on the shingles of its centroid.
NUM_CORE_VOTERS = 9


def near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Run a similarity self-join and return ``(doc_id, class_id, n_links, kept, n_rows)`` for each id.

    ``n_links`` counts the other documents that meet the similarity threshold. ``class_id`` is the smallest id in
    the connected component, and that document is kept. Words are compared with A-Z lowercased. A text shorter than
    a shingle counts as one shingle, and null or wordless texts have no links. The ``n_rows`` rows that share an id
    are treated as one document, using one of their texts; null ids are dropped. Other columns are ignored.

    Exact duplicates are collapsed before the join. Texts that share an LSH forest node are compared in tiles, where
    the tries are searched and every match is verified exactly. Pairs are never materialized, and a dense cluster of
    near duplicates is linked through its centroid without pairwise comparison.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        text_key(),
        sanitize_text().alias("text"),
    )
    texts = texts.dropna(subset="id")
    sketch = apply_kernel(
        forest.sketch,
        "text",
        "struct<digest: binary, n_shingles: bigint, labels: binary>",
    )
    sketches = texts.select("id", "text_key", sketch.alias("sketch")).select(
        "id", "text_key", "sketch.*"
    )
    doc_sketches = checkpoint_to_parquet(_min_row_per_key(sketches, "id", "n_rows"))
    distinct_sketches = checkpoint_to_parquet(
        _min_row_per_key(
            doc_sketches.filter(F.col("n_shingles") > 0).drop("n_rows"),
            "digest",
            "copies",
        )
    )
    components = with_connected_components(
        distinct_sketches.select("id", "digest", "copies"),
        _compute_link_summaries(texts, distinct_sketches, forest),
    )
    class_id = F.coalesce("class_id", "id")
    return doc_sketches.join(components.drop("id"), "digest", "left").select(
        F.col("id").alias("doc_id"),
        class_id.alias("class_id"),
        zero_if_null("n_links").alias("n_links"),
        (class_id == F.col("id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep one full row per connected component of ``near_duplicates``. Rows with a null id are always kept."""
    components = near_duplicates(docs, forest)
    affected_ids = checkpoint_to_parquet(
        components.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "doc_id", "kept"
        )
    )
    candidates, unaffected = split_by_bloom_filter(
        pack_rows(docs, F.col("doc_id").cast("long"), text_key()),
        affected_ids,
        "doc_id",
    )
    retained = unaffected.select("doc").union(
        candidates.join(affected_ids, "doc_id", "left_anti").select("doc")
    )
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        deduplicated = (
            candidates.groupBy("doc_id")
            .agg(F.min_by("doc", "text_key").alias("doc"))
            .join(duplicate_ids, "doc_id")
        )
        retained = retained.union(deduplicated.select("doc"))
    return unpack_rows(retained)


def _min_row_per_key(df: DataFrame, key: str, count: str) -> DataFrame:
    """Return the minimum row for each key, with the key's row count in the column named by ``count``."""
    min_row = F.min(F.struct(*df.drop(key).columns)).alias("first")
    return (
        df.groupBy(key)
        .agg(min_row, F.count("*").alias(count))
        .select(key, "first.*", count)
    )


def _compute_link_summaries(
    texts: DataFrame, distinct_sketches: DataFrame, forest: LshForest
) -> DataFrame:
    """Summarize the links of all texts. Links within the core of a large group are counted without comparison.

    Each candidate group is split into a core and a non-core *group*, and both are divided into blocks. A tile is a
    pair of blocks, so two texts are compared at most once, and a text is shuffled once per tile, not once per tree.
    """
    groups = _group_candidates(distinct_sketches, forest)
    prefiltered_texts = split_by_bloom_filter(texts, groups, "id")[0].dropDuplicates(
        ["id", "text_key"]
    )
    candidates = checkpoint_to_parquet(
        prefiltered_texts.join(groups.drop("nodes"), ["id", "text_key"])
    )
    flagged = checkpoint_to_parquet(
        groups.select("id", "copies", "load", "nodes", "group")
        .join(_find_unlinkable_ids(groups, candidates, forest), "id", "left_anti")
        .join(_flag_core_members(candidates, forest), "id", "left")
    )
    assigned = checkpoint_to_parquet(
        _assign_blocks(
            flagged.fillna(False).withColumn("group", F.xxhash64("group", "is_core"))
        )
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return forest.link(tile)

    tile_keys = {
        "left_block": F.least("block", "other"),
        "right_block": F.greatest("block", "other"),
    }
    tile_rows = (
        candidates.select("id", "copies", "labels", "text")
        .join(_routes(assigned), "id")
        .withColumn("other", _explode_block_keys("partner", "partner_blocks"))
        .withColumns(tile_keys)
    )
    tile_links = (
        spread(tile_rows, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(link_tile, LINK_SUMMARY_SCHEMA)
    )
    core_members = assigned.filter("is_core")
    core_stats = core_members.groupBy("group").agg(
        F.sum("copies").alias("core_size"), F.min("id").alias("root")
    )
    core_links = join_aggregate(core_members, core_stats, "group").select(
        "id", F.col("core_size") - F.col("copies"), "root"
    )
    return tile_links.union(core_links)


def _group_candidates(distinct_sketches: DataFrame, forest: LshForest) -> DataFrame:
    """Assign each text that shares ``nodes`` with others to a ``group`` likely to contain its near duplicates.

    A text's leader is the smallest id in any of its nodes, and its group is the most common leader in its largest
    node. Grouping affects only the cost of the join, never its result.
    """
    label_bytes = DIGIT_BYTES * forest.depth
    prefix_bytes = DIGIT_BYTES * forest.meeting_prefix
    node_keys = [
        F.xxhash64(
            F.lit(tree), F.substring("labels", 1 + tree * label_bytes, prefix_bytes)
        )
        for tree in range(forest.n_trees)
    ]
    node_entries = distinct_sketches.select(
        "id", "n_shingles", F.explode(F.array(*node_keys)).alias("node")
    )
    candidates = checkpoint_to_parquet(
        with_group_aggregates(
            node_entries, ["node"], leader=F.min("id"), n_texts=F.count("*")
        )
        .filter(F.col("n_texts") > 1)
        .groupBy("id")
        .agg(
            F.min("leader").alias("leader"),
            F.collect_list("node").alias("nodes"),
            F.max_by("node", F.struct("n_texts", "node")).alias("fullest"),
            F.greatest(F.max("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_TEXTS)).alias(
                "load"
            ),
        )
    )
    leader_counts = (
        candidates.select("leader", F.explode("nodes").alias("fullest"))
        .groupBy("fullest", "leader")
        .count()
    )
    node_groups = leader_counts.groupBy("fullest").agg(
        F.max_by("leader", F.struct("count", "leader")).alias("group")
    )
    assigned = _assign_blocks(
        join_aggregate(candidates, node_groups, "fullest").select(
            "id", "nodes", "group", "load"
        )
    )
    return checkpoint_to_parquet(
        assigned.join(
            distinct_sketches.select("id", "text_key", "copies", "labels"), "id"
        )
    )


def _find_unlinkable_ids(
    groups: DataFrame, candidates: DataFrame, forest: LshForest
) -> DataFrame:
    """Return the ids in large groups with too many shingles that appear in no other text in or near the group.

    These texts cannot reach the Jaccard threshold. They inflate a node when many documents quote the same passage.
    """
    node_entries = groups.select("id", "n_blocks", F.explode("nodes").alias("node"))
    hot_nodes = node_entries.filter(F.col("n_blocks") > 1).select("node").distinct()
    neighbor_ids = (
        join_aggregate(node_entries, hot_nodes, "node").select("id").distinct()
    )
    shingle_sets = candidates.join(neighbor_ids, "id").withColumn(
        "own", apply_kernel(forest.shingle_sets, "text", "array<bigint>")
    )
    set_size = F.when(F.col("n_blocks") > 1, F.size("own")).alias("size")
    unique_shingles = (
        shingle_sets.select("id", set_size, "own")
        .select("id", "size", F.explode("own").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("id").alias("id"),
            F.min("size").alias("size"),
            F.count("*").alias("n_texts"),
        )
        .filter(F.col("n_texts") == 1)
    )
    shared_fraction = (F.col("size") - F.col("count")) / F.col("size")
    return (
        unique_shingles.groupBy("id", "size")
        .count()
        .filter(shared_fraction < forest.min_jaccard)
        .select("id")
    )


def _flag_core_members(candidates: DataFrame, forest: LshForest) -> DataFrame:
    """Return ``(id, is_core)`` for multi-block groups. A group's voter sample is replicated to each of its blocks."""
    large_groups = candidates.filter(F.col("n_blocks") > 1)
    voters = top_k_per_group(
        large_groups, ["group"], [F.xxhash64("id"), "id"], NUM_CORE_VOTERS
    )
    block_rows = large_groups.select(
        "block", "id", "text", F.lit(False).alias("votes")
    ).union(
        voters.select(
            _explode_block_keys("group", "n_blocks"), "id", "text", F.lit(True)
        )
    )

    def flag_core(block: pa.Table) -> pa.Table:
        return forest.core(block)

    return block_rows.groupBy("block").applyInArrow(
        flag_core, "id bigint, is_core boolean"
    )


def _routes(placed: DataFrame) -> DataFrame:
    """Return ``(id, block, partner, partner_blocks)`` per group a text shares a node with, except its own core."""
    node_entries = placed.withColumn("node", F.explode("nodes"))
    node_groups = (
        node_entries.groupBy("node", "group", "n_blocks")
        .count()
        .toDF("node", "partner", "partner_blocks", "n_texts")
    )
    needs_comparison = (F.col("partner") != F.col("group")) | (
        F.col("n_texts") > 1
    ) & ~F.col("is_core")
    return (
        node_entries.join(node_groups, "node")
        .filter(needs_comparison)
        .select("id", "block", "partner", "partner_blocks")
        .distinct()
    )


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Add ``n_blocks``, derived from each ``group``'s total load, and hash each row to a ``block``."""
    block_counts = df.groupBy("group").agg(
        F.ceil(F.sum("load") / BLOCK_SHINGLES).alias("n_blocks")
    )
    block_key = F.xxhash64("group", F.pmod(F.xxhash64("id"), "n_blocks"))
    return join_aggregate(df, block_counts, "group").withColumn("block", block_key)


def _explode_block_keys(group_col: str, n_blocks: str) -> Column:
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.col(n_blocks) - 1),
            lambda i: F.xxhash64(group_col, i),
        )
    )
