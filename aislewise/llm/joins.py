"""Join helpers for enriching large tables. Their query plans do not depend on input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import checkpoint, checkpoint_with, checkpoint_to_parquet

# A key is hot if it appears at least CROWDED_FROM times in a 1-in-SAMPLE_STEP sample, and its share is large enough
# that at most MAX_CROWDED_KEYS keys can qualify.
SAMPLE_STEP, CROWDED_FROM = 64, 4
MAX_CROWDED_KEYS = 1 << 16
BITMAP_WORDS = 1 << 20


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over all rows with the same non-null ``key`` to each row. ``df`` is scanned several times.

    Regular keys use a window with a single shuffle. Hot keys are aggregated map-side and the results are broadcast,
    so their rows are never shuffled. Both strategies are exact; sampling only selects between them.
    """
    key = list(key)
    sample_counts = df.sample(1 / SAMPLE_STEP, seed=0).groupBy(*key).count()
    frequent_keys, metrics = checkpoint_with(
        sample_counts.filter(F.col("count") >= CROWDED_FROM), n=F.sum("count")
    )
    hot_keys = frequent_keys.filter(
        F.col("count") * MAX_CROWDED_KEYS >= (metrics["n"] or 0)
    )
    hot_groups = df.join(F.broadcast(hot_keys), key, "left_semi").groupBy(*key)
    hot_aggregates = F.broadcast(
        checkpoint(
            hot_groups.agg(*(agg.alias(name) for name, agg in aggregates.items()))
        )
    )
    window_aggregates = {
        name: agg.over(Window.partitionBy(*key)) for name, agg in aggregates.items()
    }
    return (
        df.join(hot_aggregates, key, "left_anti")
        .withColumns(window_aggregates)
        .unionByName(df.join(hot_aggregates, key))
    )


def join_aggregate(df: DataFrame, aggregate_df: DataFrame, key: str) -> DataFrame:
    """Join ``df`` with an aggregate that has one row per ``key``.

    The aggregate is checkpointed because Spark does not split skewed keys if a join side comes directly from a groupBy.
    """
    return df.join(checkpoint_to_parquet(aggregate_df), key)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` value may be in ``lookup_df`` and rows where it definitely is not.

    The filter is a hashed bitmap of at most ``BITMAP_WORDS`` words, and only the possible matches need to be shuffled
    for a join. False positives grow to cover most rows as ``lookup_df`` approaches a hundred million ids.
    """
    word_index = F.pmod(F.xxhash64(column), F.lit(BITMAP_WORDS)).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(column), F.lit(64))
    )
    bitmap = checkpoint(
        lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "word", "left")
    might_contain = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_contain).select(*df.columns), joined.filter(
        ~might_contain
    ).select(*df.columns)
