"""Basket operators. A basket is the set of distinct items for a grouping key, such as a visit or a member.

Null is a valid key value, and a key with only null items has an empty basket. Items are deduplicated before
the shuffle, so even a skewed key that holds most of the lines reduces to one set bounded by the catalogue size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import MEMBER_KEYS, NUM_RECOMMENDATIONS, VISIT_KEYS
from aislewise.execution import measure
from aislewise.functions.arrays import collect_sorted_set
from aislewise.operators.catalogue import Catalogue
from aislewise.operators.ranking import top_k

PERCENTILES = (25, 50, 75, 90, 99)


def baskets(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its sorted, distinct ``items``."""
    return lines.groupBy(*keys).agg(collect_sorted_set("item").alias("items"))


def explode_baskets(baskets_df: DataFrame) -> DataFrame:
    """Explode stored baskets for the operators that take lines. An empty basket yields one row with a null item.

    A basket's lines stay adjacent within a partition, so regrouping them shuffles only one row per basket.
    """
    return baskets_df.withColumn("item", F.explode_outer("items")).drop("items")


def build_member_histories(lines: DataFrame) -> DataFrame:
    """Aggregate each member's purchases into a multiset: sorted ``items``, their ``counts`` and the total ``n_lines``."""
    entry = F.when(F.isnotnull("item"), F.struct("item", "n"))
    return (
        lines.groupBy("member_id", "item")
        .agg(F.count("item").alias("n"))
        .groupBy("member_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sum("n").alias("n_lines"),
        )
        .select(
            "member_id",
            F.col("entries.item").alias("items"),
            F.col("entries.n").alias("counts"),
            "n_lines",
        )
    )


def top_basket_items(
    lines: DataFrame, keys: Sequence[str] = VISIT_KEYS, k: int = 20
) -> DataFrame:
    """Return the ``k`` items that appear in the most baskets."""
    basket_items_df = lines.filter(F.isnotnull("item")).select(*keys, "item").distinct()
    return top_k(
        basket_items_df.groupBy("item").agg(F.count("*").alias("n_baskets")),
        [F.desc("n_baskets"), "item"],
        k,
    )


def compute_size_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles and the exact count and maximum of visit, member basket and history sizes."""
    catalogue = Catalogue.of_lines(lines)

    def summarise(sizes_df: DataFrame) -> DataFrame:
        return (
            sizes_df.unpivot([], sizes_df.columns, "measure", "size")
            .groupBy("measure")
            .agg(
                F.count("*").alias("n_groups"),
                F.max("size").alias("max_size"),
                F.percentile_approx("size", [p / 100 for p in percentiles]).alias(
                    "sizes"
                ),
            )
        )

    def summarise_visits(sizes_df: DataFrame) -> DataFrame:
        return summarise(sizes_df.select("n_items").toDF("visit_basket"))

    def summarise_members(sizes_df: DataFrame) -> DataFrame:
        return summarise(
            sizes_df.select("n_items", "n_lines").toDF(
                "member_basket", "member_history"
            )
        )

    summary_df = catalogue.basket_sizes(lines, VISIT_KEYS, summarise_visits).union(
        catalogue.basket_sizes(lines, MEMBER_KEYS, summarise_members)
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "sizes"))
    return summary_df.select("*", estimates.alias("percentile", "approx_size")).select(
        "measure", "percentile", "n_groups", "max_size", "approx_size"
    )


def build_request_carts(
    requests_df: DataFrame, default_top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return ``(request_id, wanted, items)`` for requests with items and ``wanted > 0``. Retries are deduplicated."""
    carts_df = requests_df.select(
        "request_id",
        F.coalesce("top_n", F.lit(default_top_n)).alias("wanted"),
        F.array_distinct(F.array_compact("purchased_items")).alias("items"),
    )
    return carts_df.filter((F.col("wanted") > 0) & (F.size("items") > 0)).distinct()


def filter_to_affected_visits(df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter a large ``df`` to the visits present in ``incoming_df``, using a null-safe semi join."""
    affected_visits = measure(
        incoming_df.select(*VISIT_KEYS).distinct().toDF("_member", "_date")
    )
    return df.join(
        affected_visits.lookup,
        F.expr("member_id <=> _member AND purchase_date <=> _date"),
        "left_semi",
    )
