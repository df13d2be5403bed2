"""Co-occurrence counts for all item pairs, with no support threshold.

The counts are the Gram matrix of the basket-by-item matrix. Each task multiplies its own baskets and returns
partial sums per item pair, so a basket's pairs are never exploded into rows. A basket too large for one task is
split into stripes, which are distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_KEYS, BasketModel
from aislewise.execution import checkpoint, checkpoint_with, spread
from aislewise.functions.nulls import zero_if_null
from aislewise.kernels import pairs
from aislewise.operators.catalogue import Catalogue, count_sold_items
from aislewise.operators.ranking import top_k, top_k_per_group

STRIPE_ITEMS = 1024


def pair_sums(rows: DataFrame, n_codes: int) -> DataFrame:
    """Aggregate rows of ``codes`` and optional ``units`` into ``(code_a, code_b, n)`` with ``code_a <= code_b``.

    If a row has ``anchors``, only pairs that include one of its first ``anchors`` codes are counted.
    """
    array_columns = [name for name in ("codes", "units") if name in rows.columns]
    rows = rows.select(
        *array_columns,
        "anchors" if "anchors" in rows.columns else F.size("codes").alias("anchors"),
    )
    if n_codes > STRIPE_ITEMS:
        # The checkpoint also fixes the element order of each array, so a retried task produces the same stripes.
        rows = checkpoint(rows)
        is_large = F.col("anchors") > STRIPE_ITEMS
        stripe_offsets = F.explode(
            F.sequence(F.lit(0), F.col("anchors") - 1, F.lit(STRIPE_ITEMS))
        )
        stripes = (
            rows.filter(is_large)
            .withColumn("start", stripe_offsets)
            .select(
                *(
                    F.slice(name, F.col("start") + 1, F.size(name)).alias(name)
                    for name in array_columns
                ),
                F.least(F.col("anchors") - F.col("start"), F.lit(STRIPE_ITEMS)).alias(
                    "anchors"
                ),
            )
        )
        rows = rows.filter(~is_large).unionByName(spread(stripes, "codes"))
    partial_sums = rows.mapInArrow(
        lambda batches: pairs.sum_pair_products(batches, n_codes), pairs.SUM_SCHEMA
    )
    return (
        partial_sums.filter(F.col("n") > 0)
        .groupBy("code_a", "code_b")
        .agg(F.sum("n").alias("n"))
    )


def with_item_names(sums: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add ``item_a`` and ``item_b`` by decoding ``code_a`` and ``code_b``."""
    return catalogue.decode(
        catalogue.decode(sums, "code_a", item_a="item"), "code_b", item_b="item"
    )


def symmetrize_pairs(
    frame: DataFrame, left: str, right: str, names: Sequence[str] = ("code", "other")
) -> DataFrame:
    """Emit both directions of each unordered pair in ``left`` and ``right``, renaming the columns to ``names``."""
    edges = [
        F.struct(F.col(a).alias(names[0]), F.col(b).alias(names[1]))
        for a, b in ((left, right), (right, left))
    ]
    return frame.select(F.inline(F.array(*edges)), *frame.drop(left, right).columns)


@dataclass(frozen=True)
class Cooccurrence:
    """Checkpointed basket counts of all items and item pairs, keyed by catalogue code."""

    catalogue: Catalogue
    sums: DataFrame
    n_baskets: int

    @classmethod
    def count(
        cls,
        lines: DataFrame,
        keys: Sequence[str] = VISIT_KEYS,
        catalogue: Catalogue | None = None,
    ) -> Cooccurrence:
        """Count co-occurrences in baskets grouped by ``keys``, ignoring items outside a given ``catalogue``."""
        catalogue = catalogue or Catalogue.of_lines(lines)
        # Append a sentinel code to every basket, including empty ones, so its count is the number of baskets.
        sentinel = catalogue.size
        baskets = catalogue.baskets(lines, keys).select(
            F.array_append("codes", sentinel).alias("codes")
        )
        sums, metrics = checkpoint_with(
            pair_sums(baskets, sentinel + 1),
            n=zero_if_null(F.max(F.when(F.col("code_a") == sentinel, F.col("n")))),
        )
        return cls(catalogue, sums.filter(F.col("code_b") < sentinel), metrics["n"])

    @classmethod
    def of_frequent_items(cls, lines: DataFrame, model: BasketModel) -> Cooccurrence:
        """Count only items that meet the model's minimum support, so a huge basket of rare items stays cheap."""
        basket_items = checkpoint(lines.select(*model.keys, "item").distinct())
        min_count = math.ceil(
            model.min_support * basket_items.select(*model.keys).distinct().count()
        )
        frequent_items = (
            count_sold_items(basket_items)
            .filter(F.col("n_lines") >= min_count)
            .select("item")
        )
        return cls.count(basket_items, model.keys, Catalogue.of_items(frequent_items))

    def items(self) -> DataFrame:
        """Return ``(code, freq)``: the number of baskets that contain each item."""
        diagonal = self.sums.filter(F.col("code_a") == F.col("code_b"))
        return diagonal.select(F.col("code_a").alias("code"), F.col("n").alias("freq"))

    def links(self) -> DataFrame:
        """Return ``(code, other, n)``: the basket count of each pair of distinct items, in both directions."""
        return symmetrize_pairs(
            self.sums.filter(F.col("code_a") < F.col("code_b")), "code_a", "code_b"
        )

    def itemsets(self) -> DataFrame:
        """Return ``(items, freq)`` for all itemsets of size one or two."""
        decoded = with_item_names(self.sums, self.catalogue)
        return decoded.select(
            F.array_distinct(F.array("item_a", "item_b")).alias("items"),
            F.col("n").alias("freq"),
        )


def get_top_companions(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` items most often bought in the same visit as each item, with confidence and lift."""
    counts = Cooccurrence.count(lines)
    top_pairs = (
        top_k_per_group(counts.links(), ["code"], [F.desc("n"), "other"], k)
        .join(counts.items(), "code")
        .join(counts.items().toDF("other", "other_freq"), "other")
    )
    decoded = counts.catalogue.decode(
        counts.catalogue.decode(top_pairs, item="item"), "other", companion="item"
    )
    confidence = F.col("n") / F.col("freq")
    return decoded.select(
        "item",
        "rank",
        "companion",
        F.col("n").alias("n_visits"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_freq") / counts.n_baskets)).alias("lift"),
    )


def count_incremental_pairs(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, n_visits)``, counting visits that contain a pair only once the new lines are added."""
    lines = new_lines.select(*VISIT_KEYS, "item", F.lit(False).alias("is_old"))
    lines = lines.union(old_lines.select(*VISIT_KEYS, "item", F.lit(True)))
    catalogue = Catalogue.of_lines(lines)
    visits = (
        catalogue.encode(lines)
        .groupBy(*VISIT_KEYS)
        .agg(
            F.collect_set("code").alias("held"),
            F.collect_set(F.when(F.col("is_old"), F.col("code"))).alias("old"),
        )
        .withColumn("new", F.array_except("held", "old"))
        .select(F.concat("new", "old").alias("codes"), F.size("new").alias("anchors"))
    )
    sums = pair_sums(visits, catalogue.size).filter(F.col("code_a") < F.col("code_b"))
    return with_item_names(sums, catalogue).select(
        "item_a", "item_b", F.col("n").alias("n_visits")
    )


def count_history_pairs(
    lines: DataFrame, catalogue: Catalogue | None = None
) -> DataFrame:
    """Count pairs of lines within each member's full purchase history, grouped by item pair.

    Repeat purchases count, so the history ``[a, a, b]`` gives ``(a, a)`` once and ``(a, b)`` twice. Lines are
    pre-aggregated to units per member and item, so the cost scales with distinct items rather than history length.
    """
    catalogue = catalogue or Catalogue.of_lines(lines)
    histories = (
        catalogue.encode(lines)
        .groupBy("member_id", "code")
        .agg(F.count("*").alias("units"))
        .groupBy("member_id")
        .agg(
            F.collect_list("code").alias("codes"),
            F.collect_list("units").alias("units"),
        )
    )
    return with_item_names(pair_sums(histories, catalogue.size), catalogue).select(
        "item_a",
        "item_b",
        F.concat_ws(",", "item_a", "item_b").alias("item_pair"),
        F.col("n").alias("n_pairs"),
    )


def get_top_history_pairs(
    lines: DataFrame, k: int = 10, catalogue: Catalogue | None = None
) -> DataFrame:
    """Return the ``k`` most frequent pairs from ``count_history_pairs``."""
    return top_k(
        count_history_pairs(lines, catalogue),
        [F.desc("n_pairs"), "item_pair", "item_a"],
        k,
    )
