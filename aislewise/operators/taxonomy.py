"""Product categorisation using an ordered taxonomy table of ``rule_order``, ``category`` and ``item_names``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import OTHER_CATEGORY
from aislewise.execution import checkpoint, measure
from aislewise.functions.text import normalize_name
from aislewise.operators.catalogue import count_sold_items


def build_category_lookup(taxonomy: DataFrame) -> DataFrame:
    """Return one ``(item, category)`` row per item in the taxonomy; the lowest ``rule_order`` takes precedence."""
    return (
        _explode_taxonomy(taxonomy)
        .groupBy("item")
        .agg(F.min_by("category", "rule_order").alias("category"))
    )


def with_category(
    df: DataFrame, taxonomy: DataFrame, default_category: str = OTHER_CATEGORY
) -> DataFrame:
    """Add the ``category`` of each row's ``item``; unmatched and null items get ``default_category``.

    ``df`` may be a streaming DataFrame. Reports should aggregate by item first and categorise the result.
    """
    df = df.drop("category")
    categorised = df.join(
        measure(build_category_lookup(taxonomy)).lookup, "item", "left"
    )
    return categorised.select(
        *df.columns, F.coalesce("category", F.lit(default_category)).alias("category")
    )


def replace_items_with_categories(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Replace each non-null item with its category, so that any item analysis can run at category level."""
    category = F.when(F.isnotnull("item"), F.col("category"))
    return with_category(lines, taxonomy).withColumn("item", category).drop("category")


def find_uncategorised_items(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return sold items missing from the taxonomy, suggesting a category by matching without case or spacing."""
    taxonomy_items = _explode_taxonomy(taxonomy)
    normalized_name = normalize_name(F.col("item"))
    suggestions = taxonomy_items.groupBy(normalized_name.alias("tidy")).agg(
        F.min_by("category", "rule_order").alias("suggested_category")
    )
    return (
        checkpoint(count_sold_items(lines))
        .join(taxonomy_items, "item", "left_anti")
        .join(suggestions, normalized_name == F.col("tidy"), "left")
        .select("item", "n_lines", "suggested_category")
    )


def _explode_taxonomy(taxonomy: DataFrame) -> DataFrame:
    exploded = taxonomy.select(
        "rule_order", "category", F.explode("item_names").alias("item")
    )
    return exploded.filter(F.isnotnull("item"))
