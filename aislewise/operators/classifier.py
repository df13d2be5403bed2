"""Category prediction for item names, trained on the names listed in the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import checkpoint, measure
from aislewise.functions.nulls import zero_if_null
from aislewise.functions.text import lower_case
from aislewise.operators.catalogue import count_sold_items
from aislewise.operators.ranking import top_k_per_group, with_row_index
from aislewise.operators.taxonomy import build_category_lookup

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudocount added to each word's total count, so that rare words get less weight.
_SMOOTHING = 0.5
_VOTE_EXPONENT = 3


def predict_categories(labelled_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``items_df`` (one row per ``item``), training on ``(item, category)`` rows.

    Each word votes for the categories it occurs in, weighted by a power of the smoothed P(category | word). One
    discriminative word, such as "kefir", therefore outweighs several generic ones, such as a brand and a pack
    size. Names with no known words fall back to the most common category.
    """
    word_counts_df = _explode_words(labelled_df).groupBy("word", "category").count()
    category_probability = F.col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + _SMOOTHING
    )
    word_votes_df = word_counts_df.select(
        "word",
        "category",
        F.pow(category_probability, _VOTE_EXPONENT)
        .cast("decimal(18, 12)")
        .alias("vote"),
    )
    item_votes_df = _explode_words(items_df.select("item")).join(word_votes_df, "word")
    category_scores_df = item_votes_df.groupBy("item", "category").agg(
        F.sum("vote").alias("votes")
    )
    predictions_df = top_k_per_group(
        category_scores_df, ["item"], [F.desc("votes"), "category"], 1
    )
    fallback_category = labelled_df.select(
        F.mode("category", deterministic=True)
    ).scalar()
    return items_df.join(
        predictions_df.select("item", F.col("category").alias("_winner")),
        "item",
        "left",
    ).select(
        *items_df.columns,
        F.coalesce("_winner", fallback_category).alias("predicted_category"),
    )


def classify_catalogue(
    lines: DataFrame, taxonomy_df: DataFrame, test_every: int = 5
) -> DataFrame:
    """Predict a category for every item that is listed in the taxonomy or sold in ``lines``.

    Every ``test_every``-th listed item gets the ``role`` ``test`` and is held out from training, so its
    predictions can be used to estimate accuracy on the ``unlisted`` items.
    """
    role = F.when((F.col("position") + 1) % test_every == 0, "test").otherwise("train")
    listed_df = with_row_index(
        measure(build_category_lookup(taxonomy_df)), "position", ["item"]
    ).withColumn("role", role)
    items_df = checkpoint(
        listed_df.join(count_sold_items(lines), "item", "full").select(
            "item",
            F.coalesce("role", F.lit("unlisted")).alias("role"),
            F.col("category").alias("listed_category"),
            zero_if_null("n_lines").alias("n_lines"),
        )
    )
    train_df = items_df.filter(F.col("role") == "train").select(
        "item", F.col("listed_category").alias("category")
    )
    return predict_categories(train_df, items_df)


def _explode_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(lower_case(F.col("item")), F.lit(_WORD_PATTERN), 0)
    return df.withColumn("word", F.explode(F.array_distinct(words)))
