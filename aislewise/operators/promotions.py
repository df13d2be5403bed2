"""Purchase volume and uplift by calendar promotion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.defaults import NO_PROMOTION, PROMOTIONS, VISIT_KEYS, Promotion
from aislewise.execution import checkpoint
from aislewise.operators.enrich import with_promotion, with_season
from aislewise.operators.taxonomy import with_category


def count_daily_category_lines(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count lines as ``(purchase_date, category, n_lines)``. On a stream this is a running count."""
    grouped = with_category(lines, taxonomy).groupBy("purchase_date", "category")
    return grouped.agg(F.count("*").alias("n_lines"))


def compute_promotion_totals(
    lines: DataFrame, taxonomy: DataFrame, calendar: Sequence[Promotion] = PROMOTIONS
) -> DataFrame:
    """Count lines and visits by promotion, season and category, with all subtotals; null marks a rolled-up column.

    A visit has one date, hence one promotion and one season, so visit counts are additive over those dimensions.
    Only the total over categories needs a separate count, so the lines are expanded twice instead of eight times.
    """
    daily_counts = (
        with_category(lines, taxonomy)
        .groupingSets(
            [[*VISIT_KEYS, "category"], [*VISIT_KEYS]], *VISIT_KEYS, "category"
        )
        .agg(F.count("*").alias("n_lines"))
        .groupBy("purchase_date", "category")
        .agg(F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_visits"))
    )
    grouping_sets = [
        [*dimensions, "category"]
        for dimensions in (["promotion", "season"], ["promotion"], ["season"], [])
    ]
    return (
        with_season(with_promotion(daily_counts, calendar))
        .groupingSets(grouping_sets, "promotion", "season", "category")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_visits").alias("n_visits"))
    )


def promotion_uplift(
    lines: DataFrame, taxonomy: DataFrame, calendar: Sequence[Promotion] = PROMOTIONS
) -> DataFrame:
    """Compute each category's lines per trading day under each promotion, relative to non-promotion days."""
    dated_lines = lines.filter(F.isnotnull("purchase_date"))
    daily_counts = checkpoint(
        with_promotion(count_daily_category_lines(dated_lines, taxonomy), calendar)
    )
    trading_days = daily_counts.groupBy("promotion").agg(
        F.count_distinct("purchase_date").alias("n_days")
    )
    baseline_rate = F.max(
        F.when(F.col("promotion") == NO_PROMOTION, F.col("lines_per_day"))
    )
    return (
        daily_counts.groupBy("promotion", "category")
        .agg(F.sum("n_lines").alias("n_lines"))
        .join(trading_days, "promotion")
        .withColumn("lines_per_day", F.col("n_lines") / F.col("n_days"))
        .withColumn(
            "uplift",
            F.col("lines_per_day") / baseline_rate.over(Window.partitionBy("category")),
        )
    )
