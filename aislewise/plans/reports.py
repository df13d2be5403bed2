"""Sales, seasonality and promotion reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aislewise.execution import checkpoint, run_concurrently, measure, new_scratch_path
from aislewise.operators import promotions, sales, seasons
from aislewise.sources.sinks import publish_numbered_tables
from aislewise.sources.tables import read_lines, read_taxonomy

log = logging.getLogger(__name__)


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines per item, sorted by descending count."""
    return sales.item_counts(read_lines(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling items."""
    return sales.top_items(read_lines(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines per product category, sorted by descending count."""
    return sales.category_counts(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines per month of the year, aggregated across all years."""
    return sales.monthly_counts(read_lines(spark, data_dir))


def purchases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full history by the year and month columns recorded at the point of sale."""
    return sales.sort_by_stored_month(read_lines(spark, data_dir))


def item_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines per item and year-month."""
    return sales.item_month_counts(read_lines(spark, data_dir))


def top_item_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales of the ten best-selling items, as input for a heat map."""
    return sales.top_item_trend(read_lines(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, visits and members per month, with the month-over-month and year-over-year change in lines."""
    return sales.compute_monthly_trend(read_lines(spark, data_dir))


def season_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines per season and item."""
    return seasons.season_item_counts(read_lines(spark, data_dir))


def season_item_pivot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the season-by-item matrix as array columns, and also write it as wide tables with one column per item.

    The wide table paths are logged and stored under ``wide_tables`` in the metadata of the ``counts`` column.
    """
    counts = measure(seasons.pivot_by_season(read_lines(spark, data_dir)))
    output_dir = work_dir or new_scratch_path(spark, "pivot")
    item_lists_df, paths = run_concurrently(
        spark,
        lambda: checkpoint(seasons.build_season_item_lists(counts.frame)),
        lambda: publish_numbered_tables(
            seasons.iter_season_item_matrices(counts), output_dir, "season_item_matrix"
        ),
    )
    log.log(
        logging.INFO if work_dir else logging.WARNING,
        "The wide matrix is in %s.",
        ", ".join(paths),
    )
    return item_lists_df.withMetadata("counts", {"wide_tables": paths})


def season_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's percentage of all purchase lines, as input for a pie chart."""
    return seasons.season_share(read_lines(spark, data_dir))


def season_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase lines per season and category."""
    return seasons.season_category_counts(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def season_category_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling items per season and category, for seasonal assortment planning."""
    return seasons.season_category_top_items(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def item_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each item's line counts by season and identify the season with its highest seasonal index."""
    return seasons.item_seasonality(read_lines(spark, data_dir))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers of each item, per season and overall."""
    return seasons.estimate_item_reach(read_lines(spark, data_dir))


def promotion_season_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of line and visit counts by promotion, season and category, for dashboards."""
    return promotions.compute_promotion_totals(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uplift per promotion and category, as the ratio of daily sales to those on non-promotion days."""
    return promotions.promotion_uplift(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )
