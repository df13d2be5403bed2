"""Popularity and trend reports. The data has no prices, so sales are measured as purchase line counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import checkpoint
from aislewise.functions import dates
from aislewise.functions.tallies import LINE_COUNT_COL, line_count
from aislewise.operators.ranking import sort_with_salt, top_k
from aislewise.operators.taxonomy import with_category


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Pre-aggregate by month and item. Reports by item, category, month or season accept this in place of raw lines."""
    month = dates.month_start("purchase_date").alias("purchase_date")
    return lines.groupBy(month, "item").agg(line_count(lines).alias(LINE_COUNT_COL))


def item_counts(lines: DataFrame) -> DataFrame:
    """Count lines per item, including the null item, most frequent first."""
    return _aggregate_by_item(lines).orderBy(F.desc("n_lines"), "item")


def top_items(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by line count. The null item is included in the ranking."""
    return top_k(_aggregate_by_item(lines), [F.desc("n_lines"), "item"], k)


def category_counts(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count lines per category, most frequent first."""
    return (
        with_category(_aggregate_by_item(lines), taxonomy)
        .groupBy("category")
        .agg(F.sum("n_lines").alias("n_lines"))
        .orderBy(F.desc("n_lines"), "category")
    )


def monthly_counts(lines: DataFrame) -> DataFrame:
    """Count lines with a non-null item per month of the year, across all years, ordered by month."""
    by_month = lines.groupBy(F.month("purchase_date").alias("month"))
    return by_month.agg(
        line_count(lines, F.isnotnull("item")).alias("total_transactions")
    ).orderBy("month")


def sort_by_stored_month(lines: DataFrame) -> DataFrame:
    """Sort lines by the stored ``cal_year`` and ``cal_month`` columns, nulls first."""
    return sort_with_salt(lines, ["cal_year", "cal_month"])


def item_month_counts(lines: DataFrame) -> DataFrame:
    """Return ``(year_month, item, total_sales)`` for each month and item combination present in the data."""
    return (
        lines.groupBy(dates.month_start("purchase_date").alias("month"), "item")
        .agg(line_count(lines).alias("total_sales"))
        .select(dates.year_month("month").alias("year_month"), "item", "total_sales")
    )


def top_item_trend(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return monthly sales of the top ``k`` items. The null item can count towards ``k`` but produces no rows."""
    monthly_sales = checkpoint(item_month_counts(lines))
    totals = monthly_sales.groupBy("item").agg(F.sum("total_sales").alias("n_lines"))
    best_sellers = totals.orderBy(F.desc("n_lines"), "item").limit(k)
    return monthly_sales.join(best_sellers, "item", "left_semi").select(
        "item", "year_month", "total_sales"
    )


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Count lines, visits and active members per month, with month-over-month and year-over-year change in lines.

    Gaps between months are zero-filled. Each member's visit days in a month are encoded as a bitmask, so both
    distinct counts share one shuffle. The window functions then run over one row per month.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(purchase_date))")
    monthly_counts = (
        lines.filter(F.isnotnull("purchase_date"))
        .groupBy(dates.month_start("purchase_date").alias("month"), "member_id")
        .agg(F.count("*").alias("n_lines"), F.bit_or(day_bit).alias("days"))
        .groupBy("month")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.bit_count("days")).alias("n_visits"),
            F.count("member_id").alias("n_members"),
        )
    )
    gap_end = F.coalesce(
        F.add_months(F.lead("month").over(Window.orderBy("month")), -1), "month"
    )
    month_spine = F.explode(
        F.sequence("month", "quiet_until", F.expr("INTERVAL 1 MONTH"))
    )
    zero_filled_counts = [
        F.when(F.col("month_start") == F.col("month"), F.col(name))
        .otherwise(0)
        .alias(name)
        for name in ("n_lines", "n_visits", "n_members")
    ]

    def relative_change(lag_months: int) -> Column:
        previous = F.lag("n_lines", lag_months).over(Window.orderBy("month_start"))
        return F.try_divide(F.col("n_lines") - previous, previous)

    return (
        monthly_counts.withColumn("quiet_until", gap_end)
        .withColumn("month_start", month_spine)
        .select("month_start", *zero_filled_counts)
        .withColumns(
            {"month_change": relative_change(1), "year_change": relative_change(12)}
        )
    )


def _aggregate_by_item(lines: DataFrame) -> DataFrame:
    return lines.groupBy("item").agg(line_count(lines).alias("n_lines"))
