"""Member purchase behaviour over time: repurchase intervals, shared cards and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_KEYS
from aislewise.execution import checkpoint_with
from aislewise.functions.nulls import zero_if_null


def compute_repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Return ``(item, n_members, n_repurchases, median_days)`` for items that a member bought on multiple days.

    A member's interval is the mean gap between their purchase dates for the item. The median is taken over members,
    so a card that is used daily counts once. It is exact, and computed from a histogram of the intervals.
    """
    purchase_days = (
        lines.dropna(subset=[*VISIT_KEYS, "item"])
        .select(*VISIT_KEYS, "item")
        .distinct()
    )
    span_days = F.datediff(F.max("purchase_date"), F.min("purchase_date"))
    histogram = (
        purchase_days.groupBy("member_id", "item")
        .agg(span_days.alias("span"), (F.count("*") - 1).alias("n_gaps"))
        .filter(F.col("n_gaps") > 0)
        .groupBy("item", (F.col("span") / F.col("n_gaps")).alias("days"))
        .agg(F.count("*").alias("n_members"), F.sum("n_gaps").alias("n_repurchases"))
    )
    return histogram.groupBy("item").agg(
        F.sum("n_members").alias("n_members"),
        F.sum("n_repurchases").alias("n_repurchases"),
        F.percentile("days", 0.5, F.col("n_members")).alias("median_days"),
    )


def shared_cards(lines: DataFrame, factor: int = 20) -> DataFrame:
    """Return cards with more than ``factor`` times the median line count, such as house cards and trade accounts.

    ``pair_share`` is the card's share of all within-history line pairs. Pairs grow quadratically with the line
    count, so a single such card can dominate a history pair report. Lines without a card are excluded.
    """
    n_pairs = F.col("n_lines").cast("double") * (F.col("n_lines") - 1) / 2
    cards, metrics = checkpoint_with(
        lines.dropna(subset=["member_id", "item"])
        .groupBy("member_id")
        .agg(F.count("*").alias("n_lines")),
        median=zero_if_null(F.median("n_lines")),
        lines=zero_if_null(F.sum("n_lines")),
        pairs=zero_if_null(F.sum(n_pairs)),
    )
    return cards.filter(F.col("n_lines") > factor * metrics["median"]).withColumns(
        {
            "line_share": F.col("n_lines") / metrics["lines"],
            "pair_share": n_pairs / metrics["pairs"],
        }
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Return ``(cohort_month, months_since, cohort_size, n_active, retention)`` for every month up to the latest.

    Members are assigned to a cohort by the month of their first dated line. A single shuffle reduces each member,
    including high-volume house cards, to their set of active months.
    """
    month_index = 12 * F.year("purchase_date") + F.month("purchase_date") - 1
    activity, metrics = checkpoint_with(
        lines.dropna(subset=list(VISIT_KEYS))
        .groupBy("member_id")
        .agg(
            F.collect_set(month_index).alias("months"),
            F.min(month_index).alias("cohort"),
        )
        .select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("n_active")),
        latest=zero_if_null(F.max("month")),
    )
    cohorts = activity.filter(F.col("month") == F.col("cohort")).select(
        "cohort", F.col("n_active").alias("cohort_size")
    )
    return (
        cohorts.withColumn(
            "month", F.explode(F.sequence("cohort", F.lit(metrics["latest"])))
        )
        .join(activity, ["cohort", "month"], "left")
        .select(
            F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), "cohort").alias(
                "cohort_month"
            ),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "cohort_size",
            zero_if_null("n_active").alias("n_active"),
            (zero_if_null("n_active") / F.col("cohort_size")).alias("retention"),
        )
    )
