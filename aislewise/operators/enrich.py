"""Row-level enrichment of purchase lines. All transforms support streaming input and none shuffles the lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import NO_PROMOTION, PROMOTIONS, Promotion
from aislewise.functions import dates
from aislewise.functions.parsing import parse_iso_date


def with_parsed_date(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse ``purchase_date`` with a Spark ``pattern``, or strictly as ``yyyy-MM-dd``. Invalid values become null."""
    raw_date = F.col("purchase_date").cast("string")
    return lines.withColumn(
        "purchase_date",
        F.try_to_date(raw_date, pattern) if pattern else parse_iso_date(raw_date),
    )


def with_date_parts(lines: DataFrame) -> DataFrame:
    """Derive year, month, day and weekday from the date, overwriting the unreliable point-of-sale values."""
    return lines.withColumns(dates.calendar_parts("purchase_date"))


def with_year_month(lines: DataFrame) -> DataFrame:
    """Add the ``year_month`` label."""
    return lines.withColumn("year_month", dates.year_month("purchase_date"))


def with_season(lines: DataFrame) -> DataFrame:
    """Add the ``season``."""
    return lines.withColumn("season", dates.season("purchase_date"))


def with_promotion(
    lines: DataFrame, calendar: Sequence[Promotion] = PROMOTIONS
) -> DataFrame:
    """Add the ``promotion`` that was active on the purchase date."""
    return lines.withColumn(
        "promotion", dates.promotion_label("purchase_date", calendar)
    )


def promoted_lines(
    lines: DataFrame, calendar: Sequence[Promotion] = PROMOTIONS
) -> DataFrame:
    """Build the rows of the promotion table: lines with corrected date parts and their ``promotion``."""
    return with_promotion(with_date_parts(lines), calendar)


def with_rule_promotion(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_order`` and ``promotion`` from the matching calendar rule with the lowest ``rule_order``.

    ``rules`` has ``rule_order``, ``promotion``, ``on_day``, ``on_month`` and ``on_weekdays``; a null condition
    matches any value. The rule is resolved once for each of the 12 x 31 x 7 combinations of month, day and
    weekday, so the broadcast lookup table has at most 2,604 rows regardless of the number of rules.
    """

    def explode_allowed_values(values: Column, max_value: int) -> Column:
        all_values = F.sequence(F.lit(1), F.lit(max_value))
        return F.explode(F.array_intersect(all_values, F.coalesce(values, all_values)))

    def to_array_or_null(column: str) -> Column:
        return F.when(F.isnotnull(column), F.array(column))

    rule_lookup = (
        rules.withColumn(
            "_month", explode_allowed_values(to_array_or_null("on_month"), 12)
        )
        .withColumn("_day", explode_allowed_values(to_array_or_null("on_day"), 31))
        .withColumn("_weekday", explode_allowed_values(F.col("on_weekdays"), 7))
        .groupBy("_month", "_day", "_weekday")
        .agg(
            F.min("rule_order").alias("rule_order"),
            F.min_by("promotion", "rule_order").alias("promotion"),
        )
    )
    join_condition = [
        F.month("purchase_date") == F.col("_month"),
        F.dayofmonth("purchase_date") == F.col("_day"),
        F.dayofweek("purchase_date") == F.col("_weekday"),
    ]
    labelled = lines.drop("rule_order", "promotion").join(
        F.broadcast(rule_lookup), join_condition, "left"
    )
    return labelled.drop("_month", "_day", "_weekday").fillna(
        {"promotion": NO_PROMOTION}
    )
