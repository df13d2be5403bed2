"""Data quality checks for typed purchase lines and raw CSV text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint, aggregate_in_bounded_tasks
from aislewise.functions.dates import calendar_parts
from aislewise.functions.nulls import any_null, zero_if_null
from aislewise.functions.parsing import (
    infer_narrowest_type,
    null_if_empty,
    parse_iso_date,
)
from aislewise.sources.csv_files import filter_data_lines, split_fields
from aislewise.sources.tables import LINE_COLUMNS


def find_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return the rows with a null in any column."""
    return df.filter(any_null(df.columns))


def profile_data_quality(lines: DataFrame) -> DataFrame:
    """Return ``(check_name, n_rows)`` for nulls per column, duplicate rows, and date parts inconsistent with the date.

    Identical rows are grouped first and each check weights them by their count, so all checks share one scan.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")))

    date_parts = calendar_parts("purchase_date")
    checks = {
        "all_rows": F.sum("copies"),
        "any_null": count_where(any_null(LINE_COLUMNS)),
        **{f"null_{name}": count_where(F.isnull(name)) for name in LINE_COLUMNS},
        "surplus_copies": F.sum(F.col("copies") - 1),
        **{
            f"wrong_{name}": count_where(F.col(name) != expected)
            for name, expected in date_parts.items()
        },
    }

    def aggregate_checks(distinct_df: DataFrame) -> DataFrame:
        return distinct_df.agg(
            *(zero_if_null(count).alias(name) for name, count in checks.items())
        )

    profile = aggregate_in_bounded_tasks(
        lines, LINE_COLUMNS, [F.count("*").alias("copies")], summarise=aggregate_checks
    )
    return profile.unpivot([], list(checks), "check_name", "n_rows")


def resent_files(feed: DataFrame) -> DataFrame:
    """Return ``(file_id, first_file_id, n_lines)`` for each file with the same lines as an earlier file.

    Files are compared by the sums of two hashes over their lines. Sums are order-independent and support partial
    aggregation, so no task has to collect a whole file. Lines are hashed as JSON to distinguish nulls by column.
    """
    content = F.to_json(F.struct(*LINE_COLUMNS))
    checksums = [
        F.sum(F.xxhash64(F.lit(seed), "content").cast("decimal(20)")) for seed in (1, 2)
    ]
    files = checkpoint(
        feed.withColumn("content", content)
        .groupBy("file_id")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count("*").alias("n_lines"),
            F.array(*checksums).alias("sums"),
        )
    )
    first_file_id = F.min_by("file_id", F.struct("arrived_at", "file_id")).alias(
        "first_file_id"
    )
    return (
        files.join(
            files.groupBy("n_lines", "sums").agg(first_file_id), ["n_lines", "sums"]
        )
        .filter(F.col("file_id") != F.col("first_file_id"))
        .select("file_id", "first_file_id", "n_lines")
    )


def validate_dates(raw_df: DataFrame) -> DataFrame:
    """Return each raw data line's date text, its parsed value, and whether non-empty text failed to parse."""
    date_text = null_if_empty(split_fields("line_text")["purchase_date"])
    return (
        filter_data_lines(raw_df)
        .select("file_id", "line_no", date_text.alias("date_text"))
        .withColumn("purchase_date", parse_iso_date(F.col("date_text")))
        .withColumn("is_bad", F.isnotnull("date_text") & F.isnull("purchase_date"))
    )


def infer_schema(raw_df: DataFrame) -> DataFrame:
    """Return each CSV field's name in the first header, the narrowest type that fits all values, and counts by type."""

    def explode_fields(lines: DataFrame) -> DataFrame:
        fields = lines.select(split_fields("line_text").alias("fields"))
        return fields.select(
            F.posexplode(F.array("fields.*")).alias("position", "text")
        )

    def sum_counts(*types: str) -> Column:
        return sum(zero_if_null(name) for name in types)

    header = raw_df.filter(F.col("line_no") == 1).agg(
        F.min_by("line_text", "file_id").alias("line_text")
    )
    value_types = ("int", "bigint", "double", "date", "string")
    type_counts = (
        explode_fields(filter_data_lines(raw_df))
        .withColumn("type", infer_narrowest_type(F.col("text")))
        .groupBy("position")
        .pivot("type", ["empty", *value_types])
        .count()
    )
    n_values = sum_counts(*value_types)
    inferred_type = (
        F.when(n_values == 0, "string")
        .when(n_values == sum_counts("int"), "int")
        .when(n_values == sum_counts("int", "bigint"), "bigint")
        .when(n_values == sum_counts("int", "bigint", "double"), "double")
        .when(n_values == sum_counts("date"), "date")
        .otherwise("string")
    )
    return (
        explode_fields(header)
        .join(type_counts, "position", "left")
        .select(
            (F.col("position") + 1).alias("field_no"),
            null_if_empty(F.col("text")).alias("column_name"),
            inferred_type.alias("inferred_type"),
            sum_counts("empty").alias("n_empty"),
            sum_counts("int", "bigint").alias("n_integer"),
            sum_counts("double").alias("n_decimal"),
            sum_counts("date").alias("n_date"),
            sum_counts("string").alias("n_text"),
        )
    )
