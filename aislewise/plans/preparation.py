"""Jobs that validate, clean and enrich purchase lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import EXPORT_DATE_FORMATS
from aislewise.execution import new_scratch_path
from aislewise.operators import enrich, quality, taxonomy
from aislewise.plans import loading
from aislewise.sources.tables import read_lines, read_table, read_taxonomy


def infer_purchase_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and type of each column in the raw exports, with value counts by type to expose mismatches."""
    return quality.infer_schema(read_table(spark, data_dir, "purchase_csv"))


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each raw line and flag invalid dates, so they can be traced to their file and line."""
    return quality.validate_dates(read_table(spark, data_dir, "purchase_csv"))


def import_purchase_exports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    date_formats: Sequence[str] = EXPORT_DATE_FORMATS,
) -> DataFrame:
    """Parse the raw exports by header name, write the valid lines and quarantine the rest with a reason."""
    raw_df = read_table(spark, data_dir, "purchase_csv")
    return loading.import_exports(
        raw_df, work_dir or new_scratch_path(spark, "import"), date_formats
    )


def clean_purchase_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the history and feed into one table, normalising item names and dropping resent or incomplete lines."""
    feed = read_table(spark, data_dir, "purchase_feed")
    return loading.write_clean_history(
        read_lines(spark, data_dir), feed, work_dir or new_scratch_path(spark, "clean")
    )


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase lines that have a null in any column."""
    return quality.find_rows_with_nulls(read_lines(spark, data_dir))


def purchase_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicate rows and inconsistent date parts in the history, returning one row per check."""
    return quality.profile_data_quality(read_lines(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files that duplicate an earlier file under a new ID and therefore inflate line counts."""
    return quality.resent_files(read_table(spark, data_dir, "purchase_feed"))


def categorized_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line the category of the first taxonomy rule that lists its item, defaulting to ``Other``."""
    return taxonomy.with_category(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def uncategorized_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sold items missing from the taxonomy, suggesting a category where the normalised name matches."""
    return taxonomy.find_uncategorised_items(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date parts, year-month label and season of each line from its purchase date."""
    return enrich.with_season(
        enrich.with_year_month(enrich.with_date_parts(read_lines(spark, data_dir)))
    )


def promotion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill promotion labels for the history, using the same logic as the promotion stream."""
    return enrich.promoted_lines(read_lines(spark, data_dir))


def custom_promotion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with a promotion, using the shop's custom calendar rules in ``promotion_rules``."""
    lines = read_lines(spark, data_dir).select("member_id", "purchase_date", "item")
    return enrich.with_rule_promotion(
        lines, read_table(spark, data_dir, "promotion_rules")
    )
