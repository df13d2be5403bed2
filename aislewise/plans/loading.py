"""Ingestion jobs that load CSV exports and raw history into the typed table that downstream jobs read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import EXPORT_DATE_FORMATS, VISIT_KEYS
from aislewise.execution import checkpoint_to_parquet
from aislewise.functions.nulls import any_null
from aislewise.operators.cleaning import validate_export_lines, clean_lines
from aislewise.operators.enrich import with_date_parts
from aislewise.operators.ranking import sort_with_salt
from aislewise.operators.taxonomy import with_category
from aislewise.sources.csv_files import CsvLayout, read_purchase_csv
from aislewise.sources.sinks import publish_table
from aislewise.sources.tables import LINE_COLUMNS


def load_purchases(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    taxonomy: DataFrame,
    cluster: bool = False,
    csv_layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Parse and categorise all CSV lines, write them to Parquet, and return the written table.

    Writes ``purchase_lines.parquet`` and the applied ``category_rules.parquet`` to ``output_dir``, which can
    then serve as the data directory of other jobs. Lines with a null are kept, flagged with ``has_null``, and
    also written to ``rows_with_nulls.parquet``.

    ``cluster`` writes the lines sorted by member and date. That costs one sort, after which basket jobs
    shuffle about one row per basket instead of one per line.
    """
    parsed = read_purchase_csv(spark, csv_path, csv_layout)
    lines = with_category(parsed, taxonomy).withColumn(
        "has_null", any_null(LINE_COLUMNS)
    )
    published = publish_table(
        sort_with_salt(lines, VISIT_KEYS) if cluster else lines,
        output_dir,
        "purchase_lines.parquet",
    )
    publish_table(
        published.filter("has_null").select(*LINE_COLUMNS),
        output_dir,
        "rows_with_nulls.parquet",
    )
    publish_table(taxonomy, output_dir, "category_rules.parquet")
    return published


def import_exports(
    raw: DataFrame, output_dir: str, date_formats: Sequence[str] = EXPORT_DATE_FORMATS
) -> DataFrame:
    """Parse each file from ``read_raw_lines`` using its own header, and return every data line with its ``problem``.

    Writes valid lines to ``purchase_lines.parquet`` in ``output_dir``, and invalid lines, with their source
    file, line number and raw text, to ``quarantine.parquet``.
    """
    validated = checkpoint_to_parquet(validate_export_lines(raw, date_formats))
    valid_lines = validated.filter("problem IS NULL").select(*VISIT_KEYS, "item")
    publish_table(with_date_parts(valid_lines), output_dir, "purchase_lines.parquet")
    publish_table(
        validated.select(*raw.columns, "problem").dropna(subset="problem"),
        output_dir,
        "quarantine.parquet",
    )
    return validated.select("file_id", "line_no", *VISIT_KEYS, "item", "problem")


def write_clean_history(
    history: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``purchase_lines.parquet`` and ``set_aside.parquet``, check that they add up, and return the first."""
    n_input = history.count() + feed.count()
    clean, rejected = clean_lines(history, feed)
    n_rejected = publish_table(rejected, output_dir, "set_aside.parquet").count()
    published = publish_table(clean, output_dir, "purchase_lines.parquet")
    if (n_clean := published.count()) + n_rejected != n_input:
        raise RuntimeError(
            f"{n_clean} clean lines and {n_rejected} set aside do not add up to the {n_input} read"
        )
    return published
