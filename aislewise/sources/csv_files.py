"""Readers for purchase CSV exports: a header line, then seven fields per line, mapped by position or by name.

Fields are read as strings and cast individually. Spark's typed CSV reader would accept ``2025-7-1`` or a
padded number, and schema inference would cost an extra pass and fall back to string on a single bad value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.execution import measure, checkpoint_to_parquet
from aislewise.functions.parsing import ISO_DATE_FORMAT, null_if_empty, strict_cast
from aislewise.functions.text import lower_case
from aislewise.sources.tables import LINE_COLUMNS, LINE_SCHEMA

# Expected header of an export. Spark logs a warning for any file whose header does not match.
HEADER = (
    "Member_number",
    "Date",
    "itemDescription",
    "year",
    "month",
    "day",
    "day_of_week",
)

_CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


@dataclass(frozen=True)
class CsvLayout:
    """CSV parsing options: whether to map fields by each file's header or by position, and the accepted date formats."""

    by_header: bool = False
    date_formats: Sequence[str] = (ISO_DATE_FORMAT,)


def read_purchase_csv(
    spark: SparkSession, path: str | list[str], layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read CSV files as typed purchase lines. Empty, missing or invalid fields become null; no row is dropped."""
    if layout.by_header:
        return _cast_to_line_schema(
            extract_fields_by_header(read_raw_lines(spark, path), HEADER),
            layout.date_formats,
        )
    return _cast_to_line_schema(
        spark.read.options(header=True, **_CSV_OPTIONS)
        .schema(_build_string_ddl(HEADER))
        .csv(path),
        layout.date_formats,
    )


def stream_purchase_csv(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    date_formats: Sequence[str] = (ISO_DATE_FORMAT,),
) -> DataFrame:
    """Stream CSV files from ``input_dir``, parsing them like ``read_purchase_csv`` with fields mapped by position."""
    reader = spark.readStream.options(header=True, **_CSV_OPTIONS).schema(
        _build_string_ddl(HEADER)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _cast_to_line_schema(reader.csv(input_dir), date_formats)


def read_raw_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files into the raw table used by the audits: ``file_id``, ``line_no``, ``line_text`` and ``file_path``.

    Large files are read in splits. Lines are numbered within each split and then offset by the line counts of
    the preceding splits, so no file has to be processed by a single task.
    """
    split_keys = ["file_path", "file_block_start"]
    text_df = spark.read.text(path).select(
        *(f"_metadata.{name}" for name in split_keys), F.col("value").alias("line_text")
    )
    lines_df = checkpoint_to_parquet(
        text_df.withColumn("serial", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last"))
        .select(*split_keys, (cumulative_lines - F.col("last")).alias("shift"))
    )
    return lines_df.join(measure(offsets_df).lookup, split_keys).select(
        F.xxhash64("file_path").alias("file_id"),
        F.expr("serial + shift AS line_no"),
        "line_text",
        "file_path",
    )


def split_fields(line: Column | str) -> Column:
    """Parse a raw line into a struct of seven string fields, named after the purchase line columns."""
    return F.from_csv(line, _build_string_ddl(LINE_COLUMNS), _CSV_OPTIONS)


def extract_fields_by_header(
    raw_df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return the data lines of a raw table with one string column per field name, plus ``has_all_names``.

    Names are matched case-insensitively against each file's header; for duplicate names the first occurrence is
    used. A field is null if it is absent from the header, missing from the line or empty.
    """
    header_names = F.transform(_fields(lower_case(F.col("line_text"))), _unquote)
    positions = F.array(
        *(
            F.array_position(header_names, name.lower()).cast("int")
            for name in field_names
        )
    ).alias("places")
    headers = measure(
        raw_df.filter(F.col("line_no") == 1).select("file_id", positions).distinct()
    )
    lines_df = (
        filter_data_lines(raw_df)
        .join(headers.lookup, "file_id", "left")
        .withColumn("fields", _fields(F.col("line_text")))
    )
    field_cols = (
        null_if_empty(_unquote(F.get("fields", F.get("places", i) - 1))).alias(name)
        for i, name in enumerate(field_names)
    )
    return lines_df.select(
        *raw_df.columns,
        *field_cols,
        (F.array_min("places") > 0).eqNullSafe(True).alias("has_all_names"),
    )


def filter_data_lines(raw_df: DataFrame) -> DataFrame:
    """Drop header and blank lines from a raw ``(file_id, line_no, line_text)`` table."""
    return raw_df.filter(
        (F.col("line_no") != 1) & F.col("line_text").rlike(r"[^\x00-\x20]")
    )


def _build_string_ddl(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


def _fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _cast_to_line_schema(text_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    typed_cols = (
        strict_cast(text_df[name], field.dataType, date_formats)
        for name, field in zip(HEADER, LINE_SCHEMA)
    )
    return text_df.select(*typed_cols).toDF(*LINE_COLUMNS)
