"""Input table schemas, Parquet readers, and tables built from the business defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.defaults import FLOOR_PLAN, GROCERY_TAXONOMY
from aislewise.execution import bind_to_session, clone_session, get_conf_bytes

LINE_SCHEMA = (
    StructType()
    .add("member_id", LongType())
    .add("purchase_date", DateType())
    .add("item", StringType())
    .add("cal_year", IntegerType())
    .add("cal_month", IntegerType())
    .add("cal_day", IntegerType())
    .add("day_of_week", IntegerType())
)
LINE_COLUMNS = tuple(LINE_SCHEMA.fieldNames())
LINE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in LINE_SCHEMA
)
FEED_DDL = f"file_id bigint, arrived_at timestamp_ntz, {LINE_DDL}"

SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"
# About two million lines per split, at roughly eight bytes per line in Parquet.
LINE_SPLIT_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of purchase lines in splits of at most ``LINE_SPLIT_BYTES``. Row groups are never split.

    An aggregation task holds one entry per visit or distinct line in its split, which takes ten to twenty times
    the split size in memory. The configuration of ``spark`` and the split size of other tables are unaffected.
    """
    reader_session = clone_session(
        spark,
        {
            SPLIT_SIZE_CONFIG_KEY: min(
                get_conf_bytes(spark, SPLIT_SIZE_CONFIG_KEY), LINE_SPLIT_BYTES
            )
        },
    )
    # A scan uses the split size of the session that created it.
    return bind_to_session(spark, read_table(reader_session, data_dir, name))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase history."""
    return read_line_table(spark, data_dir, "purchase_lines").select(*LINE_COLUMNS)


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ordered taxonomy: ``rule_order``, ``category``, ``item_names``."""
    return read_table(spark, data_dir, "category_rules")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a file stream. ``files_per_batch`` splits a backlog into smaller micro-batches."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that reading it does not start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def taxonomy_table(
    spark: SparkSession, taxonomy: Mapping[str, Sequence[str]] = GROCERY_TAXONOMY
) -> DataFrame:
    """Build a taxonomy table from a mapping of category to item names. Earlier categories take precedence."""
    rows = [
        (rule_order, category, list(item_names))
        for rule_order, (category, item_names) in enumerate(taxonomy.items(), 1)
    ]
    return create_local_table(
        spark, rows, "rule_order bigint, category string, item_names array<string>"
    )


def request_table(
    spark: SparkSession, carts: Iterable[Sequence[str]] = (), top_n: int | None = None
) -> DataFrame:
    """Build a table of cart requests from lists of purchased items, with request IDs starting at 1."""
    rows = [(request_id, list(cart), top_n) for request_id, cart in enumerate(carts, 1)]
    return create_local_table(
        spark, rows, "request_id bigint, purchased_items array<string>, top_n int"
    )


def floor_plan_table(
    spark: SparkSession,
    plan: Mapping[str, Sequence[str]] = FLOOR_PLAN,
    layout_id: int = 1,
) -> DataFrame:
    """Build a table of store sections from a mapping of section to item names."""
    rows = [
        (layout_id, section, list(item_names)) for section, item_names in plan.items()
    ]
    return create_local_table(
        spark, rows, "layout_id bigint, section_name string, item_names array<string>"
    )
