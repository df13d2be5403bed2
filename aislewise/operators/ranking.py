"""Top-k selection, sorting and row numbering that never move a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import SizedCheckpoint, checkpoint

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank`` as the first column. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int | Column
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ``rank``. A constant ``k`` is pushed down before the shuffle."""
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def sort_with_salt(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally, spreading equal keys, and even identical rows, across partitions to avoid skew.

    A plain sort keeps equal keys in one partition. Breaking ties by input partition ID avoids that and, unlike a
    random salt, is deterministic when a task is retried.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_row_index(
    table: SizedCheckpoint,
    index_col: str,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row index within each group. Group keys must be non-null.

    A large table is range-partitioned, and each partition is numbered in parallel and then offset by the row
    counts of the preceding partitions, so a group may be of any size.
    """
    if table.is_small:
        return table.frame.withColumn(
            index_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)) - 1,
        )
    partition_cols = [*group_cols, "_range"]
    partitioned_df = checkpoint(
        table.frame.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned_df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, n_preceding.alias("_offset"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)) - 1
    )
    row_index = (F.col("_offset") + local_index).cast("int")
    return partitioned_df.join(offsets, partition_cols).select(
        *table.frame.columns, row_index.alias(index_col)
    )
