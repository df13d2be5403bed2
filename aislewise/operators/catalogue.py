"""The catalogue of sold items, used to dictionary-encode item names as integers in expensive stages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from aislewise.execution import (
    SizedCheckpoint,
    DataFrameTransform,
    checkpoint,
    aggregate_in_bounded_tasks,
    measure,
)
from aislewise.functions.arrays import bitmask_aggregates, collect_sorted_set
from aislewise.functions.tallies import line_count
from aislewise.kernels import bitmaps
from aislewise.operators.ranking import SortOrder, with_row_index

MAX_MASK_BITS = 1024


def count_sold_items(lines: DataFrame) -> DataFrame:
    """Return ``(item, n_lines)`` for every non-null item."""
    return (
        lines.filter(F.isnotnull("item"))
        .groupBy("item")
        .agg(line_count(lines).alias("n_lines"))
    )


@dataclass(frozen=True)
class Catalogue:
    """A lookup table of distinct items with a dense, zero-based ``code``. By default, codes follow item name order."""

    table: SizedCheckpoint

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Catalogue:
        """Build an ``(item, n_lines, code)`` catalogue from the items sold in ``lines``."""
        return cls.of_items(count_sold_items(lines))

    @classmethod
    def of_items(cls, items: DataFrame, order_by: SortOrder = ("item",)) -> Catalogue:
        """Build a catalogue from a table with one row per ``item``, assigning codes in the given sort order."""
        table = measure(items)
        indexed_df = checkpoint(with_row_index(table, "code", order_by))
        return cls(
            replace(table, frame=indexed_df, n_bytes=table.n_bytes + 8 * table.n_rows)
        )

    @property
    def frame(self) -> DataFrame:
        return self.table.frame

    @property
    def size(self) -> int:
        return self.table.n_rows

    def count_lines(self) -> int:
        """Return the total line count across all items, for a catalogue built by ``of_lines``."""
        return self.frame.agg(F.sum("n_lines")).first()[0] or 0

    def encode(self, frame: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``code`` of each row's ``item``. An inner join drops unknown and null items."""
        return frame.join(self.table.lookup.select("item", "code"), "item", how)

    def abbreviate(self, lines: DataFrame) -> DataFrame:
        """Replace each ``item`` name with its code to reduce shuffle and storage size. Nulls are preserved.

        This is a no-op if the catalogue is too large to broadcast, as the join would shuffle more than it saves.
        """
        if not self.table.is_small:
            return lines
        return (
            self.encode(lines.drop("code"), "left")
            .withColumn("item", F.col("code"))
            .drop("code")
        )

    def spell_out(self, frame: DataFrame, column: str = "item") -> DataFrame:
        """Reverse ``abbreviate``, restoring the names in a column of non-null items."""
        if not self.table.is_small:
            return frame
        return self.decode(
            frame.withColumnRenamed(column, "code"), **{column: "item"}
        ).select(*frame.columns)

    def spell_out_lists(self, frame: DataFrame, column: str) -> DataFrame:
        """Reverse ``abbreviate`` for a column of non-empty item arrays. Duplicate rows may be merged."""
        if not self.table.is_small:
            return frame
        decoded_df = self.decode_lists(frame.withColumnRenamed(column, "codes"))
        return decoded_df.withColumnRenamed("items", column).select(*frame.columns)

    def baskets(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per key with the sorted, distinct ``codes`` of its known items. The array may be empty.

        With a small catalogue, baskets are shuffled as bitmasks, which is about twice as fast.
        """

        def aggregate_by_key(*aggregates: Column) -> DataFrame:
            return aggregate_in_bounded_tasks(
                lines, keys, aggregates, lambda df: self.encode(df, "left")
            )

        if self.size > MAX_MASK_BITS:
            return aggregate_by_key(collect_sorted_set("code").alias("codes"))
        masks_df = aggregate_by_key(*bitmask_aggregates("code", self.size).values())
        n_keys = len(keys)
        schema = StructType(masks_df.schema.fields[:n_keys]).add(
            "codes", ArrayType(IntegerType())
        )
        return masks_df.mapInArrow(
            lambda batches: bitmaps.decode_bitmasks(batches, n_keys), schema
        )

    def basket_sizes(
        self,
        lines: DataFrame,
        keys: Sequence[str],
        summarise: DataFrameTransform = lambda df: df,
    ) -> DataFrame:
        """Count the ``n_lines`` with a known item and the distinct ``n_items`` per key, without materializing baskets.

        If ``summarise`` is given, it is applied to these counts and only its output is stored and returned.
        """
        if self.size > MAX_MASK_BITS:
            n_items = F.count_distinct("code")
        else:
            n_items = sum(
                map(F.bit_count, bitmask_aggregates("code", self.size).values())
            ).cast("long")
        size_aggs = [F.count("code").alias("n_lines"), n_items.alias("n_items")]
        return aggregate_in_bounded_tasks(
            lines, keys, size_aggs, lambda df: self.encode(df, "left"), summarise
        )

    def decode(self, frame: DataFrame, code: str = "code", **fields: str) -> DataFrame:
        """Join catalogue columns on the column named by ``code``. Pass ``fields`` as ``new_name="column"``."""
        lookup_cols = [F.col(source).alias(name) for name, source in fields.items()]
        return frame.join(
            self.table.lookup.select(F.col("code").alias(code), *lookup_cols), code
        )

    def decode_lists(self, frame: DataFrame) -> DataFrame:
        """Decode each non-empty ``codes`` array into ``items``, preserving order. Duplicate rows are merged."""
        exploded_df = self.decode(
            frame.select("*", F.posexplode("codes").alias("place", "code")), item="item"
        )
        sorted_entries = F.sort_array(F.collect_list(F.struct("place", "item")))
        return exploded_df.groupBy(*frame.columns).agg(
            sorted_entries["item"].alias("items")
        )
