"""Streaming jobs that incrementally update baskets and item pair counts as their lines arrive across batches.

There is one key per visit or member, and any key may be updated again. State is therefore stored in tables
that each batch merges into, rather than in executor memory.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aislewise.defaults import MEMBER_KEYS, VISIT_KEYS
from aislewise.functions.arrays import collect_sorted_set
from aislewise.functions.dates import days_late
from aislewise.operators.baskets import baskets, filter_to_affected_visits
from aislewise.operators.cooccurrence import count_incremental_pairs
from aislewise.sources.tables import FEED_DDL
from aislewise.streaming.job import StreamJob, append_batch, read_appended
from aislewise.streaming.merged_table import MergedTable
from aislewise.streaming.visit_store import VisitStore


class VisitBaskets(StreamJob):
    """Maintains one basket per visit from the lines that arrive within ``open_days`` of the purchase.

    Lateness is based on each line's arrival time rather than a watermark, so processing a backlog out of order
    produces the same baskets. Lines that are too late, future-dated or undated are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str, open_days: int = 7) -> None:
        super().__init__(spark, folder)
        schema = (
            "member_id bigint, purchase_date date, items array<string>, n_lines bigint"
        )
        self.table = MergedTable(self.folder / "visit_baskets", schema, self._combine)
        self.aside_table = self.folder / "set_aside"
        self.open_days = open_days

    def result(self) -> DataFrame:
        """Return all visits, both open and closed."""
        return self.table.read()

    def closed_visits(self, arrived_through: date) -> DataFrame:
        """Return the visits that are final once all files up to and including ``arrived_through`` are processed."""
        return self.result().filter(
            F.col("purchase_date") <= arrived_through - timedelta(self.open_days)
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines, which were not added to any basket."""
        return read_appended(self.aside_table, FEED_DDL)

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        return feed_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = (
            days_late("purchase_date", "arrived_at")
            .between(0, self.open_days)
            .eqNullSafe(True)
        )
        append_batch(batch_df.filter(~is_on_time), self.aside_table, batch_id)
        by_visit = batch_df.filter(is_on_time).groupBy(*VISIT_KEYS)
        self.table.add(
            by_visit.agg(
                collect_sorted_set("item").alias("items"), F.count("*").alias("n_lines")
            ),
            batch_id,
        )

    @staticmethod
    def _combine(partial_baskets_df: DataFrame) -> DataFrame:
        return partial_baskets_df.groupBy(*VISIT_KEYS).agg(
            _union_arrays("items").alias("items"), F.sum("n_lines").alias("n_lines")
        )


class MemberBaskets(StreamJob):
    """Maintains each member's basket across the history and the feed, with a count of items seen only in the feed."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = "member_id bigint, items array<string>, n_earlier_items int"
        self.table = MergedTable(self.folder / "member_baskets", schema, self._combine)
        self.history = history

    def result(self) -> DataFrame:
        n_new_items = (F.size("items") - F.col("n_earlier_items")).cast("long")
        return self.table.read().select(
            "member_id", "items", n_new_items.alias("n_new_items")
        )

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        self.table.seed(
            lambda: baskets(self.history, MEMBER_KEYS).withColumn(
                "n_earlier_items", F.size("items")
            )
        )
        return feed_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            baskets(batch_df, MEMBER_KEYS).withColumn("n_earlier_items", F.lit(0)),
            batch_id,
        )

    @staticmethod
    def _combine(partial_baskets_df: DataFrame) -> DataFrame:
        n_earlier_items = F.max("n_earlier_items").alias("n_earlier_items")
        return partial_baskets_df.groupBy("member_id").agg(
            _union_arrays("items").alias("items"), n_earlier_items
        )


class VisitPairCounts(StreamJob):
    """Counts the visits that contain each item pair. Each batch adds only the pairs that are new to a visit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = MergedTable(
            self.folder / "pairs",
            "item_a string, item_b string, n_visits bigint",
            self._add_up,
        )
        self.seen = VisitStore(self.folder / "visits")

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        return (
            feed_df.filter(F.isnotnull("item"))
            .select(*VISIT_KEYS, "item")
            .writeStream.foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        existing_lines_df = filter_to_affected_visits(
            self.seen.days_of(batch_df, before=batch_id), batch_df
        )
        self.seen.add(batch_df, batch_id)
        self.table.add(count_incremental_pairs(existing_lines_df, batch_df), batch_id)

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("item_a", "item_b").agg(
            F.sum("n_visits").alias("n_visits")
        )


def _union_arrays(array_col: str) -> Column:
    """Aggregate arrays into their sorted, deduplicated union. Each key has at most one array per stored batch."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(array_col))))
