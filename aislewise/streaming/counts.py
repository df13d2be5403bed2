"""Running counts over the feed, keyed by day, file or item so that state does not grow with the number of members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aislewise.defaults import PROMOTIONS, Promotion
from aislewise.execution import checkpoint
from aislewise.functions.dates import days_late
from aislewise.functions.nulls import any_null
from aislewise.operators.enrich import with_promotion
from aislewise.operators.promotions import count_daily_category_lines
from aislewise.operators.quality import find_rows_with_nulls
from aislewise.operators.ranking import top_k_per_group
from aislewise.operators.sales import item_month_counts
from aislewise.sources.tables import FEED_DDL
from aislewise.streaming.job import StreamJob, append_batch, read_appended
from aislewise.streaming.merged_table import MergedTable


class DailyPromotionCounts(StreamJob):
    """Counts lines per purchase date and category in Spark's state store, and labels each date with its promotion."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taxonomy: DataFrame,
        calendar: Sequence[Promotion] = PROMOTIONS,
    ) -> None:
        super().__init__(spark, folder)
        schema = "purchase_date date, category string, promotion string, n_lines bigint"
        self.table = MergedTable(self.folder / "daily_counts", schema)
        self.taxonomy = taxonomy
        self.calendar = calendar

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        counts_df = with_promotion(
            count_daily_category_lines(feed_df, self.taxonomy), self.calendar
        )
        return counts_df.writeStream.outputMode("complete").foreachBatch(self._apply)

    def _apply(self, counts_df: DataFrame, batch_id: int) -> None:
        self.table.replace(_materialize_batch(counts_df), batch_id)


class TrendingItems(StreamJob):
    """Maintains the top ``k`` items by sales for each sliding window of ``weeks`` weeks starting on a Monday.

    Spark's state store keeps the count per window and item and emits only updated counts. Counts never decrease,
    so the new top ``k`` can be derived from the previous top ``k`` and the updates, and only the top ``k`` are stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 10, weeks: int = 4
    ) -> None:
        super().__init__(spark, folder)
        schema = "period_start date, rank bigint, item string, n_lines bigint"
        self.table = MergedTable(self.folder / "best_sellers", schema, self._leaders)
        self.k = k
        self.weeks = weeks

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        # Windows align to 1970-01-01, a Thursday, hence the 4-day offset. timestamp_ntz avoids time zone shifts.
        sliding_window = F.window(
            F.col("purchase_date").cast("timestamp_ntz"),
            f"{self.weeks} weeks",
            "1 week",
            "4 days",
        )
        counts_df = (
            feed_df.dropna(subset=["purchase_date", "item"])
            .groupBy(sliding_window, "item")
            .agg(F.count("*").alias("n_lines"))
            .select(
                F.col("window.start").cast("date").alias("period_start"),
                F.lit(0).alias("rank"),
                "item",
                "n_lines",
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        self.table.add(_materialize_batch(updated_counts_df), batch_id)

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        latest_df = counts_df.groupBy("period_start", "item").agg(
            F.max("n_lines").alias("n_lines")
        )
        ranked_df = top_k_per_group(
            latest_df, ["period_start"], [F.desc("n_lines"), "item"], self.k
        )
        return ranked_df.select("period_start", "rank", "item", "n_lines")


class ItemMonthCounts(StreamJob):
    """Maintains sales per month and item, seeded from the history. Each new line counts towards its purchase month."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = "year_month string, item string, total_sales bigint"
        self.table = MergedTable(
            self.folder / "item_month_counts", schema, self._add_up
        )
        self.history = history

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        self.table.seed(lambda: item_month_counts(self.history))
        return feed_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.table.add(
                item_month_counts(batch_df), batch_id
            )
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("year_month", "item").agg(
            F.sum("total_sales").alias("total_sales")
        )


class FeedAudit(StreamJob):
    """Tracks data quality metrics per file: total lines, lines with nulls, late lines and future-dated lines."""

    _COUNTS = ("n_lines", "n_with_nulls", "n_late", "n_future")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = ", ".join(
            [
                "file_id bigint",
                *(f"{name} bigint" for name in self._COUNTS),
                "max_days_late int",
            ]
        )
        self.table = MergedTable(self.folder / "files", schema, self._add_up)
        self.null_table = self.folder / "rows_with_nulls"

    def result(self) -> DataFrame:
        return self.table.read()

    def rows_with_nulls(self) -> DataFrame:
        """Return the audit table of all lines that contain a null."""
        return read_appended(self.null_table, FEED_DDL)

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        return feed_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(find_rows_with_nulls(batch_df), self.null_table, batch_id)
        delay_days = days_late("purchase_date", "arrived_at")
        conditions = (
            F.lit(True),
            any_null(batch_df.columns),
            delay_days > 0,
            delay_days < 0,
        )
        file_metrics_df = batch_df.groupBy("file_id").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in zip(self._COUNTS, conditions)
            ),
            F.max(F.greatest(delay_days, F.lit(0))).alias("max_days_late"),
        )
        self.table.add(file_metrics_df, batch_id)

    def _add_up(self, file_metrics_df: DataFrame) -> DataFrame:
        sum_cols = [F.sum(name).alias(name) for name in self._COUNTS]
        return file_metrics_df.groupBy("file_id").agg(
            *sum_cols, F.max("max_days_late").alias("max_days_late")
        )


def _materialize_batch(batch_df: DataFrame) -> DataFrame:
    """Evaluate a stateful batch exactly once. This commits its state, even if a replay has nothing to write."""
    return checkpoint(batch_df)
