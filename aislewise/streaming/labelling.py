"""Stateless streaming jobs that label each incoming line and append it to a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aislewise.defaults import PROMOTIONS, VISIT_MODEL, BasketModel, Promotion
from aislewise.execution import measure
from aislewise.operators.enrich import promoted_lines
from aislewise.operators.itemsets import mine_frequent_pairs
from aislewise.operators.rule_offers import get_single_item_offers
from aislewise.operators.rules import association_rules
from aislewise.sources.folders import Location
from aislewise.sources.tables import LINE_COLUMNS, LINE_DDL, create_local_table
from aislewise.streaming.job import StreamJob, append_batch, read_appended
from aislewise.streaming.merged_table import MergedTable

LABELLED_LINE_DDL = f"{LINE_DDL}, promotion string"


def lines_per_file(promoted_df: DataFrame) -> DataFrame:
    """Return ``(file_id, promotion, n_lines)`` for a promotion table, to reconcile it with the source files."""
    return promoted_df.groupBy("file_id", "promotion").agg(
        F.count("*").alias("n_lines")
    )


class PromotionStream(StreamJob):
    """Appends the output of ``promoted_lines`` to a dedicated table, in any format with a streaming sink."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: Sequence[Promotion] = PROMOTIONS,
        sink_format: str = "parquet",
        sink_options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.table = self.folder / "promoted_lines"
        self.calendar = calendar
        self.sink_format = sink_format
        self.sink_options = dict(sink_options or {})

    def result(self) -> DataFrame:
        """Read the output table, including any feed columns beyond the purchase line schema."""
        if not self.has_run():
            return create_local_table(self.spark, [], LABELLED_LINE_DDL)
        return self.spark.read.load(
            self.table.path, self.sink_format, **self.sink_options
        )

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        writer = promoted_lines(feed_df, self.calendar).writeStream.format(
            self.sink_format
        )
        return writer.options(path=self.table.path, **self.sink_options)


class PromotionAppender(StreamJob):
    """Appends the output of ``promoted_lines`` to an existing Parquet table whose older files may lack the label."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_path: str,
        calendar: Sequence[Promotion] = PROMOTIONS,
    ) -> None:
        super().__init__(spark, folder)
        self.table = Location(spark, table_path)
        self.calendar = calendar

    def result(self) -> DataFrame:
        """Read the table with schema merging. ``promotion`` is null for rows written without that column."""
        stored_df = self.spark.read.option("mergeSchema", True).parquet(self.table.path)
        return create_local_table(self.spark, [], LABELLED_LINE_DDL).unionByName(
            stored_df, allowMissingColumns=True
        )

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        labelled_df = promoted_lines(feed_df.select(*LINE_COLUMNS), self.calendar)
        return labelled_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: append_batch(batch_df, self.table, batch_id)
        )


class RuleOffers(StreamJob):
    """Appends each line with the highest-confidence offer for its item, based on the history's association rules.

    Offers are mined on the first start and persisted, so they stay the same across restarts.
    """

    _LINES = "file_id bigint, member_id bigint, purchase_date date, item string"
    _OFFER = "offer_item string, confidence double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        model: BasketModel = VISIT_MODEL,
    ) -> None:
        super().__init__(spark, folder)
        self.table = self.folder / "offered_lines"
        self.offers = MergedTable(self.folder / "offers", f"item string, {self._OFFER}")
        self.history = history
        self.model = model

    def result(self) -> DataFrame:
        return read_appended(self.table, f"{self._LINES}, {self._OFFER}")

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        self.offers.seed(self._mine_offers)
        enriched_df = feed_df.join(
            measure(self.offers.read()).lookup, "item", "left"
        ).select(
            "file_id", "member_id", "purchase_date", "item", "offer_item", "confidence"
        )
        return enriched_df.writeStream.format("parquet").option("path", self.table.path)

    def _mine_offers(self) -> DataFrame:
        frequent_pairs = mine_frequent_pairs(self.history, self.model)
        return get_single_item_offers(
            association_rules(frequent_pairs, self.model.min_confidence)
        )
