"""Incremental refresh of visit-level association rules as the feed extends the purchase history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aislewise.defaults import VISIT_KEYS, VISIT_MODEL
from aislewise.operators.itemset_updates import BASELINE_DDL, Baseline
from aislewise.operators.rules import association_rules
from aislewise.streaming.job import StreamJob
from aislewise.streaming.merged_table import SEED_BATCH, MergedTable
from aislewise.streaming.visit_store import VisitStore

# Above this ratio of batch lines to known visits, an incremental update is no cheaper than a full recompute.
MAX_BATCH_SHARE = 0.25


class RuleRefresh(StreamJob):
    """Publishes exact association rules for the combined history and feed after every batch.

    Most batches incrementally update a stored baseline from the affected visits, reading only those days' lines.
    A full recompute runs only if an itemset outside the baseline may have become frequent, or the batch is large.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        min_support: float = VISIT_MODEL.min_support,
        min_confidence: float = VISIT_MODEL.min_confidence,
    ) -> None:
        super().__init__(spark, folder)
        self.table = MergedTable(
            self.folder / "rules",
            "antecedent array<string>, consequent string, confidence double, lift double, support double",
        )
        self.arrived = VisitStore(self.folder / "arrived_visits")
        self.filed_history = VisitStore(self.folder / "history_visits")
        self.baseline = MergedTable(self.folder / "baseline", BASELINE_DDL)
        self.history = history.select(*VISIT_KEYS, "item")
        self.model = replace(
            VISIT_MODEL, min_support=min_support, min_confidence=min_confidence
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        self.baseline.seed(lambda: self._mine_everything().to_rows())
        self.table.seed(self._rules)
        return feed_df.select(*VISIT_KEYS, "item").writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.baseline.has(batch_id):
            updated_baseline = self._update_baseline(batch_df, batch_id)
            self.arrived.add(batch_df, batch_id)
            self.baseline.replace(
                (updated_baseline or self._mine_everything()).to_rows(), batch_id
            )
        self.table.replace(self._rules(), batch_id)

    def _update_baseline(self, batch_df: DataFrame, batch_id: int) -> Baseline | None:
        baseline = Baseline.from_rows(self.baseline.read())
        if batch_df.count() > MAX_BATCH_SHARE * baseline.itemsets.n_baskets:
            return None
        if not self.filed_history.location.is_complete():
            self.filed_history.add(self.history, SEED_BATCH)
        existing_lines_df = self.filed_history.days_of(batch_df, batch_id).union(
            self.arrived.days_of(batch_df, batch_id)
        )
        return baseline.updated(existing_lines_df, batch_df, self.model)

    def _mine_everything(self) -> Baseline:
        return Baseline.mine(self.history.unionByName(self.arrived.read()), self.model)

    def _rules(self) -> DataFrame:
        frequent_itemsets = Baseline.from_rows(self.baseline.read()).frequent(
            self.model
        )
        return association_rules(frequent_itemsets, self.model.min_confidence)
