"""Selection of the items that may be frequent, without building any baskets.

At most ``mean basket size / min_support`` items can be frequent, regardless of the number of baskets.
An item's line count is an upper bound on its basket count, so counting lines, which needs no large shuffle,
usually prunes the catalogue enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from aislewise.sources.tables import create_local_table

MAX_LEADING_ITEMS = 1024
DEFAULT_SEGMENT = ""

# The estimated basket count is reduced by four standard errors before it is used to prune items.
_ESTIMATE_MARGIN = 0.8


class SearchTooLargeError(Exception):
    """Raised when a search has too many items or candidates to broadcast and needs a fallback strategy."""


@dataclass(frozen=True)
class LeadingItems:
    """The items that may be frequent, as at most ``MAX_LEADING_ITEMS`` sorted ``names``.

    ``ceilings`` maps each segment to an upper bound on the basket count of any pruned item.
    ``item_type`` is the SQL type of the names, which may also be the integer codes of a catalogue.
    """

    names: list[str] | list[int]
    ceilings: dict[str, int]
    item_type: str

    @classmethod
    def find(
        cls,
        lines: DataFrame,
        keys: Sequence[str],
        min_support: float,
        segment: Column | None = None,
        labels: Sequence[str] = (DEFAULT_SEGMENT,),
    ) -> LeadingItems:
        """Select the items that may be frequent across all baskets, or within any of the labelled segments."""
        segment_lines = lines.withColumn(
            "segment", F.lit(DEFAULT_SEGMENT) if segment is None else segment
        )
        segment_lines = segment_lines.filter(F.col("segment").isin(*labels)).select(
            "segment", "item", *keys
        )
        basket_estimates = [
            F.approx_count_distinct(
                F.when(F.col("segment") == label, F.xxhash64(*keys))
            ).alias(f"n{i}")
            for i, label in enumerate(labels)
        ]
        limit = MAX_LEADING_ITEMS * len(labels) + 1
        item_type = dict(segment_lines.dtypes)["item"]

        def collect_top_counts(df: DataFrame) -> list[Row]:
            counts = df.filter(F.isnotnull("item")).groupBy("segment", "item").count()
            return counts.orderBy(F.desc("count")).limit(limit).collect()

        observation = Observation()
        top_line_counts = collect_top_counts(
            segment_lines.observe(observation, *basket_estimates)
        )
        if not top_line_counts:
            return cls([], {}, item_type)
        min_counts = {
            label: observation.get[f"n{i}"] * min_support * _ESTIMATE_MARGIN
            for i, label in enumerate(labels)
        }
        items = cls._above(min_counts, top_line_counts, limit, item_type)
        if len(items.names) > MAX_LEADING_ITEMS:
            items = cls._above(
                min_counts,
                collect_top_counts(segment_lines.distinct()),
                limit,
                item_type,
            )
        if len(items.names) > MAX_LEADING_ITEMS:
            raise SearchTooLargeError(
                f"more than {MAX_LEADING_ITEMS} items may be frequent"
            )
        return items

    @classmethod
    def _above(
        cls,
        min_counts: dict[str, float],
        top_counts: list[Row],
        limit: int,
        item_type: str,
    ) -> LeadingItems:
        selected_items = {
            item for label, item, count in top_counts if count >= min_counts[label]
        }
        upper_bounds = dict.fromkeys(
            min_counts, top_counts[-1]["count"] if len(top_counts) == limit else 0
        )
        for label, item, count in top_counts:
            if item not in selected_items:
                upper_bounds[label] = max(upper_bounds[label], count)
        return cls(sorted(selected_items), upper_bounds, item_type)

    def require_complete(self, threshold: int, label: str = DEFAULT_SEGMENT) -> None:
        """Raise if a pruned item could reach the exact ``threshold``, since results must not depend on an estimate."""
        if self.ceilings.get(label, 0) >= threshold:
            raise SearchTooLargeError("an item that was left out may be frequent")

    def encode(self, lines: DataFrame) -> DataFrame:
        """Add a ``code`` column with the index of each line's item in ``names``, or null if it is absent."""
        codes = create_local_table(
            lines.sparkSession,
            enumerate(self.names),
            f"code int, item {self.item_type}",
        )
        return lines.drop("code").join(F.broadcast(codes), "item", "left")

    def decode(self, codes: Sequence[int]) -> list[str] | list[int]:
        """Return the item names for the given codes."""
        return [self.names[code] for code in codes]
