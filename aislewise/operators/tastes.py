"""Collaborative filtering with a mixture model.

Each component is a probability distribution over all items, and a member's basket determines their posterior over
the components. The model is a table with one row per item, fitted by expectation-maximisation (EM). It is broadcast
one page (a range of item codes) at a time, each within the broadcast limit, so the baskets are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import MEMBER_KEYS, NUM_RECOMMENDATIONS
from aislewise.execution import get_broadcast_limit, checkpoint, checkpoint_with
from aislewise.functions.nulls import zero_if_null
from aislewise.kernels import mixture
from aislewise.operators.catalogue import Catalogue, count_sold_items
from aislewise.operators.ranking import top_k_per_group

# Pseudo-count per component, distributed over the items by overall popularity, to regularise small components.
_PRIOR_BUYERS = 200


def recommend_by_latent_factors(
    lines: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    n_components: int = 12,
    passes: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return ``(member_id, rank, item, score)`` for each member's ``k`` most likely unpurchased items."""
    valid_lines = lines.dropna(subset=["member_id", "item"])
    catalogue = Catalogue.of_items(
        count_sold_items(valid_lines), [F.desc("n_lines"), "item"]
    )
    baskets = checkpoint(catalogue.baskets(valid_lines, MEMBER_KEYS))

    components = mixture.component_column_names(n_components)
    component_schema = ", ".join(f"{name} double" for name in components)
    pseudo_count = (
        _PRIOR_BUYERS
        * F.col("n_lines")
        / catalogue.frame.agg(F.sum("n_lines")).first()[0]
    )
    prior = catalogue.frame.select(
        "code", *(pseudo_count.alias(name) for name in components)
    )
    perturbed = {
        name: F.col(name) * F.exp(F.hash("code", F.lit(f"{name} {seed}")) / 2**30)
        for name in components
    }
    model = _LatentFactorModel.of(prior.withColumns(perturbed))
    for _ in range(passes):
        expected_counts = model.fitted(baskets).mapInArrow(
            mixture.expected_mass, f"code int, {component_schema}"
        )
        model = _LatentFactorModel.of(
            prior.union(expected_counts)
            .groupBy("code")
            .agg(*(F.sum(name).alias(name) for name in components))
        )

    scored = model.fitted(baskets)
    candidates = [
        model.apply(
            mixture.best_unbought, scored, page, mixture.RECOMMENDATION_SCHEMA, k
        )
        for page in model.pages
    ]
    top_k = top_k_per_group(
        reduce(DataFrame.union, candidates), MEMBER_KEYS, [F.desc("score"), "code"], k
    )
    return catalogue.decode(top_k, item="item").select(
        "member_id", "rank", "item", "score"
    )


@dataclass(frozen=True)
class _LatentFactorModel:
    """Mixture parameters: one row per item ``code``, with its expected buyer count in one column per component."""

    table: DataFrame
    totals: dict[str, float]
    pages: list[range]

    @classmethod
    def of(cls, expected_counts: DataFrame) -> _LatentFactorModel:
        sums = {name: zero_if_null(F.sum(name)) for name in expected_counts.columns[1:]}
        table, totals = checkpoint_with(expected_counts, n_codes=F.count("*"), **sums)
        page_size = max(
            1, get_broadcast_limit(expected_counts.sparkSession) // (8 * len(sums))
        )
        pages = [
            range(start, start + page_size)
            for start in range(0, max(totals["n_codes"], 1), page_size)
        ]
        return cls(table, {name: totals[name] for name in sums}, pages)

    def fitted(self, baskets: DataFrame) -> DataFrame:
        """Add one column per component with the unnormalised joint log probability of component and basket."""
        log_priors = (
            F.log(F.lit(float(total))).alias(name)
            for name, total in self.totals.items()
        )
        scored = baskets.select("member_id", "codes", *log_priors)
        for page in self.pages:
            scored = self.apply(
                mixture.add_evidence,
                checkpoint(scored) if page.start else scored,
                page,
                scored.schema,
            )
        return scored

    def apply(
        self, kernel: Callable, baskets: DataFrame, page: range, schema, *args
    ) -> DataFrame:
        """Broadcast one page of the model and run ``kernel`` over the baskets with it."""
        rows = (
            self.table.filter(F.col("code").between(page.start, page.stop - 1))
            .toArrow()
            .sort_by("code")
        )
        item_probs = np.column_stack(
            [rows[name].to_numpy() / total for name, total in self.totals.items()]
        )
        broadcast_probs = baskets.sparkSession.sparkContext.broadcast(item_probs)
        return baskets.mapInArrow(
            lambda batches: kernel(batches, page.start, broadcast_probs.value, *args),
            schema,
        )
