"""Approximate nearest-neighbour search with a forest of random-projection trees."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_to_parquet
from aislewise.llm.batching import apply_kernel
from aislewise.llm.embeddings import get_vector_shape, filter_valid_vectors
from aislewise.llm.kernels.projection_forest import RandomProjectionForest, rerank, scan
from aislewise.llm.kernels.vectors import MATCH_SCHEMA, to_matrix
from aislewise.llm.rows import bounded_sample
from aislewise.llm.tiles import compare_in_tiles
from aislewise.operators.ranking import top_k_per_group

AUDITED_QUERIES = 256
LEAVES_PER_CELL = 64
TILE_ROWS = 8192

_MIN_LEAF_SAMPLE = 4
_log = logging.getLogger(__name__)


class SearchResult(NamedTuple):
    """The neighbours, the number of leaves probed per query, and the recall measured on a sample of the queries."""

    neighbors: DataFrame
    n_leaves: int
    recall: float


@dataclass(frozen=True)
class ProjectionIndex:
    """A forest fitted on a sample, and a table of *all* valid vectors with their leaf in each tree.

    Both candidates and queries are filtered with ``filter_valid_vectors``; other columns are ignored.
    Vectors of unequal length are compared as if zero-padded.
    """

    forest: RandomProjectionForest
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_trees: int = 8,
        leaf_rows: int = 128,
        sample_size: int = 16_384,
        seed: int = 0,
    ) -> ProjectionIndex:
        """Fit the trees on at most ``sample_size`` vectors, and index every row.

        ``leaf_rows`` is the target maximum leaf size. Leaves can be larger, as splitting stops at a few sampled vectors.
        """
        vectors = checkpoint_to_parquet(filter_valid_vectors(embeddings))
        n_rows, width = get_vector_shape(vectors)
        sample = bounded_sample(vectors, "id", sample_size, n_rows).toArrow()
        leaf_size = max(_MIN_LEAF_SAMPLE, leaf_rows * len(sample) // max(n_rows, 1))
        forest = RandomProjectionForest(
            to_matrix(sample["vector"], width), n_trees, leaf_size, seed
        )
        leaves = apply_kernel(forest.leaves, "vector", "array<int>")
        return cls(forest, checkpoint_to_parquet(vectors.withColumn("leaves", leaves)))

    def search(
        self, queries: DataFrame, k: int = 10, target_recall: float = 0.97
    ) -> SearchResult:
        """Find about the ``k`` nearest neighbours of each query as ``(query_id, rank, vec_id, score)``.

        A query never matches its own id. It probes leaves from one priority queue over all trees, and their rows are
        ranked by exact Euclidean distance (``score``), with ties broken by the smaller id. The number of probes is
        calibrated: up to ``AUDITED_QUERIES`` queries are also answered by brute force, and every query probes as many
        leaves as that sample needs to reach ``target_recall``. If there are fewer than ``k`` other rows, all are returned.
        """
        if k < 1 or not 0 < target_recall <= 1:
            raise ValueError("k must be positive, and the target recall in (0, 1]")
        valid_queries = checkpoint_to_parquet(filter_valid_vectors(queries))
        n_queries, width = get_vector_shape(valid_queries)
        width = max(width, self.forest.width)
        n_leaves, recall = self._audit(
            bounded_sample(valid_queries, "id", AUDITED_QUERIES, n_queries),
            width,
            k,
            target_recall,
        )
        _log.info(
            "Visiting %d of %d leaves gives a recall of %.3f",
            n_leaves,
            len(self.forest.leaf_sizes),
            recall,
        )

        leaves = apply_kernel(
            partial(self.forest.probes, n_leaves=n_leaves, k=k),
            "vector",
            "array<int>",
            1 << 16,
        )
        probes = (
            checkpoint_to_parquet(valid_queries.withColumn("leaves", leaves))
            .withColumn(
                "cell",
                F.explode(F.array_distinct(F.transform("leaves", _leaf_to_cell))),
            )
            .withColumn(
                "leaves",
                F.filter("leaves", lambda leaf: _leaf_to_cell(leaf) == F.col("cell")),
            )
        )
        candidates = self.rows.select("id", "vector", F.explode("leaves").alias("leaf"))
        kernel = partial(rerank, width=width, k=k)
        matches = compare_in_tiles(
            candidates.withColumn("cell", _leaf_to_cell(F.col("leaf"))),
            probes,
            kernel,
            MATCH_SCHEMA,
            TILE_ROWS,
        )
        ranked = _top_k_neighbors(
            matches.groupBy("query_id", "id").agg(F.min("distance").alias("distance")),
            k,
        )
        neighbors = ranked.select(
            "query_id", F.col("rank").cast("int"), "id", "distance"
        )
        return SearchResult(
            neighbors.toDF("query_id", "rank", "vec_id", "score"), n_leaves, recall
        )

    def _audit(
        self, queries: DataFrame, width: int, k: int, target_recall: float
    ) -> tuple[int, float]:
        """Return the fewest leaves these queries must probe to reach ``target_recall``, and the recall achieved."""
        query_table = queries.toArrow()
        query_vectors = to_matrix(query_table["vector"], width)
        query_ids = query_table["id"].to_numpy()
        kernel = partial(scan, queries=query_vectors, query_ids=query_ids, k=k)
        ground_truth = _top_k_neighbors(
            self.rows.select("id", "vector").mapInArrow(kernel, MATCH_SCHEMA), k
        )
        # Safe to broadcast: the ground truth has at most k rows per sampled query.
        neighbor_leaves = (
            self.rows.join(F.broadcast(ground_truth), "id")
            .select("query_id", "leaves")
            .collect()
        )
        if not neighbor_leaves:
            return len(self.forest.roots), 1.0
        probe_ranks = {
            query_id: np.argsort(list(self.forest.visits(vector)))
            for query_id, vector in zip(query_ids.tolist(), query_vectors)
        }
        probes_needed = np.sort(
            [
                probe_ranks[query_id][leaves].min() + 1
                for query_id, leaves in neighbor_leaves
            ]
        )
        n_leaves = max(
            int(probes_needed[math.ceil(target_recall * len(probes_needed)) - 1]),
            len(self.forest.roots),
        )
        return n_leaves, float(np.mean(probes_needed <= n_leaves))


def _leaf_to_cell(leaf: Column) -> Column:
    """Group adjacent leaves into a cell for reranking, so a query is shuffled once per cell instead of per leaf."""
    return F.floor(leaf / LEAVES_PER_CELL)


def _top_k_neighbors(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], ["distance", "id"], k)
