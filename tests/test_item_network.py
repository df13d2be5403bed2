"""Test PageRank, connected components and section assignment against brute-force references."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from aislewise.operators import graph, section_search
from aislewise.plans import layout
from aislewise.sources.tables import create_local_table
from tests.brute_force import (
    load_baskets,
    build_incidence_matrix,
    page_rank,
    cooccurrence_matrix,
)
from tests.support import make_lines_df, collect_rows

VISIT_KEYS = "member_id, purchase_date"


def check_centrality(result_df, baskets):
    items, incidence = build_incidence_matrix(baskets)
    cooccurrence = cooccurrence_matrix(incidence)
    names, strengths, scores = zip(*sorted(collect_rows(result_df)))
    assert (list(names), list(strengths)) == (items, list(cooccurrence.sum(axis=1)))
    assert scores == pytest.approx(page_rank(cooccurrence), rel=1e-7, abs=1e-10)


def test_centrality_matches_reference_pagerank(spark, sample_dir):
    check_centrality(
        layout.item_centrality(spark, sample_dir),
        load_baskets(sample_dir, VISIT_KEYS).values(),
    )


def test_centrality_handles_isolated_items_and_disconnected_components(spark):
    baskets = [
        {"a", "b"},
        {"c", "d", "e", ""},
        {"c", "d", "e"},
        {"alone"},
        {"also alone"},
    ]
    lines = [
        (member_id, None, item)
        for member_id, basket in enumerate(baskets)
        for item in [*basket, None]
    ]
    check_centrality(graph.compute_pagerank(make_lines_df(spark, lines * 2)), baskets)


def test_long_chain_forms_single_connected_component(spark):
    chain = [f"{n:03}" for n in range(120)]
    random.Random(0).shuffle(chain)
    edges = [*zip(chain, chain[1:]), ("y", "x")]
    edges_df = create_local_table(
        spark, edges + [edge[::-1] for edge in edges], "item string, other string"
    )
    assert dict(collect_rows(graph.find_connected_components(edges_df))) == {
        **dict.fromkeys(chain, "000"),
        "x": "x",
        "y": "x",
    }


def check_sections(rows, data_dir):
    items, incidence = build_incidence_matrix(
        load_baskets(data_dir, VISIT_KEYS).values()
    )
    frequent_mask = incidence.sum(axis=0) >= math.ceil(0.003 * len(incidence))
    cooccurrence = cooccurrence_matrix(incidence[:, frequent_mask])
    names, n_visits, sections, affinities = map(list, zip(*sorted(rows)))
    sections = np.array(sections) - 1

    assert names == [
        item for item, is_frequent in zip(items, frequent_mask) if is_frequent
    ]
    assert n_visits == list(incidence[:, frequent_mask].sum(axis=0))
    assert np.ptp(np.bincount(sections, minlength=7)) <= 1 and sections.max() == 6
    section_affinity = cooccurrence @ np.eye(7)[sections]
    assert affinities == list(section_affinity[np.arange(len(names)), sections])
    move_gain = section_affinity[:, sections] - np.array(affinities)[:, None]
    assert (move_gain + move_gain.T - 2 * cooccurrence).max() <= 0


def test_section_assignment_is_locally_optimal_and_deterministic(spark, sample_dir):
    rows = collect_rows(layout.optimized_section_assignment(spark, sample_dir))
    check_sections(rows, sample_dir)
    assert sorted(
        collect_rows(layout.optimized_section_assignment(spark, sample_dir))
    ) == sorted(rows)


def test_blockwise_section_search_is_locally_optimal(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(section_search, "BLOCK_ITEMS", 9)
    check_sections(
        collect_rows(layout.optimized_section_assignment(spark, awkward_dir)),
        awkward_dir,
    )


def test_assigns_one_item_per_section_when_sections_outnumber_items(spark):
    lines_df = make_lines_df(spark, [(1, date(2025, 1, 1), item) for item in "abc"])
    rows = section_search.assign_sections(lines_df).collect()
    assert sorted(Counter(row.section_no for row in rows).values()) == [1, 1, 1]
    assert [row.affinity for row in rows] == [0, 0, 0]
