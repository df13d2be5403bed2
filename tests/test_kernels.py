"""Property-based tests for the executor-side kernels. No Spark session is required."""

import subprocess
import sys
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.kernels import bitmaps, mixture, pairs, shortlists, timelines
from tests.brute_force import count_all_subsets, contains_sequence

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")

WORD_BOUNDARY_CODES = [0, 1, 62, 63, 64, 127, 129]


def baskets_strategy(codes, min_size=0):
    return st.lists(
        st.sets(st.sampled_from(codes), min_size=min_size), min_size=1, max_size=70
    )


def make_record_batches(**columns):
    return iter(pa.table(columns).to_batches(max_chunksize=7))


def make_list_array(values):
    return pa.array(
        [sorted(value) if isinstance(value, set) else value for value in values],
        pa.list_(pa.int64()),
    )


def rows(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def make_bitmask_columns(baskets):
    masks = [sum(1 << code for code in basket) for basket in baskets]
    words = np.array(
        [[(mask >> 64 * i) % 2**64 for mask in masks] for i in range(3)], np.uint64
    )
    return {f"w{i}": word for i, word in enumerate(words.view(np.int64))}


def sum_counts(batches):
    totals = Counter()
    for *key, count in rows(batches):
        totals[tuple(key)] += count
    return +totals


@given(baskets_strategy(WORD_BOUNDARY_CODES))
def test_bitmasks_decode_to_original_baskets(baskets):
    output = bitmaps.decode_bitmasks(
        make_record_batches(key=range(len(baskets)), **make_bitmask_columns(baskets)), 1
    )
    assert rows(output) == list(enumerate(map(sorted, baskets)))


@given(baskets_strategy(WORD_BOUNDARY_CODES))
def test_bitmaps_count_every_candidate_per_segment(baskets):
    segments = [[None, "odd"][i % 2] for i in range(len(baskets))]
    candidates_by_size = [
        list(combinations(WORD_BOUNDARY_CODES, size)) for size in (1, 2, 3)
    ]
    bitmap_batches = bitmaps.build_item_bitmaps(
        make_record_batches(
            segment=pa.array(segments, pa.string()), **make_bitmask_columns(baskets)
        ),
        130,
    )

    counts = sum_counts(
        bitmaps.count_candidates(
            bitmap_batches, list(map(np.array, candidates_by_size))
        )
    )

    for segment, segment_baskets in ((None, baskets[::2]), ("odd", baskets[1::2])):
        expected = count_all_subsets(segment_baskets)
        assert all(
            counts[segment, i] == expected[candidate]
            for i, candidate in enumerate(sum(candidates_by_size, []))
        )


@pytest.mark.parametrize("n_codes", [5, 10**6], ids=["dense", "sparse"])
@given(st.lists(st.lists(st.integers(0, 4), max_size=9), min_size=1, max_size=20))
def test_pair_sums_match_brute_force_pair_counts(n_codes, histories):
    unit_counts = [Counter(history) for history in histories]
    input_batches = make_record_batches(
        codes=make_list_array([list(counts) for counts in unit_counts]),
        units=make_list_array([list(counts.values()) for counts in unit_counts]),
        anchors=[len(counts) for counts in unit_counts],
    )
    expected = Counter(
        pair for history in histories for pair in combinations(sorted(history), 2)
    )
    assert sum_counts(pairs.sum_pair_products(input_batches, n_codes)) == expected


def test_pair_counts_are_exact_within_int64_and_raise_on_overflow():
    def count_pairs(*unit_counts):
        input_batches = make_record_batches(
            codes=[[0]] * len(unit_counts),
            units=[[n] for n in unit_counts],
            anchors=[1] * len(unit_counts),
        )
        return rows(pairs.sum_pair_products(input_batches, 1))

    assert count_pairs(2**32) == [(0, 0, 2**31 * (2**32 - 1))]
    for overflowing_counts in ([2**33], [2**32] * 3):
        with pytest.raises(OverflowError):
            count_pairs(*overflowing_counts)


@given(
    st.lists(
        st.sets(st.tuples(st.integers(0, 2), st.integers(0, 4))),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 3),
)
def test_extension_counts_match_brute_force_sequence_support(histories, prefix_length):
    prefixes = list(product(range(3), repeat=prefix_length))
    events = make_list_array(
        [
            [(code << timelines.DAY_BITS) + day for code, day in history]
            for history in histories
        ]
    )

    counts = sum_counts(
        timelines.count_extensions(
            make_record_batches(events=events), np.array(prefixes), 3
        )
    )

    for (prefix_id, prefix), code in product(enumerate(prefixes), range(3)):
        assert counts[prefix_id, code] == sum(
            contains_sequence(history, (*prefix, code)) for history in histories
        )


@given(baskets_strategy(range(6), min_size=1), st.integers(1, 7), st.integers(0, 1000))
def test_merged_neighbor_lists_match_exhaustive_scoring(carts, k, seed):
    scores = np.random.default_rng(seed).integers(0, 3, (6, 6)) * (1.0 - np.eye(6))
    item_codes, neighbor_codes = np.nonzero(scores)
    similarities = scores[item_codes, neighbor_codes]
    neighbor_columns = {
        "code": list(item_codes),
        "other": list(neighbor_codes),
        "similarity": similarities,
        "rounded": similarities,
    }
    input_batches = make_record_batches(
        cart=range(len(carts)), wanted=[k] * len(carts), codes=make_list_array(carts)
    )

    recommendations = rows(
        shortlists.recommend_for_carts(
            input_batches,
            shortlists.build_neighbor_lists(pa.table(neighbor_columns), 6, 6),
        )
    )

    expected = []
    for cart_id, cart in enumerate(carts):
        max_scores = scores[list(cart)].max(axis=0)
        top_items = sorted(
            set(range(6)) - cart, key=lambda item: (-max_scores[item], item)
        )[:k]
        expected += [
            (cart_id, rank, item, max_scores[item])
            for rank, item in enumerate(top_items, 1)
        ]
    assert sorted(recommendations) == expected


@given(baskets_strategy(range(200), min_size=1), st.integers(0, 1000))
def test_early_stopping_does_not_change_latent_factor_recommendations(baskets, seed):
    item_weights = (
        np.random.default_rng(seed).lognormal(sigma=2, size=(200, 1))
        / np.arange(1, 201)[:, None]
    )
    member_batches = make_record_batches(
        member_id=range(len(baskets)),
        codes=make_list_array(baskets),
        taste_0=[0.0] * len(baskets),
    )
    recommendations = rows(
        mixture.best_unbought(member_batches, 0, item_weights / item_weights.sum(), 2)
    )
    top_codes = [
        [code for code in np.argsort(-item_weights[:, 0]) if code not in basket][:2]
        for basket in baskets
    ]
    assert [(member_id, code) for member_id, code, _ in recommendations] == [
        (i, code) for i, codes in enumerate(top_codes) for code in codes
    ]
