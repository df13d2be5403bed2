"""Test source mixing against a sequential simulation of the schedule."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from aislewise.llm import jobs
from aislewise.llm.mixing import (
    MixtureWeights,
    mix_sources,
    select_mixture,
    compute_tempered_weights,
)
from aislewise.llm.pfair import PfairScheduler
from aislewise.sources.tables import create_local_table
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support import check_each, collect_rows, settings


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return with_conflicting_columns(
        create_local_table(spark, enumerate(sources), "doc_id bigint, source string")
    )


def simulate_schedule(weights, n_blocks):
    """Assign each slot to the released block with the earliest deadline, stopping when the chosen source is exhausted."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    order, n_scheduled = [], Counter()
    while True:
        released = [
            source
            for source in shares
            if math.floor(n_scheduled[source] / shares[source]) <= len(order)
        ]
        source = min(
            released, key=lambda name: math.ceil((n_scheduled[name] + 1) / shares[name])
        )
        if n_scheduled[source] == n_blocks[source]:
            return order
        order.append(source)
        n_scheduled[source] += 1
        assert all(
            abs(n_scheduled[name] - share * len(order)) < 1
            for name, share in shares.items()
        )


# With one high-weight source and many low-weight ones, deadlines without release times would let it exceed its share.
@pytest.mark.parametrize(
    "weights",
    [{"a": 5, "b": 3, None: 2}, {"hot": 9, **dict.fromkeys("abcdefg", 1), "": 7}],
)
def test_slots_match_earliest_deadline_first_schedule(spark, weights):
    sizes = {
        source: 21 * weight + 400 * (source == "hot")
        for source, weight in weights.items()
    }
    rows = mix_sources(
        make_corpus_df(spark, {**sizes, "unlisted": 5}),
        MixtureWeights(weights),
        block_size=2,
    ).collect()

    expected_order = simulate_schedule(
        weights, {source: math.ceil(size / 2) for source, size in sizes.items()}
    )
    assert sorted({(row.slot, row.source) for row in rows if row.in_mix}) == list(
        enumerate(expected_order)
    )
    assert all(row.release <= row.slot < row.deadline for row in rows if row.in_mix)
    assert max(Counter(row.slot for row in rows if row.in_mix).values()) == 2
    unscheduled_rows = [row for row in rows if row.source in weights and not row.in_mix]
    assert all(
        row.slot is None and row.deadline > len(expected_order)
        for row in unscheduled_rows
    )
    assert {(row.slot, row.in_mix) for row in rows if row.source == "unlisted"} == {
        (None, False)
    }
    assert len(rows) == sum(sizes.values()) + 5 and preserves_conflicting_columns(rows)


def test_mixture_is_ordered_and_independent_of_partitioning(spark):
    docs = make_corpus_df(spark, {"a": 200, "b": 90, "c": 5, "d": 5})
    docs = docs.withColumn("doc_id", F.nullif(F.expr("doc_id div 3"), F.lit(1)))
    weights = MixtureWeights({"a": 0.6, "b": 0.3}, others=0.1)
    baseline_rows = select_mixture(docs, weights, block_size=1).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            select_mixture(docs.repartition(5), weights, block_size=1).collect()
            == baseline_rows
        )
    assert Counter(row.source for row in baseline_rows[:100]) == {
        "a": 60,
        "b": 30,
        "c": 5,
        "d": 5,
    }


def test_segmented_schedule_matches_sequential_for_any_segment_length(spark):
    def assert_matches_simulation(seed):
        rng = random.Random(seed)
        quotas = [math.ceil(2 ** rng.uniform(0, 9)) for _ in range(rng.randint(2, 24))]
        expected_order = simulate_schedule(
            dict(enumerate(quotas)), dict(enumerate(quotas))
        )
        schedule_df = PfairScheduler(tuple(quotas)).schedule(
            spark, len(expected_order), segment_slots=[1, 2, 7, 64][int(seed) % 4]
        )
        assert sorted(collect_rows(schedule_df.select("slot", "stream"))) == list(
            enumerate(expected_order)
        )

    check_each(spark, map(str, range(12)), assert_matches_simulation)


def test_irrational_and_tiny_weights_stay_within_one_block_of_their_targets(spark):
    weights = {"a": math.pi, "b": 1, "rare": 0.0005}
    mixed_df = select_mixture(
        make_corpus_df(spark, {"a": 20_000, "b": 6000, "rare": 9}),
        MixtureWeights(weights),
        block_size=1,
    )
    shares = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    n_scheduled = Counter()
    for n_slots, (source,) in enumerate(collect_rows(mixed_df.select("source")), 1):
        n_scheduled[source] += 1
        assert all(
            abs(n_scheduled[name] - share * n_slots) < 1
            for name, share in shares.items()
        )
    assert n_scheduled["b"] == 6000 and n_scheduled["rare"] >= 3


def test_windows_are_exact_for_billions_of_blocks_and_defined_for_any_weight(spark):
    scheduler = PfairScheduler.of_weights([7_000_000_001, 9_000_000_002, 0])
    block = 6_999_999_999
    window_bounds = [
        bound_fn(F.lit(stream), F.lit(block))
        for stream in (0, 2)
        for bound_fn in (scheduler.release, scheduler.deadline)
    ]
    slots_per_block = Fraction(16_000_000_003, 7_000_000_001)
    assert spark.range(1).select(*window_bounds).first() == (
        int(block * slots_per_block),
        math.ceil((block + 1) * slots_per_block),
        None,
        None,
    )
    tiny_weight_deadline = PfairScheduler.of_weights([1, 1e-300]).deadline(
        F.lit(1), F.lit(block)
    )
    assert spark.range(1).select(tiny_weight_deadline).first()[0] > 10**17


def test_tempered_weights_downsample_large_sources_and_give_each_tiny_source_a_quota(
    spark,
):
    tiny_sources = {f"tiny{n}": 1 for n in range(100)}
    docs = make_corpus_df(spark, {"hot": 900, "a": 200, None: 400, **tiny_sources})
    assert dict(collect_rows(compute_tempered_weights(docs, block_size=1))) == {
        None: 79,
        "a": 56,
        "hot": 119,
        **tiny_sources,
    }


def test_many_small_sources_are_fully_retained_under_skew(spark):
    sizes = {
        "hot": 6000,
        **{f"mid{n:02}": 150 for n in range(20)},
        **{f"small{n:03}": 1 + n % 12 for n in range(1000)},
    }
    docs = make_corpus_df(spark, sizes)
    rows = mix_sources(docs, compute_tempered_weights(docs)).collect()
    assert len(rows) == sum(sizes.values()) and all(
        row.in_mix for row in rows if row.source.startswith("small")
    )

    n_blocks = {source: math.ceil(size / 4) for source, size in sizes.items()}
    mean_blocks = sum(n_blocks.values()) / len(n_blocks)
    quotas = {
        source: min(n, math.ceil(math.sqrt(n * mean_blocks)))
        for source, n in n_blocks.items()
    }
    period = sum(quotas.values())
    expected_order = []
    n_scheduled = Counter()

    def compute_window(source, block):
        return block * period // quotas[source], -(
            -(block + 1) * period // quotas[source]
        )

    while True:
        released = [
            source
            for source in sizes
            if compute_window(source, n_scheduled[source])[0] <= len(expected_order)
        ]
        source = min(
            released, key=lambda name: compute_window(name, n_scheduled[name])[1]
        )
        if n_scheduled[source] == n_blocks[source]:
            break
        expected_order.append(source)
        n_scheduled[source] += 1
    assert sorted({(row.slot, row.source) for row in rows if row.in_mix}) == list(
        enumerate(expected_order)
    )
    assert all(
        (row.release, row.deadline) == compute_window(row.source, row.block)
        for row in rows
    )
    assert all(row.weight == quotas[row.source] / period for row in rows)


@pytest.mark.parametrize("quota", [-1.0, 0.5])
def test_quota_table_rejects_negative_and_fractional_quotas(spark, quota):
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(
            make_corpus_df(spark, {"a": 1}),
            create_local_table(spark, [("a", quota)], "source string, quota double"),
        )


def test_handles_empty_corpus_and_weighted_source_without_documents(spark):
    empty_df = make_corpus_df(spark, {})
    assert mix_sources(empty_df, compute_tempered_weights(empty_df)).collect() == []
    assert (
        select_mixture(
            make_corpus_df(spark, {"a": 9}),
            MixtureWeights({"a": 1, "absent": 1}),
            block_size=2,
        ).count()
        == 2
    )


def test_row_numbering_of_skewed_source_is_spread_across_partitions(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("hot").alias("source")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = collect_rows(
            mix_sources(docs, MixtureWeights({"hot": 1}))
            .groupBy(F.spark_partition_id())
            .agg(F.count("slot"))
        )
    assert max(size for _, size in partition_sizes) < 10_000


def test_sample_corpus_is_mixed_without_python_udfs_or_broadcasts(spark, larger_dir):
    schedule_df = jobs.source_schedule(spark, larger_dir)
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Broadcast" not in plan
    rows = schedule_df.collect()
    n_scheduled = Counter()
    weights = {row.source: row.weight for row in rows}
    for expected_slot, (actual_slot, source) in enumerate(
        sorted({(row.slot, row.source) for row in rows if row.in_mix})
    ):
        n_scheduled[source] += 1
        assert actual_slot == expected_slot and all(
            abs(n_scheduled[name] - share * (expected_slot + 1)) < 1
            for name, share in weights.items()
        )
    assert len(rows) == 1000 and n_scheduled.keys() == weights.keys()
