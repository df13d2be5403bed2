"""Tests for execution plan properties that affect cluster scalability but are not visible in query results."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise import execution
from aislewise.defaults import VISIT_KEYS, BasketModel
from aislewise.execution import BROADCAST_LIMIT_CONF, checkpoint, measure, shared_folder
from aislewise.jobs import JOBS
from aislewise.operators import catalogue, cooccurrence, leading_items, neighbors, sales
from aislewise.operators.features import ItemVectors
from aislewise.operators.itemsets import mine_frequent_pairs
from aislewise.operators.ranking import with_row_index
from aislewise.operators.section_search import assign_sections
from aislewise.sources.folders import Location
from aislewise.sources.tables import LINE_SCHEMA, read_lines, read_table
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    check_each,
    make_lines_df,
    collect_rows,
    settings,
)

FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_avoid_cross_joins_and_row_at_a_time_python_udfs(
    spark, awkward_dir, monkeypatch
):
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint

    def check_plan(df):
        assert not FORBIDDEN_OPERATORS.findall(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )
    check_each(spark, JOBS, lambda name: check_plan(JOBS[name](spark, awkward_dir)))


@pytest.mark.parametrize(
    "name",
    ["categorized_purchases", "promotion_backfill", "item_tokens", "section_items"],
)
def test_enrichment_jobs_do_not_shuffle(spark, sample_dir, name):
    assert not re.search(
        r"\bExchange", get_executed_plan(JOBS[name](spark, sample_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "ReadSchema: struct<item:string>" in get_executed_plan(
        JOBS["top_items"](spark, sample_dir)
    )
    assert "PushedFilters: [Or(" in get_executed_plan(
        JOBS["rows_with_nulls"](spark, sample_dir)
    )


@pytest.fixture(scope="module")
def many_files_dir(tmp_path_factory):
    source_dir = Path(
        write_tables(tmp_path_factory.mktemp("one_file"), generate_edge_case_tables())
    )
    output_dir = tmp_path_factory.mktemp("many_files")
    pq.write_table(
        pq.read_table(source_dir / "category_rules.parquet"),
        output_dir / "category_rules.parquet",
    )
    (output_dir / "purchase_lines.parquet").mkdir()
    lines_table = pq.read_table(source_dir / "purchase_lines.parquet")
    for file_index in range(12):
        pq.write_table(
            lines_table, output_dir / "purchase_lines.parquet" / f"{file_index}.parquet"
        )
    return str(output_dir)


def test_read_lines_respects_and_preserves_session_config(spark, many_files_dir):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.files.openCostInBytes": "1m",
        },
    ):
        assert read_lines(spark, many_files_dir).rdd.getNumPartitions() == 12
    original_conf = spark.conf.getAll
    lines_df = read_lines(spark, many_files_dir)
    assert spark.conf.getAll == original_conf and lines_df.sparkSession is spark
    assert lines_df.schema == read_table(spark, many_files_dir, "purchase_lines").schema


@pytest.fixture(scope="module")
def many_visits_dir(tmp_path_factory):
    """Write 2.1 million single-line visits with incompressible member IDs and return the data directory."""
    n_lines = 2_100_000
    schema = to_arrow_schema(LINE_SCHEMA)
    columns = {field.name: pa.nulls(n_lines, field.type) for field in schema}
    columns.update(
        member_id=np.random.default_rng(0).integers(1 << 62, size=n_lines),
        item=pa.repeat("milk", n_lines),
    )
    output_dir = tmp_path_factory.mktemp("many_visits")
    pq.write_table(pa.table(columns, schema), output_dir / "purchase_lines.parquet")
    return str(output_dir)


def measure_task_peaks(spark, job_group, action):
    """Run ``action`` and return the per-task maximums of execution memory (bytes) and shuffle records read."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    summaries = [
        sc._jsc.sc().statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stage_ids
    ]
    peaks = [summary.get() for summary in summaries if summary.isDefined()]
    return SimpleNamespace(
        memory=max(peak.peakExecutionMemory().head() for peak in peaks),
        shuffled_rows=max(
            peak.shuffleReadMetrics().readRecords().head() for peak in peaks
        ),
    )


@pytest.mark.parametrize("mask_bits", [2, catalogue.MAX_MASK_BITS])
def test_hot_keys_in_large_partition_are_pre_aggregated_before_shuffle(
    spark, monkeypatch, mask_bits
):
    monkeypatch.setattr(execution, "GROUPING_TASK_ROWS", 1000)
    monkeypatch.setattr(catalogue, "MAX_MASK_BITS", mask_bits)
    # A third of the lines use one shared card, a third have a null member ID, and the rest have unique IDs.
    member_id_col = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS member_id")
    lines_df = spark.range(0, 30_000, 1, 1).select(
        member_id_col, (F.col("id") % 5).cast("string").alias("item")
    )
    item_catalogue = catalogue.Catalogue.of_lines(lines_df)
    baskets = []

    peaks = measure_task_peaks(
        spark,
        f"hot {mask_bits}",
        lambda: baskets.extend(
            collect_rows(item_catalogue.baskets(lines_df, ["member_id"]))
        ),
    )

    hot_key_baskets = [(member_id, [0, 1, 2, 3, 4]) for member_id in (-1, None)]
    assert_same_rows(
        baskets,
        hot_key_baskets
        + [(member_id, [member_id % 5]) for member_id in range(1, 30_000, 3)],
    )
    assert peaks.shuffled_rows < 2500


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark):
    table = measure(
        spark.range(100).withColumn("texts", F.array(F.repeat(F.lit("x"), 1000)))
    )
    assert table.n_rows == 100 and 100_000 < table.n_bytes < 110_000
    for limit, expected_join in (
        ("200000", "BroadcastHashJoin"),
        ("50000", "SortMergeJoin"),
    ):
        with settings(spark, {BROADCAST_LIMIT_CONF: limit}):
            assert expected_join in get_executed_plan(
                spark.range(10**9).join(table.lookup, "id")
            )


def test_sort_spreads_identical_month_keys_across_partitions(spark):
    lines_df = spark.range(0, 80_000, 1, 16).select(
        F.lit(2025).alias("cal_year"), F.lit(1).alias("cal_month")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = checkpoint(sales.sort_by_stored_month(lines_df))
    assert (
        max(
            size
            for _, size in collect_rows(
                sorted_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 20_000
    )


def test_row_index_is_contiguous_across_range_partitions_of_large_groups(
    spark, tight_limits
):
    table = measure(spark.range(3000).select((F.col("id") % 3 > 0).alias("hot"), "id"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_rows = collect_rows(
            with_row_index(table, "place", [F.desc("id")], ["hot"]).orderBy(
                "hot", F.desc("id")
            )
        )
    assert [row_index for _, _, row_index in indexed_rows] == [
        *range(1000),
        *range(2000),
    ]


def test_neighbor_search_scales_linearly_with_high_frequency_terms(spark):
    names = [f"organic milk {n:05}" if n % 3 == 0 else f"thing{n}" for n in range(9000)]
    vectors = ItemVectors.of_names(
        make_lines_df(spark, [(1, date(2025, 1, 1), name) for name in names]),
        slots=None,
    )
    single_item_carts_df = vectors.catalogue.frame.select(
        F.col("code").alias("cart"), F.lit(2).alias("wanted"), "code"
    )

    assert (
        neighbors.NeighborIndex.build(vectors).matches(single_item_carts_df).count()
        <= 9 * 3000
    )
    neighbors_df = (
        neighbors.find_nearest_neighbors(vectors)
        .where("item = 'organic milk 08997'")
        .orderBy("rank")
    )
    assert [row.neighbor for row in neighbors_df.collect()] == [
        "organic milk 00000",
        "organic milk 00003",
    ]


def test_skewed_term_join_is_balanced_without_aqe_or_broadcast(spark):
    session = spark.newSession()
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    names = [f"organic thing{n}" if n % 3 == 0 else f"thing{n}" for n in range(1800)]
    with settings(session, {**unoptimized_conf, BROADCAST_LIMIT_CONF: "0"}):
        vectors = ItemVectors.of_names(
            make_lines_df(session, [(1, None, name) for name in names]), slots=None
        )
        carts_df = session.range(20_000).select(
            F.col("id").alias("cart"), F.array(F.lit("organic")).alias("terms")
        )
        joined_df = neighbors.NeighborIndex.build(vectors).shelves.with_same_terms(
            carts_df
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 20_000 / 3


def test_infrequent_items_are_pruned_before_pair_counting(spark, monkeypatch):
    monkeypatch.setattr(leading_items, "MAX_LEADING_ITEMS", 1)
    max_basket_sizes = []
    original_pair_sums = cooccurrence.pair_sums

    def spy_pair_sums(rows, n_codes):
        max_basket_sizes.append(rows.agg(F.max(F.size("codes"))).first()[0])
        return original_pair_sums(rows, n_codes)

    monkeypatch.setattr(cooccurrence, "pair_sums", spy_pair_sums)
    frequent_lines = [
        (member_id, None, item) for member_id in range(10) for item in "ab"
    ]
    lines_df = make_lines_df(
        spark, frequent_lines + [(0, None, str(n)) for n in range(500)]
    )
    model = BasketModel("visit", VISIT_KEYS, 0.5, 0)
    assert (
        mine_frequent_pairs(lines_df, model).frame.count() == 3
        and assign_sections(lines_df, model=model).count() == 2
    )
    # Two frequent items plus the sentinel code used to count baskets.
    assert max_basket_sizes == [3, 3]


def test_checkpoints_are_written_to_shared_directory(spark):
    shared_dir = shared_folder(spark)
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    existing_paths = set(checkpoint_dir.children())
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        shared_dir in checkpoint_dir.path
        and len(set(checkpoint_dir.children()) - existing_paths) == 1
        and checkpointed_df.count() == 5
    )


def test_cluster_requires_configured_checkpoint_directory():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
