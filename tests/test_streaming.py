"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import math
import random
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_KEYS, BasketModel
from aislewise.jobs import JOBS
from aislewise.operators import itemset_updates
from aislewise.operators.itemset_updates import Baseline
from aislewise.plans import streams, streams_sql
from aislewise.plans.shared_sql import ANY_NULL, PROMOTION
from aislewise.sources.folders import Location
from aislewise.sources.tables import create_local_table, read_lines, stream_table
from aislewise.streaming import merged_table
from aislewise.streaming.baskets import VisitBaskets, VisitPairCounts
from aislewise.streaming.counts import FeedAudit
from aislewise.streaming.labelling import PromotionStream, lines_per_file
from aislewise.streaming.merged_table import MergedTable
from aislewise.streaming.rule_refresh import RuleRefresh
from tests.awkward_tables import generate_edge_case_tables, write_table
from tests.brute_force import count_all_subsets
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, check_each, make_lines_df, collect_rows

STREAMING_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == streams.__name__
]


class FeedSimulator:
    """Simulate a purchase feed by writing shuffled rows to a data directory, one file at a time."""

    def __init__(self, base_dir: Path, source: str) -> None:
        self.data_dir = str(base_dir / "data")
        shutil.copytree(
            source,
            self.data_dir,
            ignore=shutil.ignore_patterns("purchase_feed.parquet"),
        )
        self.feed = base_dir / "data" / "purchase_feed.parquet"
        self.feed.mkdir()
        self.waiting = generate_edge_case_tables()["purchase_feed"]
        random.Random(0).shuffle(self.waiting)

    def deliver(self, n_rows: int | None = None) -> None:
        rows = self.waiting[:n_rows]
        self.waiting = self.waiting[len(rows) :]
        write_table(self.feed / f"{len(self.waiting)}.parquet", "purchase_feed", rows)


@pytest.fixture
def inbox(tmp_path, awkward_dir):
    return FeedSimulator(tmp_path, awkward_dir)


@pytest.fixture
def minings(monkeypatch):
    """Record each call to ``Baseline.mine``, which mines the full dataset."""
    calls, original_mine = [], Baseline.mine
    monkeypatch.setattr(
        Baseline, "mine", lambda *args: calls.append(args) or original_mine(*args)
    )
    return calls


def test_streams_resume_after_stops_and_crashes(spark, inbox, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "ALWAYS_REWRITE_BYTES", 0)
    original_write = Location.write
    crashed_jobs = set()

    def run_and_verify(job_name):
        result_df = JOBS[job_name](spark, inbox.data_dir, str(tmp_path / job_name))
        assert_matches_sql(result_df, inbox.data_dir, STATEMENTS[job_name])

    def write_and_crash(path, df):
        original_write(path, df)
        raise OSError("power cut, made up for the test")

    def run_until_crash(job_name):
        try:
            run_and_verify(job_name)
        except StreamingQueryException:
            crashed_jobs.add(job_name)

    inbox.deliver(80)
    check_each(spark, STREAMING_JOBS, run_and_verify)
    inbox.deliver(80)
    with monkeypatch.context() as patch:
        patch.setattr(Location, "write", write_and_crash)
        check_each(spark, STREAMING_JOBS, run_until_crash)
    assert crashed_jobs == set(STREAMING_JOBS) - {"stream_rule_offers"}
    inbox.deliver()
    check_each(spark, STREAMING_JOBS, run_and_verify)
    check_each(spark, STREAMING_JOBS, run_and_verify)

    audit_job = FeedAudit(spark, str(tmp_path / "stream_feed_audit"))
    assert_matches_sql(
        audit_job.rows_with_nulls(),
        inbox.data_dir,
        f"FROM purchase_feed WHERE {ANY_NULL}",
    )
    baskets_job = VisitBaskets(spark, str(tmp_path / "stream_visit_baskets"))
    quarantined_sql = "FROM purchase_feed WHERE (arrived_at::DATE - purchase_date BETWEEN 0 AND 7) IS NOT TRUE"
    assert_matches_sql(baskets_job.set_aside(), inbox.data_dir, quarantined_sql)
    closed_visits_sql = f"FROM ({streams_sql.ON_TIME_VISIT_BASKETS}) WHERE purchase_date <= '2026-01-03'"
    assert_matches_sql(
        baskets_job.closed_visits(date(2026, 1, 10)), inbox.data_dir, closed_visits_sql
    )


def test_promotion_stream_runs_in_background_and_writes_exactly_once(
    spark, inbox, tmp_path
):
    job = PromotionStream(spark, str(tmp_path / "job"))
    assert job.result().isEmpty()
    inbox.deliver(50)
    feed_df = stream_table(spark, inbox.data_dir, "purchase_feed", files_per_batch=1)

    query = job.start(feed_df)
    try:
        inbox.deliver(50)
        query.processAllAvailable()
        assert query.isActive and job.result().count() == 100
    finally:
        query.stop()
    inbox.deliver()

    expected_sql = f"SELECT file_id, {PROMOTION} AS promotion, count(*) AS n_lines FROM purchase_feed GROUP BY ALL"
    for _ in range(2):
        assert_matches_sql(
            lines_per_file(job.catch_up(feed_df)), inbox.data_dir, expected_sql
        )


def test_small_batch_refreshes_rules_incrementally(
    spark, tmp_path, sample_dir, minings
):
    shutil.copy(f"{sample_dir}/purchase_lines.parquet", tmp_path)
    history_df = read_lines(spark, str(tmp_path))
    sample_lines = collect_rows(
        history_df.orderBy(F.xxhash64(*history_df.columns)).limit(40)
    )
    repeated_and_new_visits = [
        (1, None, member, *line[1:])
        for line in sample_lines
        for member in (line[0], -1)
    ]
    write_table(
        tmp_path / "purchase_feed.parquet", "purchase_feed", repeated_and_new_visits
    )
    job = RuleRefresh(spark, str(tmp_path / "job"), history_df)

    rules_df = job.catch_up(stream_table(spark, str(tmp_path), "purchase_feed"))

    assert_matches_sql(rules_df, str(tmp_path), streams_sql.REFRESHED_RULES)
    assert (len(minings), job.table.last_batch()) == (1, 0)


@pytest.mark.parametrize("kind", ["pairs", "rules"])
def test_single_day_batch_prunes_other_day_partitions(spark, tmp_path, minings, kind):
    rng = random.Random(0)
    days = [None, *(date(2026, 1, 1) + timedelta(n) for n in range(4))]

    def generate_lines(n_lines, dates):
        return [
            (rng.randrange(400), rng.choice(dates), rng.choice("aabbcde"), 1, 1, 1, 1)
            for _ in range(n_lines)
        ]

    def ingest_batch(file_stem, rows):
        write_table(
            feed_dir / f"{file_stem}.parquet",
            "purchase_feed",
            [(1, None, *r) for r in rows],
        )
        return job.catch_up(stream_table(spark, str(tmp_path), "purchase_feed"))

    feed_dir = tmp_path / "purchase_feed.parquet"
    feed_dir.mkdir()
    write_table(
        tmp_path / "purchase_lines.parquet",
        "purchase_lines",
        generate_lines(6000, days),
    )
    history_copy = Path(
        shutil.copy(tmp_path / "purchase_lines.parquet", tmp_path / "history")
    )
    job, expected_sql = {
        "pairs": (
            VisitPairCounts(spark, str(tmp_path / "job")),
            streams_sql.FEED_PAIR_COUNTS,
        ),
        "rules": (
            RuleRefresh(
                spark, str(tmp_path / "job"), spark.read.parquet(str(history_copy))
            ),
            streams_sql.REFRESHED_RULES,
        ),
    }[kind]
    ingest_batch("all days", generate_lines(400, days))

    # Deliberately corrupt the other partitions and the history copy so that any read of them fails.
    other_day_files = [
        file
        for file in (tmp_path / "job").glob("*/day=*/*.parquet")
        if file.parent.name != f"day={days[1]}"
    ]
    for file in [*other_day_files, history_copy]:
        file.write_bytes(b"not Parquet")

    assert_matches_sql(
        ingest_batch("one day", generate_lines(300, days[1:2])),
        str(tmp_path),
        expected_sql,
    )
    assert len(other_day_files) >= 4 and len(minings) == (kind == "rules")


def test_backlog_can_be_processed_one_file_per_batch(spark, inbox, tmp_path):
    inbox.deliver(100)
    inbox.deliver()
    pair_counts_df = streams.stream_visit_pair_counts(
        spark, inbox.data_dir, str(tmp_path / "job"), files_per_batch=1
    )
    assert_matches_sql(pair_counts_df, inbox.data_dir, streams_sql.FEED_PAIR_COUNTS)
    assert VisitPairCounts(spark, str(tmp_path / "job")).table.last_batch() == 1


def test_baseline_update_is_exact_or_returns_none_when_stale(spark, monkeypatch):
    monkeypatch.setattr(itemset_updates, "BASELINE_SLACK", 0.5)
    rng, day = random.Random(0), date(2025, 1, 1)
    old_lines = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, day]),
            rng.choice("aaabbcde"),
        )
        for _ in range(900)
    ]
    new_lines = [
        (
            rng.choice([None, *range(170)]),
            rng.choice([None, day]),
            rng.choice([None, *"abcde"]),
        )
        for _ in range(60)
    ]
    model = BasketModel("visit", VISIT_KEYS, 0.1, 0.0)
    baseline = Baseline.from_rows(
        Baseline.mine(make_lines_df(spark, old_lines), model).to_rows()
    )

    def update_baseline(lines):
        return baseline.updated(
            make_lines_df(spark, old_lines), make_lines_df(spark, lines), model
        )

    baskets = {
        line[:2]: {other[2] for other in old_lines + new_lines if other[:2] == line[:2]}
        - {None}
        for line in old_lines + new_lines
    }
    threshold = math.ceil(0.1 * len(baskets))
    expected = {
        items: n
        for items, n in count_all_subsets(baskets.values()).items()
        if n >= threshold
    }
    updated = update_baseline(new_lines).frequent(model)
    assert (
        {tuple(items): n for items, n in collect_rows(updated.frame)},
        updated.n_baskets,
    ) == (expected, len(baskets))
    assert (
        update_baseline([(member, day, "sudden hit") for member in range(60)]) is None
    )

    # Neither batch alone makes the new item frequent, so the baseline must track its possible support gain across batches.
    batches = [
        [(member, day, "slow hit") for member in range(start, start + 12)]
        for start in (0, 12)
    ]
    assert (
        update_baseline(batches[0]).updated(
            make_lines_df(spark, old_lines + batches[0]),
            make_lines_df(spark, batches[1]),
            model,
        )
        is None
    )


def test_baseline_drops_support_slack_to_avoid_itemset_explosion(spark):
    house_card_lines = [
        (0, date(2025, 1, day), f"item {n}") for day in range(1, 10) for n in range(40)
    ]
    lines_df = make_lines_df(
        spark, house_card_lines + [(member, None, "item 0") for member in range(1, 92)]
    )
    baseline = Baseline.mine(lines_df, BasketModel("visit", VISIT_KEYS, 0.1, 0.0))
    assert (baseline.threshold, collect_rows(baseline.itemsets.frame)) == (
        10,
        [(["item 0"], 100)],
    )


def test_large_table_writes_deltas_and_compacts_them_later(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "ALWAYS_REWRITE_BYTES", 0)
    monkeypatch.setattr(merged_table, "MAX_PENDING_BATCHES", 2)
    schema = "id bigint, n bigint"
    table = MergedTable(
        Location(spark, str(tmp_path)),
        schema,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    table.seed(lambda: spark.range(50_000).withColumn("n", F.col("id")))
    # Simulate an incomplete version directory left by a crash mid-write.
    (tmp_path / "000000000001-whole-unfinished").mkdir()

    for batch_id in (0, 0, 1, 2, 2, 3):
        table.add(create_local_table(spark, [(7, 100), (-1, 1)], schema), batch_id)

    assert sorted(collect_rows(table.read().filter("id IN (-1, 7, 8)"))) == [
        (-1, 4),
        (7, 407),
        (8, 8),
    ]
    assert collect_rows(table.read(before=2).filter("id = 7")) == [(7, 207)]
    version_kinds = [
        version.name.split("-")[1]
        for version in table.location.children()
        if version.is_complete()
    ]
    assert version_kinds == ["whole", "changes", "changes", "gathered", "changes"]
    assert table.superseded() == table.location.children()[1:-2]
    monkeypatch.setattr(merged_table, "MAX_PENDING_SHARE", 1e-6)
    table.add(create_local_table(spark, [(7, 100)], schema), 4)
    assert "-whole-" in table.location.children()[-1].name and collect_rows(
        table.read().filter("id = 7")
    ) == [(7, 507)]
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        table.add(create_local_table(spark, [], schema), 0)
