"""Streaming jobs that process all available ``purchase_feed`` data and then stop.

When rerun with the same ``work_dir``, a job resumes from its checkpoint and reads only new files. Without a
``work_dir``, it starts from scratch in the shared checkpoint directory. ``files_per_batch`` splits a backlog
into smaller micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.execution import new_scratch_path
from aislewise.sources.sinks import publish_table
from aislewise.sources.tables import read_lines, read_taxonomy, stream_table
from aislewise.streaming.baskets import MemberBaskets, VisitBaskets, VisitPairCounts
from aislewise.streaming.counts import (
    DailyPromotionCounts,
    FeedAudit,
    ItemMonthCounts,
    TrendingItems,
)
from aislewise.streaming.labelling import PromotionAppender, RuleOffers
from aislewise.streaming.rule_refresh import RuleRefresh


def promotion_sink_schema_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append promotion-labelled feed lines to a copy of the history, without rewriting its unlabelled rows."""
    job_dir = _resolve_work_dir(spark, work_dir)
    job = PromotionAppender(spark, job_dir, f"{job_dir}/purchases")
    if not job.table.exists():
        publish_table(read_lines(spark, data_dir), job_dir, job.table.name)
    return job.catch_up(_read_feed_stream(spark, data_dir, files_per_batch))


def stream_feed_audit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count nulls, late-arriving lines and future dates per incoming file, and store the lines with nulls."""
    return FeedAudit(spark, _resolve_work_dir(spark, work_dir)).catch_up(
        _read_feed_stream(spark, data_dir, files_per_batch)
    )


def stream_item_month_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert monthly item sales into a table initialised from the history."""
    job = ItemMonthCounts(
        spark, _resolve_work_dir(spark, work_dir), read_lines(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir, files_per_batch))


def stream_daily_promotion_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running line counts per purchase date, promotion and category."""
    job = DailyPromotionCounts(
        spark, _resolve_work_dir(spark, work_dir), read_taxonomy(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir, files_per_batch))


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ten best-selling items per four-week window, sliding by one week."""
    return TrendingItems(spark, _resolve_work_dir(spark, work_dir)).catch_up(
        _read_feed_stream(spark, data_dir, files_per_batch)
    )


def stream_visit_baskets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate lines that arrive within a week of purchase into visit baskets, and quarantine the rest."""
    return VisitBaskets(spark, _resolve_work_dir(spark, work_dir)).catch_up(
        _read_feed_stream(spark, data_dir, files_per_batch)
    )


def stream_member_basket_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert member baskets into a table initialised from the history."""
    job = MemberBaskets(
        spark, _resolve_work_dir(spark, work_dir), read_lines(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir, files_per_batch))


def stream_visit_pair_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a running count of the visits in which each item pair co-occurs."""
    return VisitPairCounts(spark, _resolve_work_dir(spark, work_dir)).catch_up(
        _read_feed_stream(spark, data_dir, files_per_batch)
    )


def stream_rule_offers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich each incoming line with the highest-confidence cross-sell offer mined from the history."""
    job = RuleOffers(
        spark, _resolve_work_dir(spark, work_dir), read_lines(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir, files_per_batch))


def stream_rule_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh the published visit rules so they stay exact for the combined history and feed."""
    job = RuleRefresh(
        spark, _resolve_work_dir(spark, work_dir), read_lines(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir, files_per_batch))


def _read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "purchase_feed", files_per_batch)


def _resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or new_scratch_path(spark, "stream")
