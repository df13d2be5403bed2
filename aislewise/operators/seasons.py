"""Seasonal reports. Each aggregates the lines once by season and item and derives its result from those counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import SizedCheckpoint, checkpoint, checkpoint_with
from aislewise.functions.dates import SEASONS
from aislewise.functions.nulls import zero_if_null
from aislewise.functions.tallies import line_count
from aislewise.operators.enrich import with_season
from aislewise.operators.ranking import top_k_per_group, with_row_index
from aislewise.operators.taxonomy import with_category

ALL_SEASONS = "All"
NULL_ITEM_COLUMN = "(no item)"
ITEMS_PER_TABLE = 2000


def season_item_counts(lines: DataFrame) -> DataFrame:
    """Return ``(season, item, n_lines)``, including the null item."""
    return (
        with_season(lines)
        .groupBy("season", "item")
        .agg(line_count(lines).alias("n_lines"))
    )


def season_share(lines: DataFrame) -> DataFrame:
    """Return each season's line count and percentage of all lines, rounded half up to one decimal place."""
    counts = (
        with_season(lines).groupBy("season").agg(line_count(lines).alias("n_lines"))
    )
    # Use integer arithmetic so that floating-point error cannot round an exact half down.
    pct_tenths = F.expr("(2000 * n_lines + total) div (2 * total)")
    return counts.withColumn(
        "total", F.sum("n_lines").over(Window.partitionBy())
    ).select("season", "n_lines", (pct_tenths / 10).alias("pct"))


def season_category_counts(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return ``(season, category, n_lines)``."""
    categorised = with_category(season_item_counts(lines), taxonomy)
    return categorised.groupBy("season", "category").agg(
        F.sum("n_lines").alias("n_lines")
    )


def season_category_top_items(
    lines: DataFrame, taxonomy: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` items per season and category, with their share of the group's non-null item lines."""
    group_cols = ["season", "category"]
    counts = with_category(
        season_item_counts(lines.filter(F.isnotnull("item"))), taxonomy
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("n_lines").alias("total"))
    return (
        top_k_per_group(counts, group_cols, [F.desc("n_lines"), "item"], k)
        .join(totals, group_cols)
        .select(
            *group_cols,
            "rank",
            "item",
            "n_lines",
            (F.col("n_lines") / F.col("total")).alias("share"),
        )
    )


def pivot_by_season(lines: DataFrame) -> DataFrame:
    """Return one row per ``item``, including the null item, with one count column per season."""
    counts = (
        line_count(lines, F.col("season") == season).alias(season) for season in SEASONS
    )
    return with_season(lines).groupBy("item").agg(*counts)


def item_seasonality(lines: DataFrame) -> DataFrame:
    """Return each item's line count per season and its peak season, where its share most exceeds its overall share."""
    counts, totals = checkpoint_with(
        pivot_by_season(lines.filter(F.isnotnull("item"))),
        **{season: zero_if_null(F.sum(season)) for season in SEASONS},
    )
    # An item's seasonal index is proportional to its share of the season, so the highest share gives the peak.
    shares = {
        season: F.try_divide(F.col(season), F.lit(totals[season])) for season in SEASONS
    }
    peak_share = F.greatest(*shares.values())
    overall_share = sum(F.col(season) for season in SEASONS) / F.lit(
        sum(totals.values())
    )
    return counts.select(
        "item",
        *(F.col(season).alias(season.lower()) for season in SEASONS),
        F.coalesce(
            *(F.when(share == peak_share, season) for season, share in shares.items())
        ).alias("peak_season"),
        (peak_share / overall_share).alias("peak_index"),
    )


def build_season_item_lists(counts: DataFrame) -> DataFrame:
    """Transpose ``pivot_by_season`` output to a fixed schema, with ``item_names`` and ``counts`` arrays per season."""
    matrix = counts.agg(
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("item"), F.struct("item", *SEASONS)))
        ).alias("cells"),
        F.struct(
            *(F.sum(F.when(F.isnull("item"), F.col(s))).alias(s) for s in SEASONS)
        ).alias("unnamed"),
    )
    rows = [
        F.struct(
            F.lit(season).alias("season"),
            F.col("cells.item").alias("item_names"),
            F.col("cells")[season].alias("counts"),
            zero_if_null(F.col("unnamed")[season]).alias("n_null_item"),
        )
        for season in SEASONS
    ]
    return matrix.select(F.inline(F.array(*rows))).filter(
        F.greatest(F.array_max("counts"), "n_null_item") > 0
    )


def iter_season_item_matrices(counts: SizedCheckpoint) -> Iterator[DataFrame]:
    """Yield ``pivot_by_season`` output transposed to one row per season, in pages of ``ITEMS_PER_TABLE`` item columns.

    Items are sorted by name, and the first page ends with a column for lines with a null item. Spark column names
    are case-insensitive, so an empty or duplicate name gets a numeric suffix; the original name is stored in the
    column's ``item`` metadata. Item names are needed to build the schema, so they are collected to the driver one
    page at a time. The per-item counts are never collected.
    """
    totals = counts.frame.agg(
        F.count("item").alias("n_items"), *(F.sum(s).alias(s) for s in SEASONS)
    ).first()
    non_empty_seasons = [season for season in SEASONS if totals[season]]
    null_item_counts = counts.frame.filter(F.isnull("item")).agg(
        *(zero_if_null(F.sum(season)).alias(season) for season in SEASONS)
    )
    item_counts = replace(counts, frame=counts.frame.filter(F.isnotnull("item")))
    indexed = checkpoint(with_row_index(item_counts, "code", ["item"]))
    for offset in range(0, max(totals.n_items, 1), ITEMS_PER_TABLE):
        page = indexed.withColumn("code", F.col("code") - offset).filter(
            F.col("code").between(0, ITEMS_PER_TABLE - 1)
        )
        items = [item for _, item in sorted(page.select("code", "item").collect())]
        columns = [
            F.expr(f"cells[{code}]").alias(label, metadata={"item": item})
            for code, (item, label) in enumerate(
                zip(items, _build_column_labels(items))
            )
        ]
        if offset == 0:
            columns.append(F.col("cells")[len(items)].alias(NULL_ITEM_COLUMN))
            page = page.unionByName(
                null_item_counts.withColumn("code", F.lit(len(items))),
                allowMissingColumns=True,
            )
        # Building one sorted array per season is much faster than a ``pivot`` to thousands of columns.
        yield (
            page.unpivot("code", list(SEASONS), "season", "n_lines")
            .filter(F.col("season").isin(non_empty_seasons))
            .repartition(1)
            .groupBy("season")
            .agg(
                F.sort_array(F.collect_list(F.struct("code", "n_lines")))[
                    "n_lines"
                ].alias("cells")
            )
            .sortWithinPartitions(
                F.array_position(F.lit(list(SEASONS)), F.col("season"))
            )
            .select("season", *columns)
        )


def estimate_item_reach(lines: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Return exact line counts and approximate distinct buyers per item, by season and overall (``All``).

    HyperLogLog sketches have a fixed size, so shuffle volume does not grow with the number of members.
    """
    valid_lines = with_season(lines.dropna(subset=["member_id", "item"]))
    return (
        valid_lines.groupingSets([["item", "season"], ["item"]], "item", "season")
        .agg(
            F.count("*").alias("n_lines"),
            F.approx_count_distinct("member_id", relative_error).alias(
                "approx_members"
            ),
        )
        .fillna({"season": ALL_SEASONS})
    )


def _build_column_labels(names: Sequence[str]) -> list[str]:
    used_labels = {"", "season", NULL_ITEM_COLUMN}
    labels = []
    for name in names:
        label, suffix = name, 1
        while label.upper().casefold() in used_labels:
            suffix += 1
            label = f"{name} #{suffix}"
        used_labels.add(label.upper().casefold())
        labels.append(label)
    return labels
