"""End-to-end batch pipeline, from CSV exports to a directory of result tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import MEMBER_MODEL, VISIT_MODEL, BasketModel
from aislewise.execution import (
    checkpoint,
    run_concurrently,
    measure,
    checkpoint_to_parquet,
)
from aislewise.operators import (
    cooccurrence,
    floor_plans,
    layout,
    quality,
    rules,
    sales,
    seasons,
)
from aislewise.operators.catalogue import Catalogue
from aislewise.operators.content import ContentRecommender
from aislewise.operators.itemsets import mine_frequent_itemsets
from aislewise.sources.csv_files import CsvLayout, read_purchase_csv
from aislewise.sources.sinks import publish_numbered_tables, publish_table
from aislewise.sources.tables import create_local_table

Tables = dict[str, DataFrame]


def run_full_analysis(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    taxonomy: DataFrame,
    requests: DataFrame,
    sections: DataFrame,
    visit_model: BasketModel = VISIT_MODEL,
    member_model: BasketModel = MEMBER_MODEL,
    csv_layout: CsvLayout = CsvLayout(),
    wide_matrix: bool = False,
) -> DataFrame:
    """Write the 18 audit, report, rule, recommendation and layout tables to ``<output_dir>/<name>``.

    The CSV is parsed once, each model is mined once, and all sales reports share one monthly aggregate.
    Existing tables are overwritten. Returns ``(output_name, n_rows)``, with row counts from the written tables.
    ``wide_matrix`` also writes ``season_item_matrix``, the seasonal pivot with one column per item.
    """
    lines = checkpoint_to_parquet(read_purchase_csv(spark, csv_path, csv_layout))
    monthly_sales = checkpoint(sales.aggregate_monthly_sales(lines))
    if wide_matrix:
        matrices = seasons.iter_season_item_matrices(
            measure(seasons.pivot_by_season(monthly_sales))
        )
        publish_numbered_tables(matrices, output_dir, "season_item_matrix")
    steps = [
        lambda: {
            "recommend_items": ContentRecommender.fit(monthly_sales).for_requests(
                requests
            )
        },
        partial(_build_member_model_tables, lines, member_model),
        partial(_build_visit_model_tables, lines, visit_model),
        lambda: {
            "top_item_pairs": cooccurrence.get_top_history_pairs(
                lines, catalogue=Catalogue.of_lines(monthly_sales)
            )
        },
        partial(_build_sales_tables, monthly_sales, taxonomy),
        partial(_build_season_tables, monthly_sales, taxonomy),
        partial(_build_detail_tables, lines, sections),
    ]

    def write_tables(step: Callable[[], Tables]) -> list[tuple[str, int]]:
        return [
            (name, publish_table(df, output_dir, name).count())
            for name, df in step().items()
        ]

    row_counts = run_concurrently(
        spark, *(partial(write_tables, step) for step in steps)
    )
    return create_local_table(
        spark, sorted(sum(row_counts, [])), "output_name string, n_rows bigint"
    )


def _build_visit_model_tables(lines: DataFrame, model: BasketModel) -> Tables:
    report = rules.build_rule_report(lines, model)
    report.write_to_log()
    return {
        "top_basket_items": report.top_items,
        "visit_association_rules": report.rules,
    }


def _build_member_model_tables(lines: DataFrame, model: BasketModel) -> Tables:
    itemsets = mine_frequent_itemsets(lines, model)
    member_rules = rules.association_rules(itemsets, model.min_confidence)
    return {
        "priority_placement": layout.build_shelf_pairings(itemsets),
        "layout_suggestions": layout.suggest_layout(itemsets),
        "rule_recommendations": rules.build_recommendation_table(member_rules),
    }


def _build_sales_tables(tally: DataFrame, taxonomy: DataFrame) -> Tables:
    return {
        "top_items": sales.top_items(tally),
        "item_counts": sales.item_counts(tally),
        "category_counts": sales.category_counts(tally, taxonomy),
        "top_item_trend": sales.top_item_trend(tally),
    }


def _build_season_tables(tally: DataFrame, taxonomy: DataFrame) -> Tables:
    return {
        "monthly_counts": sales.monthly_counts(tally),
        "season_item_pivot": seasons.build_season_item_lists(
            seasons.pivot_by_season(tally)
        ),
        "season_share": seasons.season_share(tally),
        "season_category_counts": seasons.season_category_counts(tally, taxonomy),
    }


def _build_detail_tables(lines: DataFrame, sections: DataFrame) -> Tables:
    return {
        "rows_with_nulls": quality.find_rows_with_nulls(lines),
        "purchases_by_month": sales.sort_by_stored_month(lines),
        "section_items": floor_plans.explode_section_items(sections),
    }
