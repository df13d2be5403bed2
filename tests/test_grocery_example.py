"""Tests on 14 synthetic grocery purchase lines, a dataset small enough to verify every result by hand."""

import logging
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from aislewise import cli
from aislewise.defaults import MEMBER_MODEL, SATURDAY, SUNDAY, VISIT_MODEL, Promotion
from aislewise.execution import measure
from aislewise.operators import (
    cooccurrence,
    enrich,
    features,
    floor_plans,
    layout,
    rules,
    sales,
    seasons,
    similarity,
)
from aislewise.operators.content import ContentRecommender
from aislewise.operators.itemsets import mine_frequent_itemsets
from aislewise.plans import mining, reports
from aislewise.sources.csv_files import read_purchase_csv
from aislewise.sources.tables import (
    floor_plan_table,
    create_local_table,
    read_lines,
    request_table,
    taxonomy_table,
)
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, make_lines_df, collect_rows

EXPORT_CSV = """member,date,item,year,month,day,day_of_week
1,2015-03-06,whole milk,2015,3,6,0
1,2015-03-06,whole milk,2015,3,6,0
1,2015-03-06,yogurt,2015,3,6,0
1,2015-03-08,pip fruit,2015,3,8,0
2,2015-06-08,whole milk,2015,6,8,0
2,2015-06-08,yogurt,2015,6,8,0
2,2015-06-08,rolls/buns,2015,6,8,0
2,2015-12-01,frozen vegetables,2015,12,1,0
3,2015-11-07,whole milk,2015,11,7,0
3,2015-11-07,rolls/buns,2015,11,7,0
3,2014-12-26,citrus fruit,2014,12,26,0
4,2015-01-13,misc. beverages,2015,1,13,0
4,2015-10-10,ice cream,2015,10,10,0
5,2014-03-05,pip fruit,2014,3,5,0
"""


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("groceries")
    (directory / "export.csv").write_text(EXPORT_CSV)
    return str(directory)


@pytest.fixture(scope="module")
def lines(spark, csv_dir):
    return read_purchase_csv(spark, csv_dir)


def test_item_in_two_categories_maps_to_first_category(spark, lines):
    expected = [
        ("Dairy", 6),
        ("Fruits", 3),
        ("Bakery", 2),
        ("Beverages", 1),
        ("Other", 1),
        ("Vegetables", 1),
    ]
    assert collect_rows(sales.category_counts(lines, taxonomy_table(spark))) == expected


def test_season_shares(lines):
    expected = [
        ("Spring", 5, 35.7),
        ("Summer", 3, 21.4),
        ("Autumn", 3, 21.4),
        ("Winter", 3, 21.4),
    ]
    assert_same_rows(collect_rows(seasons.season_share(lines)), expected)


def test_default_promotion_calendar(lines):
    assert dict(
        collect_rows(
            enrich.promoted_lines(lines).select(
                F.col("purchase_date").cast("string"), "promotion"
            )
        )
    ) == {
        "2015-12-01": "1st Day Special: 5% Off",
        "2014-12-26": "15% Christmas Discount",
        "2015-11-07": "Black Friday Deal: 30% Off",
        "2015-03-06": "Weekend Discount: 20%",
        "2015-10-10": "Weekend Discount: 20%",
        "2015-06-08": "Tuesday Special: 5% Off",
        "2015-03-08": "No Special Discount",
        "2015-01-13": "No Special Discount",
        "2014-03-05": "No Special Discount",
    }


def test_custom_promotion_calendar(lines):
    calendar = [
        Promotion("Never", weekdays=()),
        Promotion("Weekend", weekdays=(SATURDAY, SUNDAY)),
    ]
    counts_df = enrich.with_promotion(lines, calendar).groupBy("promotion").count()
    assert dict(collect_rows(counts_df)) == {"Weekend": 4, "No Special Discount": 10}


def test_parses_dates_with_default_and_custom_formats(spark):
    raw_df = create_local_table(
        spark, [("2015-07-21",), ("21-07-2015",), (None,)], "purchase_date string"
    )
    assert collect_rows(enrich.with_parsed_date(raw_df)) == [
        (date(2015, 7, 21),),
        (None,),
        (None,),
    ]
    assert collect_rows(enrich.with_parsed_date(raw_df, "dd-MM-yyyy")) == [
        (None,),
        (date(2015, 7, 21),),
        (None,),
    ]


def test_history_pair_counts_include_repeat_purchases(lines):
    pair_counts = dict(
        collect_rows(
            cooccurrence.count_history_pairs(lines).select("item_pair", "n_pairs")
        )
    )
    assert (len(pair_counts), sum(pair_counts.values())) == (12, 16)
    assert (pair_counts["whole milk,yogurt"], pair_counts["whole milk,whole milk"]) == (
        3,
        1,
    )


def test_visit_rule_report(lines):
    report = rules.build_rule_report(
        lines, replace(VISIT_MODEL, min_support=0.2, min_confidence=0.5)
    )
    expected = [
        ([item], "whole milk", 1.0, 3.0, 2 / 9) for item in ("rolls/buns", "yogurt")
    ]
    expected += [
        (["whole milk"], item, 2 / 3, 3.0, 2 / 9) for item in ("rolls/buns", "yogurt")
    ]
    assert_same_rows(collect_rows(report.rules), expected)
    assert (report.n_rules, report.advice, report.top_items.count()) == (4, None, 8)
    assert report.describe().splitlines()[1].split() == ["1", "3", "whole", "milk"]


def test_logs_tuning_hint_when_no_rules_are_found(spark, empty_dir, caplog):
    with caplog.at_level(logging.INFO, "aislewise"):
        assert mining.visit_association_rules(spark, empty_dir).isEmpty()
    assert "Association rules: 0" in caplog.text and "Lower min_support" in caplog.text


def test_layout_from_frequent_itemsets(lines):
    itemsets = mine_frequent_itemsets(lines, replace(MEMBER_MODEL, min_support=0.4))
    pairings = sorted(collect_rows(layout.build_shelf_pairings(itemsets)))
    assert (len(pairings), pairings[0]) == (6, (1, ["whole milk"], ["pip fruit"]))
    assert dict(
        collect_rows(layout.suggest_layout(itemsets).groupBy("section").count())
    ) == {
        "Central Placement": 5,
        "Near Checkouts": 1,
        "Near Each Other": 5,
        "Low Priority Corners": 6,
    }


def test_default_floor_plan(spark):
    items = [
        row.item
        for row in floor_plans.explode_section_items(floor_plan_table(spark)).collect()
    ]
    assert (len(items), len(set(items))) == (23, 18)


def test_similar_items_share_token_or_hash_bucket(lines):
    vectors = features.ItemVectors.of_names(lines)
    scores = collect_rows(similarity.find_similar_pairs(vectors, include_zero=True))
    assert len(scores) == 56 and all(row[2] == 0 for row in scores[4:])
    assert {(a, b, round(score, 6)) for a, b, score, _ in scores[:4] if a < b} == {
        ("citrus fruit", "pip fruit", 1.747039),
        ("frozen vegetables", "yogurt", 1.747039),
    }


def test_recommendations_for_single_cart(spark, lines):
    recommender = ContentRecommender.fit(lines)
    cart = ["pip fruit", "berries"]
    assert recommender.recommend(cart) == ["citrus fruit", "frozen vegetables"]
    assert (
        recommender.recommend(["berries"]) == recommender.recommend(cart, top_n=0) == []
    )
    with_repeats_df = recommender.for_requests_with_repeats(
        request_table(spark, [cart])
    )
    assert [row.item for row in with_repeats_df.collect()] == [
        "citrus fruit",
        "citrus fruit",
    ]


def test_per_item_features_match_mllib_fitted_on_all_lines(spark, awkward_dir):
    lines = read_lines(spark, awkward_dir)
    per_line_df = features.with_dense_features(features.with_tfidf_vector(lines))
    per_line_df = Tokenizer(inputCol="item", outputCol="tokens").transform(per_line_df)
    per_item_df = (
        features.build_dense_item_features(lines)
        .dropna()
        .select("item", "dense_features")
    )
    assert per_line_df.filter("words <> tokens").isEmpty()
    assert_same_rows(
        collect_rows(per_item_df),
        collect_rows(per_line_df.select("item", "dense_features").distinct()),
    )
    null_features_df = per_line_df.limit(1).withColumn(
        "features", F.when(F.isnull("item"), F.col("features"))
    )
    assert features.with_dense_features(null_features_df).first().dense_features == []


def test_wide_matrix_disambiguates_colliding_column_names(spark, awkward_dir, tmp_path):
    pivot_rows = reports.season_item_pivot(spark, awkward_dir, str(tmp_path)).collect()
    wide_df = spark.read.parquet(str(tmp_path / "season_item_matrix"))
    assert [
        field.metadata["item"] for field in wide_df.schema.fields[1:-1]
    ] == pivot_rows[0].item_names
    assert {"Oat Milk", "oat milk #2", "season #2", "null", "no.2 `pears`"} <= set(
        wide_df.columns
    )
    assert_same_rows(
        collect_rows(wide_df),
        [(row.season, *row.counts, row.n_null_item) for row in pivot_rows],
    )


def test_wide_matrix_collects_item_names_but_not_counts(spark, monkeypatch):
    lines = make_lines_df(
        spark,
        [
            (1, date(2025, 7, 1), item)
            for item in ["figs"] * 17 + ["tea"] * 23 + [None] * 29
        ],
    )
    counts = measure(seasons.pivot_by_season(lines))
    collected = set()
    original_collect = type(lines).collect

    def spy_collect(df):
        rows = original_collect(df)
        collected.update(*rows)
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(lines), "collect", spy_collect)
        [matrix] = seasons.iter_season_item_matrices(counts)
    assert {"figs", "tea"} <= collected and not {17, 23, 29} & collected
    assert collect_rows(matrix) == [("Summer", 17, 23, 29)]


def test_large_catalogue_pivot_splits_columns_across_numbered_tables(
    spark, tmp_path, caplog
):
    names = [f"item {n:05}" for n in range(10_001)]
    data_dir = write_tables(
        tmp_path,
        {"purchase_lines": [(1, date(2025, 7, 1), name) for name in [*names, None]]},
    )

    paths = (
        reports.season_item_pivot(spark, data_dir)
        .schema["counts"]
        .metadata["wide_tables"]
    )

    rows = [row for path in paths for row in pq.read_table(path).to_pylist()]
    assert [row.pop("season") for row in rows] == ["Summer"] * 6 and rows[0].pop(
        seasons.NULL_ITEM_COLUMN
    ) == 1
    assert [cell for row in rows for cell in row.items()] == [
        (name, 1) for name in names
    ]
    assert all(path in caplog.text for path in paths)


@pytest.mark.usefixtures("spark")
def test_cli_end_to_end(csv_dir, tmp_path, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    data_dir = tmp_path / "data"
    assert "visit_association_rules" in run_cli("list")
    assert "|2|date|date|" in run_cli("inspect", "--csv", csv_dir).replace(" ", "")
    assert run_cli("load", "--csv", csv_dir, "--output", data_dir).startswith(
        "Loaded 14 lines, 0 of them"
    )
    assert "whole milk" in run_cli(
        "run", "top_items", "--data", data_dir, "--output", tmp_path
    )
    assert (tmp_path / "top_items" / "_SUCCESS").exists()
    run_cli(
        "run",
        "visit_association_rules",
        "--data",
        data_dir,
        "--work-dir",
        tmp_path / "usual",
    )
    run_cli(
        "run",
        "visit_association_rules",
        "--data",
        data_dir,
        "--work-dir",
        tmp_path / "strict",
        "--min-support",
        0.2,
    )
    rule_counts = [
        pq.read_table(tmp_path / subdir / "rule_count")["n_rules"].to_pylist()
        for subdir in ("usual", "strict")
    ]
    assert rule_counts == [[9], [4]]
    top_item = pq.read_table(tmp_path / "strict" / "top_basket_items").to_pylist()[0]
    assert top_item == {"rank": 1, "item": "whole milk", "n_baskets": 3}
    with pytest.raises(SystemExit, match="top_items has no setting min_support"):
        run_cli("run", "top_items", "--data", data_dir, "--min-support", 0.2)
    assert (
        run_cli("recommend", "--data", data_dir, "--top-n", 1, "pip fruit")
        == "citrus fruit\n"
    )
    run_cli("promote", "--csv", csv_dir, "--output", tmp_path / "stream", "--once")
    assert list((tmp_path / "stream" / "promoted_lines").glob("*.parquet"))

    first_output, second_output = (
        run_cli("analyse", "--csv", csv_dir, "--output", tmp_path / "all")
        for _ in range(2)
    )
    assert (
        first_output == second_output
        and "purchases_by_month|14|" in first_output.replace(" ", "")
    )
    assert len(list((tmp_path / "all").glob("[a-z]*"))) == 18
