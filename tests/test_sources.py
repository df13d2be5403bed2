"""Tests for reading CSV files and writing tables."""

from datetime import date
from pathlib import Path
from threading import Barrier, Semaphore

import pytest

from aislewise.plans.loading import load_purchases
from aislewise.sources.csv_files import (
    read_purchase_csv,
    read_raw_lines,
    stream_purchase_csv,
)
from aislewise.sources.folders import Location
from aislewise.sources.sinks import (
    append_idempotent,
    publish_numbered_tables,
    publish_table,
)
from aislewise.sources.tables import read_lines, read_table, taxonomy_table
from aislewise.streaming.labelling import PromotionStream
from tests.support import assert_same_rows, collect_rows, settings

DAY = date(2025, 7, 21)
# Synthetic, deliberately malformed CSV lines mapped to their expected parsed rows.
EXPORT_CASES = {
    "6000000001,2025-07-21,soda,2025,7,21,2": (6000000001, DAY, "soda", 2025, 7, 21, 2),
    '1,2025-07-21,"kale, 250g",2025,7,21,2,extra,more': (
        1,
        DAY,
        "kale, 250g",
        2025,
        7,
        21,
        2,
    ),
    'guest,21-07-2025,"6"" sub",2025.0,+7,021,-2': (
        None,
        None,
        '6" sub',
        None,
        7,
        21,
        -2,
    ),
    " 2,2025-7-21, soda ,2147483648,7 ,,": (
        None,
        None,
        " soda ",
        None,
        None,
        None,
        None,
    ),
    '3,2025-02-30,"",1,1,1,1': (3, None, None, 1, 1, 1, 1),
    "4,2025-07-21 ,null": (4, None, "null", None, None, None, None),
    "#5,2025-07-21,  ": (None, DAY, "  ", None, None, None, None),
    "** till closed **": (None,) * 7,
    ",,,,,,": (None,) * 7,
}


@pytest.fixture
def csv_dir(tmp_path):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(["MEMBER,date,Item,y,m,d,w", "", *EXPORT_CASES, "", ""])
    )
    (input_dir / "header-only.csv").write_text("member,date,item\n")
    return str(input_dir)


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, csv_dir):
    assert collect_rows(read_purchase_csv(spark, csv_dir)) == list(
        EXPORT_CASES.values()
    )


def test_raw_lines_are_numbered_across_file_splits(spark, csv_dir):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        raw_rows = read_raw_lines(spark, csv_dir).collect()
    expected = [
        (f.name, *line)
        for f in Path(csv_dir).iterdir()
        for line in enumerate(f.read_text().splitlines(), 1)
    ]
    assert_same_rows(
        [(Path(row.file_path).name, row.line_no, row.line_text) for row in raw_rows],
        expected,
    )


@pytest.mark.parametrize("sink_format", ["parquet", "orc"])
def test_streaming_csv_read_matches_batch_read(spark, csv_dir, tmp_path, sink_format):
    job = PromotionStream(spark, str(tmp_path / "job"), sink_format=sink_format)
    result_df = job.catch_up(stream_purchase_csv(spark, csv_dir, files_per_batch=1))
    dated = (2025, 7, 21, 2, "Tuesday Special: 5% Off")
    undated = (None, None, None, None, "No Special Discount")
    assert_same_rows(
        collect_rows(result_df),
        [
            (*line[:3], *(dated if line[1] else undated))
            for line in EXPORT_CASES.values()
        ],
    )


@pytest.mark.parametrize("cluster", [False, True])
def test_load_keeps_all_rows_and_reports_rows_with_nulls(
    spark, csv_dir, tmp_path, cluster
):
    output_dir = str(tmp_path / "tables")
    loaded_df = load_purchases(
        spark, csv_dir, output_dir, taxonomy_table(spark), cluster
    )
    parsed_rows = list(EXPORT_CASES.values())
    categorised_rows = [
        (*row, "Beverages" if row[2] == "soda" else "Other", None in row)
        for row in parsed_rows
    ]
    assert_same_rows(collect_rows(loaded_df), categorised_rows)
    assert_same_rows(collect_rows(read_lines(spark, output_dir)), parsed_rows)
    assert_same_rows(
        collect_rows(read_table(spark, output_dir, "rows_with_nulls")), parsed_rows[2:]
    )


def test_publish_replaces_table_only_on_success_and_archives_previous_version(
    spark, tmp_path
):
    publish_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made up"):
        publish_table(
            spark.range(3).selectExpr("int(raise_error('made up')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3

    publish_table(spark.range(0), str(tmp_path), "numbers")

    published_df = spark.read.parquet(str(tmp_path / "numbers"))
    assert (published_df.dtypes, published_df.count()) == ([("id", "bigint")], 0)
    [archived_path] = (tmp_path / "_earlier").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_publishing_fewer_numbered_tables_leaves_no_stale_tables(spark, tmp_path):
    for n_tables in (3, 2):
        paths = publish_numbered_tables(
            [spark.range(1)] * n_tables, str(tmp_path), "part"
        )
    assert (
        paths
        == sorted(map(str, tmp_path.glob("part*")))
        == [f"{tmp_path}/part", f"{tmp_path}/part_2"]
    )


def test_interrupted_append_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    df = spark.range(0, 40, 1, 4)
    original_move = Location.move_to
    allowed_moves = Semaphore(2)

    def fail_after_two_moves(source, target):
        if not allowed_moves.acquire(blocking=False):
            raise OSError("power cut, made up for the test")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_after_two_moves)
        append_idempotent(df, str(tmp_path), "first")
    assert spark.read.parquet(str(tmp_path)).count() == 20
    for token in ("first", "first", "second"):
        append_idempotent(df, str(tmp_path), token)

    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path)).collect()
    ) == sorted([*range(40)] * 2)


def test_append_moves_files_concurrently(spark, tmp_path, monkeypatch):
    original_move = Location.move_to
    barrier = Barrier(4, timeout=30)

    def move_after_barrier(source, target):
        barrier.wait()
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_after_barrier)
    append_idempotent(spark.range(0, 40, 1, 4), str(tmp_path), "only")
    assert spark.read.parquet(str(tmp_path)).count() == 40
