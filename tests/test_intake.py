"""Tests for importing, cleaning and analysing CSV exports. All records, including malformed ones, are synthetic."""

import re
import unicodedata
from collections import Counter
from datetime import date, datetime

import pytest

from aislewise import cli
from aislewise.plans import preparation, preparation_sql
from aislewise.plans.full_analysis import run_full_analysis
from aislewise.sources.csv_files import HEADER, CsvLayout, read_purchase_csv
from aislewise.sources.tables import read_lines, read_table
from tests.awkward_tables import write_tables
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    check_each,
    connect_duckdb,
    fetch_rows,
    collect_rows,
)

DAY = date(2025, 3, 4)
CSV_CASES_BY_HEADER = {
    'note,"ITEMDESCRIPTION",date,Member_Number,Date': {
        '"a,b"," tea, green",04-03-2025,+7,never': (7, DAY, " tea, green", None),
        ',"6"" sub",2025/03/04,-8': (-8, DAY, '6" sub', None),
        ",tea,2025-03-04,7.0": (None, DAY, "tea", "bad_member"),
        ",tea,30-02-2025,9223372036854775808": (None, None, "tea", "bad_member"),
        ",,4-3-2025,7": (7, None, None, "bad_date"),
        ",tea,01-01-0000,7": (7, None, "tea", "bad_date"),
        ',"",2025-03-04,7': (7, DAY, None, "missing_value"),
        "** closed **": (None, None, None, "missing_value"),
    },
    "Member_number,Day,itemDescription": {
        "7,2025-03-04,tea": (7, None, "tea", "bad_header")
    },
}


@pytest.fixture
def csv_dir(tmp_path):
    (tmp_path / "csv").mkdir()
    for file_id, (header, lines) in enumerate(CSV_CASES_BY_HEADER.items()):
        (tmp_path / "csv" / f"{file_id}.csv").write_text(
            "\n".join([header, "", *lines])
        )
    return str(tmp_path / "csv")


def test_import_parses_each_file_using_its_own_header(spark, tmp_path):
    raw_rows = [
        (file_id, line_no, text)
        for file_id, header in enumerate(CSV_CASES_BY_HEADER)
        for line_no, text in enumerate([header, *CSV_CASES_BY_HEADER[header]], 1)
    ]
    data_dir = write_tables(
        tmp_path, {"purchase_csv": [*raw_rows, (9, 2, "7,2025-03-04,tea")]}
    )
    result_df = preparation.import_purchase_exports(spark, data_dir)
    expected = [
        row for cases in CSV_CASES_BY_HEADER.values() for row in cases.values()
    ] + [(None, None, None, "bad_header")]
    assert [
        row[2:] for row in collect_rows(result_df.orderBy("file_id", "line_no"))
    ] == expected
    assert_matches_sql(result_df, data_dir, preparation_sql.IMPORTED_EXPORTS)


def test_import_writes_valid_lines_and_quarantines_invalid_lines(
    spark, csv_dir, tmp_path, capsys
):
    cli.main(
        [
            "import",
            "--csv",
            csv_dir,
            "--output",
            str(tmp_path),
            "--date-format",
            "dd-MM-yyyy",
        ]
    )
    assert capsys.readouterr().out.splitlines()[0] == "imported: 1"
    assert collect_rows(read_lines(spark, str(tmp_path))) == [
        (7, DAY, " tea, green", 2025, 3, 4, 3)
    ]
    [row] = (
        read_table(spark, str(tmp_path), "quarantine")
        .filter("file_path LIKE '%0.csv' AND line_no = 4")
        .collect()
    )
    assert (row.line_text, row.problem) == (',"6"" sub",2025/03/04,-8', "bad_date")


def test_reads_csv_with_reordered_columns_and_custom_date_format(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        ",".join(reversed(HEADER)) + "\n3,4,3,2025,tea,4 Mar 2025,7\n"
    )
    lines_df = read_purchase_csv(
        spark, str(tmp_path), CsvLayout(by_header=True, date_formats=["d MMM yyyy"])
    )
    assert collect_rows(lines_df) == [(7, DAY, "tea", 2025, 3, 4, 3)]


def test_cleaning_returns_expected_rows_and_is_idempotent(spark, tmp_path):
    def make_line(item, member_id=1):
        return member_id, DAY, item, 25, 4, 3, 1

    history = [
        *map(make_line, ["Oat Milk", "oat\xa0 milk", "ｏat milk ", "\xa0", "b", "B"]),
        make_line("ｏat milk ", None),
    ]
    feed = [
        (file_id, datetime(2026, 1, day), *make_line("oat\xa0 milk"))
        for file_id, day in ((5, 1), (2, 2))
    ]
    data_dir = write_tables(
        tmp_path, {"purchase_lines": history, "purchase_feed": feed}
    )
    work_dir = str(tmp_path / "out")

    for _ in range(2):
        cleaned_df = preparation.clean_purchase_history(spark, data_dir, work_dir)

    assert Counter(collect_rows(read_lines(spark, work_dir))) == {
        (1, DAY, "oat\xa0 milk", 2025, 3, 4, 3): 4,
        (1, DAY, "B", 2025, 3, 4, 3): 2,
    }
    assert Counter(row.source for row in cleaned_df.collect()) == {
        "history": 5,
        "feed": 1,
    }
    rejected_df = read_table(spark, work_dir, "set_aside").select("reason", "file_id")
    assert sorted(collect_rows(rejected_df)) == [
        ("blank_name", None),
        ("missing_value", None),
        ("resent_file", 2),
    ]


def test_cleaning_matches_reference_on_sample_tables(spark, sample_dir):
    def normalize_name(name):
        return re.sub(
            r"\s+", " ", unicodedata.normalize("NFKC", name).lower(), flags=re.ASCII
        ).strip(" ")

    union_sql = f"""SELECT 'history', member_id, purchase_date, item FROM purchase_lines UNION ALL
        SELECT 'feed', member_id, purchase_date, item FROM purchase_feed
        ANTI JOIN ({preparation_sql.RESENT_FILES}) USING (file_id)"""
    rows = [
        row
        for row in fetch_rows(sample_dir, union_sql)
        if None not in row and normalize_name(row[3])
    ]
    counts = Counter(row[3] for row in rows)
    canonical_names = {
        normalize_name(name): name
        for name in sorted(counts, key=lambda name: (-counts[name], name), reverse=True)
    }
    expected = [
        (
            source,
            member_id,
            day,
            canonical_names[normalize_name(name)],
            name,
            day.year,
            day.month,
            day.day,
            day.isoweekday() % 7 + 1,
        )
        for source, member_id, day, name in rows
    ]
    assert_same_rows(
        collect_rows(preparation.clean_purchase_history(spark, sample_dir)), expected
    )


def test_full_analysis_tables_match_reference_sql(spark, awkward_dir, tmp_path):
    # A CSV export cannot distinguish an empty item name from null.
    export_sql = f"SELECT * REPLACE (nullif(item, '') AS item) FROM '{awkward_dir}/purchase_lines.parquet'"
    connect_duckdb(awkward_dir).sql(export_sql).write_csv(str(tmp_path / "export.csv"))
    input_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("category_rules", "cart_requests", "store_sections")
    ]

    summary_df = run_full_analysis(
        spark, str(tmp_path / "export.csv"), str(tmp_path), *input_dfs, wide_matrix=True
    )

    def check_table(name):
        output_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(
            output_df,
            awkward_dir,
            f"WITH purchase_lines AS ({export_sql}) FROM ({STATEMENTS[name]})",
        )
        assert output_df.count() == row_counts[name]

    row_counts = dict(collect_rows(summary_df))
    check_each(spark, row_counts, check_table)
    assert (
        len(row_counts) == 18
        and spark.read.parquet(str(tmp_path / "season_item_matrix")).count() == 4
    )
