"""Helpers for comparing Spark results with DuckDB and for building small inputs."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from aislewise.execution import run_concurrently
from aislewise.session import build_session
from aislewise.sources.tables import create_local_table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_test_session() -> SparkSession:
    """Create a local SparkSession with the UI disabled and the log level set to ERROR."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # On small test tables, planning and compilation cost more than execution, and most plans repeat.
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def check_each(
    spark: SparkSession, names: Iterable[str], check: Callable[[str], None]
) -> None:
    """Run ``check`` concurrently for each name and report all failures together."""

    def run_check(name: str) -> str | None:
        try:
            check(name)
        except Exception as error:
            return f"{name}: {type(error).__name__}: {str(error)[:1500]}"
        return None

    failures = [
        message
        for message in run_concurrently(
            spark, *(partial(run_check, name) for name in names)
        )
        if message
    ]
    assert not failures, "\n".join(failures)


def get_data_dir(scale: str) -> str:
    """Return the directory of sample tables for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} is not {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    relation = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        (name, _spark_type(str(dtype)))
        for name, dtype in zip(relation.columns, relation.types)
    ]
    assert df.dtypes == expected_types, f"{df.dtypes} is not {expected_types}"
    assert_same_rows(collect_rows(df), relation.fetchall())


def make_lines_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Purchase lines from ``(member_id, purchase_date, item)`` tuples."""
    return create_local_table(
        spark, rows, "member_id bigint, purchase_date date, item string"
    )


def _spark_type(dtype: str) -> str:
    return (
        f"array<{_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        )
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
