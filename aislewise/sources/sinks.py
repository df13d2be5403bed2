"""Writers for plain Parquet tables. They never delete files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.execution import run_concurrently
from aislewise.sources.folders import Location


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>``, replacing any existing table, and read it back.

    Data is written to a staging directory and renamed into place, so a failed write leaves the existing table
    untouched. The replaced table is archived under ``<output_dir>/_earlier``. An empty result keeps its schema.
    """
    spark = df.sparkSession
    root = Location(spark, output_dir)
    run_id = _make_unique_name(name)
    staging_path = root / "_drafts" / run_id
    table_path = root / name
    staging_path.write(df)
    if table_path.exists():
        table_path.move_to(root / "_earlier" / run_id)
    staging_path.move_to(table_path)
    return spark.read.schema(df.schema).parquet(table_path.path)


def publish_numbered_tables(
    tables: Iterable[DataFrame], output_dir: str, name: str
) -> list[str]:
    """Publish tables as ``<name>``, ``<name>_2``, ``<name>_3`` and so on, and return their paths.

    Stale higher-numbered tables from a previous run are archived under ``<output_dir>/_earlier``.
    """
    paths = []
    for number, df in enumerate(tables, 1):
        table_name = name if number == 1 else f"{name}_{number}"
        publish_table(df, output_dir, table_name)
        paths.append(f"{output_dir}/{table_name}")
    root = Location(SparkSession.active(), output_dir)
    number = len(paths) + 1
    while (stale_path := root / f"{name}_{number}").exists():
        stale_path.move_to(root / "_earlier" / _make_unique_name(stale_path.name))
        number += 1
    return paths


def append_idempotent(df: DataFrame, table_path: str, idempotency_key: str) -> None:
    """Append ``df`` to a Parquet directory exactly once per ``idempotency_key``, even if the call is retried.

    Spark's streaming file sink keeps a metadata log that hides any file it did not write, so it cannot append
    to an existing table. This function writes to a hidden staging directory and then moves the files into the
    table. A retry reuses the completed write and moves only the remaining files.
    """
    target = Location(df.sparkSession, table_path)
    attempts_dir = target / "_appends" / idempotency_key
    staging_path = next(
        (attempt for attempt in attempts_dir.children() if attempt.is_complete()), None
    )
    if staging_path is None:
        staging_path = attempts_dir / uuid.uuid4().hex
        staging_path.write(df)
    # On object stores a rename is a copy, so moving the files sequentially would take longer than the write.
    run_concurrently(
        df.sparkSession,
        *(
            partial(part.move_to, target / part.name)
            for part in staging_path.children()
        ),
    )


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
