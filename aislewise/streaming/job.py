"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aislewise.sources.folders import Location
from aislewise.sources.sinks import append_idempotent
from aislewise.sources.tables import create_local_table


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.checkpoint = self.folder / "checkpoint"

    def start(self, feed_df: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Start or resume the query without blocking. With ``available_now``, stop once available data is processed."""
        writer = self._writer(feed_df).option(
            "checkpointLocation", self.checkpoint.path
        )
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return ``result()``."""
        self.start(feed_df, available_now=True).awaitTermination()
        return self.result()

    def has_run(self) -> bool:
        """Return whether any batch has been committed."""
        return bool((self.checkpoint / "commits").children())

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output table."""

    @abstractmethod
    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, fully configured except for the checkpoint location and trigger."""


def append_batch(batch_df: DataFrame, table_path: Location, batch_id: int) -> None:
    """Append a batch to a plain Parquet table exactly once, even on replay. Must be called from ``foreachBatch``."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("append_batch must be called by a running streaming query")
    append_idempotent(batch_df, table_path.path, f"{query_id}/{batch_id}")


def read_appended(table_path: Location, schema: str) -> DataFrame:
    """Read a table that a stream appends to. Return an empty DataFrame if no batch has been written yet."""
    if not table_path.exists():
        return create_local_table(table_path.spark, [], schema)
    return table_path.spark.read.schema(schema).parquet(table_path.path)
