"""Shared scratch storage, reliable checkpoints, size-aware broadcasts and aggregations, and concurrent actions."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_CONF = "spark.aislewise.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
MAX_CONCURRENT_ACTIONS = 8
GROUPING_TASK_ROWS = 1_000_000
# AQE coalesces shuffle partitions by compressed size, but aggregation state takes several times that in memory.
GROUPING_ADVISORY_PARTITION_BYTES = 16 << 20
# Hot keys are detected by counting rows per hash bucket. Use enough buckets that few other keys collide with them.
KEY_BUCKETS_PER_TASK = 64

DataFrameTransform = Callable[[DataFrame], DataFrame]

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_AQE_INITIAL_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_AQE_ADVISORY_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_scratch_dir_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="aislewise-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for jobs without an output directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a reliable checkpoint in the shared directory, so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` as Parquet, which is much smaller, allows column pruning and resets size estimates."""
    return ScratchTable(frame).frame


class ScratchTable:
    """A temporary Parquet table in its own scratch directory, which the caller can drop to free the space."""

    def __init__(self, frame: DataFrame) -> None:
        self._path = new_scratch_path(frame.sparkSession, "table")
        frame.write.parquet(self._path)
        self.frame = frame.sparkSession.read.schema(frame.schema).parquet(self._path)

    def drop(self) -> None:
        """Delete the table's directory. Its ``frame`` cannot be read afterwards."""
        spark = self.frame.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint_with(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate aggregate ``metrics`` over its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_by_key(
    grouped_df: DataFrame, keys: Sequence[str], n_rows: int
) -> tuple[DataFrame, int]:
    """Checkpoint and count ``grouped_df``, an aggregation of ``n_rows`` rows by ``keys``, preserving its partitioning.

    Downstream aggregations, windows and joins on the keys then need no shuffle. Checkpointing an adaptive plan loses
    its output partitioning, so this runs in a cloned session with AQE disabled. The partition count scales with
    ``n_rows``, targeting half of ``GROUPING_TASK_ROWS`` per partition, because a single task will run both the partial
    and the final phase of each downstream aggregation.
    """
    spark = grouped_df.sparkSession
    n_cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    n_tasks = max(n_cores, math.ceil(2 * n_rows / GROUPING_TASK_ROWS))
    non_adaptive_df = bind_to_session(
        clone_session(
            spark, {_AQE_ENABLED_CONF: False, _SHUFFLE_PARTITIONS_CONF: n_tasks}
        ),
        grouped_df,
    )
    # Spark optimises away the aliases from ``bind_to_session`` unless they rename, and then loses track of the keys.
    renamed_df = non_adaptive_df.sortWithinPartitions(*keys).toDF(
        *(f"_stored_{column}" for column in grouped_df.columns)
    )
    checkpointed_df, metrics = checkpoint_with(renamed_df, n=F.count("*"))
    return (
        bind_to_session(spark, checkpointed_df.toDF(*grouped_df.columns)),
        metrics["n"],
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that may be broadcast or processed by a single task."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its measured row count and size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= get_broadcast_limit(self.frame.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small, otherwise sort-merge so that Spark can handle skew."""
        return self.as_lookup(self.frame)

    def as_lookup(self, frame: DataFrame) -> DataFrame:
        """Apply the same join hint to another DataFrame known to be of similar size."""
        return frame.hint("broadcast" if self.is_small else "merge")


def measure(frame: DataFrame) -> SizedCheckpoint:
    """Checkpoint ``frame`` and record its size.

    Spark estimates an aggregate's size from its input, so it would shuffle all purchase lines before detecting that
    the per-item side of a join is tiny. Measuring first allows the join strategy to be chosen from the actual size.
    """
    row_bytes = sum(
        (
            _estimate_byte_size(frame[field.name], field.dataType)
            for field in frame.schema
        ),
        F.lit(8),
    )
    checkpointed_df, metrics = checkpoint_with(
        frame, n_rows=F.count("*"), n_bytes=F.sum(row_bytes)
    )
    return SizedCheckpoint(checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def _estimate_byte_size(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    fixed_bytes = F.lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        variable_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        variable_bytes = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_byte_size(x, kind.elementType),
        )
    elif isinstance(kind, StructType):
        variable_bytes = sum(
            (_estimate_byte_size(value[field.name], field.dataType) for field in kind),
            fixed_bytes,
        )
    else:
        return fixed_bytes
    return fixed_bytes + F.coalesce(variable_bytes, F.lit(0))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def spread(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of a step that is expensive for its input size."""
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def aggregate_in_bounded_tasks(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    prepare: DataFrameTransform = lambda df: df,
    summarise: DataFrameTransform = lambda df: df,
) -> DataFrame:
    """Compute ``aggregates`` per key, limiting each task to about ``GROUPING_TASK_ROWS`` groups.

    ``prepare`` may add columns before the aggregation, and ``summarise`` may reduce the result before it is stored.

    A task keeps an aggregation buffer per group, so with a fixed partition count its memory grows with the input.
    Large inputs are therefore aggregated in a cloned session with enough partitions, and the result is checkpointed.
    Map-side partial aggregation is used if every input partition is small enough. A Parquet row group cannot be
    split and may exceed that limit, in which case rows are shuffled first. Hot keys are still partially aggregated:
    shuffling their rows would overload one task, and they need few buffers.
    """

    def aggregate_by_key(prepared_df: DataFrame) -> DataFrame:
        return prepared_df.groupBy(*keys).agg(*aggregates)

    spark = df.sparkSession
    partition_sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    n_tasks = math.ceil(sum(partition_sizes) / GROUPING_TASK_ROWS)
    if n_tasks <= 1:
        return summarise(aggregate_by_key(prepare(df)))
    n_tasks = max(
        n_tasks,
        get_shuffle_partitions(spark),
        int(spark.conf.get(_AQE_INITIAL_PARTITIONS_CONF, None) or 0),
    )
    advisory_bytes = min(
        get_conf_bytes(spark, _AQE_ADVISORY_SIZE_CONF),
        GROUPING_ADVISORY_PARTITION_BYTES,
    )
    changes = {
        _SHUFFLE_PARTITIONS_CONF: n_tasks,
        _AQE_INITIAL_PARTITIONS_CONF: n_tasks,
        _AQE_ADVISORY_SIZE_CONF: advisory_bytes,
    }
    df = bind_to_session(clone_session(spark, changes), df)
    if max(partition_sizes) <= GROUPING_TASK_ROWS:
        grouped_df = aggregate_by_key(prepare(df))
    else:
        is_hot = _has_hot_key(df, keys, n_tasks * KEY_BUCKETS_PER_TASK)
        grouped_df = aggregate_by_key(spread(prepare(df.filter(~is_hot)), *keys)).union(
            aggregate_by_key(prepare(df.filter(is_hot)))
        )
    return bind_to_session(spark, checkpoint(summarise(grouped_df)))


def _has_hot_key(df: DataFrame, keys: Sequence[str], n_buckets: int) -> Column:
    """Return a predicate for rows whose key hashes to a bucket with more than half of ``GROUPING_TASK_ROWS`` rows."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    hot_buckets = (
        df.groupBy(bucket)
        .count()
        .filter(F.col("count") > GROUPING_TASK_ROWS // 2)
        .collect()
    )
    return (
        bucket.isin([bucket_id for bucket_id, _ in hot_buckets])
        if hot_buckets
        else F.lit(False)
    )


def clone_session(spark: SparkSession, changes: Mapping[str, int]) -> SparkSession:
    """Create a session with the configuration of ``spark``, overridden by ``changes``. ``spark`` is not modified."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in changes.items():
        session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Return ``frame`` as a DataFrame bound to the session ``spark``."""
    # A union inherits the session of its left operand.
    return (
        spark.range(1)
        .select(*(F.lit(None).alias(column) for column in frame.columns))
        .limit(0)
        .union(frame)
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Read a size setting such as ``64m`` and return it in bytes."""
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
