"""Helpers for running kernels as Arrow UDFs with bounded memory."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from aislewise.llm.kernels.ragged import slices_by_size

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
BLOCK_SIZE = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def apply_kernel(
    kernel: Kernel, column: Column | str, result_type: str, block_size: int = BLOCK_SIZE
) -> Column:
    """Apply ``kernel`` to a column in slices of about ``block_size`` bytes or list elements."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        results = [
            kernel(block).cast(arrow_type)
            for block in slices_by_size(batch, block_size)
        ]
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Kernels are pure. The nondeterministic flag only stops the optimizer from re-evaluating the UDF per reference.
    return F.arrow_udf(apply_in_slices, spark_type).asNondeterministic()(column)


def sanitize_text(text_col: str = "text") -> Column:
    """Prepare a text column for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
