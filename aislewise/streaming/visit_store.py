"""Storage for the lines of past visits, partitioned by purchase date so that a batch reads only the affected days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_KEYS
from aislewise.execution import get_shuffle_partitions
from aislewise.sources.folders import Location
from aislewise.sources.tables import create_local_table

_SCHEMA = "member_id bigint, purchase_date date, item string, batch bigint"


@dataclass(frozen=True)
class VisitStore:
    """An append-only Parquet table partitioned by day.

    Readers ignore duplicate lines, so a batch that is replayed after a crash can safely append its lines again
    without rewriting any data.
    """

    location: Location

    def add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Append one batch's lines. Range partitioning by visit limits the file count and spreads skewed days over tasks."""
        repartitioned_df = lines_df.select(*VISIT_KEYS, "item").repartitionByRange(
            get_shuffle_partitions(lines_df.sparkSession), *reversed(VISIT_KEYS)
        )
        output_df = repartitioned_df.distinct().withColumns(
            {"batch": F.lit(batch_id).cast("long"), "day": _day_partition()}
        )
        writer = output_df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy("day").parquet(self.location.path)

    def read(self) -> DataFrame:
        """Read all lines. The result may contain duplicates."""
        return self._lines([self.location] if self.location.exists() else []).drop(
            "batch", "day"
        )

    def days_of(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Read the lines for the days present in ``batch_df``, keeping those with a batch ID less than ``before``."""
        partitions = self.location.children()
        affected_partition_names = (
            {
                f"day={day}"
                for (day,) in batch_df.select(_day_partition()).distinct().collect()
            }
            if partitions
            else set()
        )
        lines_df = self._lines(
            [
                partition
                for partition in partitions
                if partition.name in affected_partition_names
            ]
        )
        return lines_df.filter(F.col("batch") < before).drop("batch")

    def _lines(self, directories: list[Location]) -> DataFrame:
        spark = self.location.spark
        if not directories:
            return create_local_table(spark, [], _SCHEMA)
        return spark.read.schema(_SCHEMA).parquet(
            *(directory.path for directory in directories)
        )


def _day_partition() -> Column:
    return F.coalesce(F.col("purchase_date").cast("string"), F.lit("undated"))
