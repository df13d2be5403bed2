"""File system operations used by the writers, for any storage that Spark supports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A ``pathlib``-style file or directory path backed by the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[Location]:
        """List this directory's entries sorted by name, excluding those that Spark treats as hidden."""
        fs, path = self._resolve()
        names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if self.exists()
            else []
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def n_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if target.exists() or not fs.rename(source, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to a new Parquet directory, with the ``_SUCCESS`` marker that ``is_complete`` checks for."""
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(self.path)

    def is_complete(self) -> bool:
        return (self / "_SUCCESS").exists()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
