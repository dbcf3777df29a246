"""Path utilities for Hadoop-compatible file systems, and partitioned Parquet writes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession

_PARTITION_COLUMN = "part"


class Location:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.file_system.makeQualified(hadoop_path)
        self._text = self.path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.path)
        )

    def entries(self, subpath: str) -> Iterator[tuple[str, int | None, int | None]]:
        """Yield (name, size, modification time) for each entry in `subpath`, such as "/a/b"."""
        for entry in self.file_system.listStatus(
            Location(self._spark, f"{self}{subpath}").path
        ):
            if entry.isDirectory():
                yield entry.getPath().getName(), None, None
            else:
                yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime()

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. An existing file is never overwritten."""
        stream = self.file_system.create(self.path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.path)
        return self

    def rename(self, target: Location) -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        if target.exists() or not self.file_system.rename(self.path, target.path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot rename {self} to {target}")


def write_partitioned(
    df: DataFrame,
    partition_expr: Column,
    folder: Location,
    sort_columns: Sequence[str] = (),
) -> dict[str, str]:
    """Write a new Parquet folder partitioned by `partition_expr`, files sorted by `sort_columns`.

    Returns a mapping from partition value to subfolder name. Each partition contains all columns
    and can be read on its own. Partition values must be low-cardinality and path-safe, such as
    dates, numbers or table names.
    """
    sorted_df = df.withColumn(_PARTITION_COLUMN, partition_expr).sortWithinPartitions(
        _PARTITION_COLUMN, *sort_columns
    )
    sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(str(folder))
    prefix = f"{_PARTITION_COLUMN}="
    return {
        name.removeprefix(prefix): name
        for name in folder.names()
        if name.startswith(prefix)
    }
