"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession

from stopwise.files import Location, write_partitioned
from stopwise.session import run_concurrently

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoints: WeakSet[DataFrame] = WeakSet()
_to_release: ContextVar[list[DataFrame] | None] = ContextVar("to_release", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        local_dir = Location(spark, f"file:{tempfile.mkdtemp(prefix='stopwise-')}")
        local_dir.file_system.deleteOnExit(local_dir.path)
        checkpoint_dir = str(local_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_temp_dir(spark: SparkSession) -> Location:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    temp_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/stopwise-{uuid.uuid4().hex}"
    ).make_folder()
    temp_dir.file_system.deleteOnExit(temp_dir.path)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _checkpoints.add(checkpointed_df)
    if (scope := _to_release.get()) is not None:
        scope.append(checkpointed_df)
    return checkpointed_df


def release_checkpoint(rows: DataFrame) -> None:
    """Delete the checkpoint files written by `materialize`. `rows` must not be read afterwards."""
    if rows in _checkpoints:
        _checkpoints.discard(rows)
        checkpoint_path = (
            rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )
        location = Location(rows.sparkSession, checkpoint_path)
        location.file_system.delete(location.path, True)


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """Release the block's checkpoints on exit, so they do not accumulate across repeated runs."""
    scope: list[DataFrame] = []
    token = _to_release.set(scope)
    try:
        yield
    finally:
        _to_release.reset(token)
        for df in scope:
            release_checkpoint(df)


def materialize_all(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    actions = (partial(materialize, df) for df in dfs.values())
    return dict(zip(dfs, run_concurrently(spark, actions)))


@dataclass(frozen=True)
class StagedPartitions:
    """Staged data partitioned by value. `partitions[value]` reads a single partition."""

    like: DataFrame
    folders: Mapping[str, str]

    @property
    def values(self) -> list[str]:
        return list(self.folders)

    def __getitem__(self, value: str) -> DataFrame:
        return self._read([self.folders[value]] if value in self.folders else [])

    def whole(self) -> DataFrame:
        return self._read(list(self.folders.values()))

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.like.sparkSession.read.schema(self.like.schema)
        return reader.parquet(*paths) if paths else self.like.limit(0)


class StagingArea:
    """Temporary Parquet storage for data that a job reads repeatedly, one subset at a time.

    The staging directory is created on entering the `with` block and deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> StagingArea:
        self.folder = create_temp_dir(self._spark)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.folder.file_system.delete(self.folder.path, True)
        self.folder.file_system.cancelDeleteOnExit(self.folder.path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame backed by the staged files."""
        output_dir = str(self.folder / uuid.uuid4().hex)
        rows.write.parquet(output_dir)
        return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)

    def split(self, rows: DataFrame, partition_col: Column) -> StagedPartitions:
        """Write `rows` partitioned by `partition_col`, so each partition can be read separately."""
        output_dir = self.folder / uuid.uuid4().hex
        dir_names = write_partitioned(rows, partition_col, output_dir)
        return StagedPartitions(
            rows, {value: f"{output_dir}/{name}" for value, name in dir_names.items()}
        )
