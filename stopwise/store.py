"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no MERGE and cannot be safely overwritten while it is being read. Every write
therefore goes to a new directory, and a small numbered JSON version file, written last, lists the
directories of each table. If a job fails midway, the previous version remains current.

    <store>/_versions/0000000007.json
    <store>/<table>/<version>-<id>/[part=<value>/]*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from stopwise.files import Location, write_partitioned
from stopwise.schemas import DECLARED_TABLES, to_ddl
from stopwise.session import submit_in_background

# Values of a table's partition expression (`filed_by`), as strings. None selects all partitions.
PartitionValues = Collection[str] | None
# A DataFrame, or a callable that returns one and is invoked in the background.
DataFrameSource = DataFrame | Callable[[], DataFrame]


class CommitConflictError(RuntimeError):
    """Another job committed to the store first. Retry the job."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema and data directories, each mapped to its partition value, if any."""

    columns: Mapping[str, str]
    folders: Mapping[str, str | None] = field(default_factory=dict)
    filed_by: str | None = None

    @classmethod
    def empty(cls, name: str) -> TableMetadata:
        table = DECLARED_TABLES.get(name)
        return cls(table.stored_columns, {}, table.filed_by) if table else cls({})

    def of(self, partitions: PartitionValues) -> list[str]:
        """Return the directories that may contain rows of the given partitions."""
        return [
            f
            for f, value in self.folders.items()
            if None in (partitions, value) or value in partitions
        ]


class StoreVersion:
    """A point-in-time view of a store's tables, isolated from later commits."""

    def __init__(self, store: Store, number: int, tables: Mapping[str, TableMetadata]):
        self.store = store
        self.number = number
        self.tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def contents(self, name: str) -> TableMetadata:
        return self.tables.get(name) or TableMetadata.empty(name)

    def has_files(self, name: str) -> bool:
        return bool(self.contents(name).folders)

    def parts(self, name: str) -> set[str]:
        """Return the table's existing partition values."""
        return set(self.contents(name).folders.values()) - {None}

    def part(self, name: str) -> Column:
        """Return the table's partition expression as a string column."""
        return expr(self.contents(name).filed_by or "NULL").cast("string")

    def parts_shared_with(self, name: str, df: DataFrame) -> set[str]:
        """Return the table's existing partition values that also occur in `df`."""
        existing = self.parts(name)
        incoming = df.select(self.part(name)).distinct()
        return existing and existing & {row[0] for row in incoming.collect()}

    def read(self, name: str, partitions: PartitionValues = None) -> DataFrame:
        """Read a table, optionally pruned to `partitions`. A declared table is initially empty."""
        metadata = self.contents(name)
        spark = self.store.spark
        if not metadata.columns:
            raise KeyError(f"{self.store.location} has no table {name!r}")
        if paths := [self.store.path_of(folder) for folder in metadata.of(partitions)]:
            return spark.read.schema(to_ddl(metadata.columns)).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in metadata.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def create_views(self) -> None:
        """Register every table in this version as a temporary view for Spark SQL."""
        for name in {*DECLARED_TABLES, *self.tables}:
            self[name].createOrReplaceTempView(name)


class Transaction(StoreVersion):
    """The uncommitted version that follows `before`.

    Writes run concurrently in the background. Reading a table blocks until any pending write to it
    completes, and returns the updated rows.
    """

    def __init__(self, before: StoreVersion):
        super().__init__(before.store, before.number + 1, before.tables)
        self.before = before
        self.writes: dict[str, Future[TableMetadata]] = {}

    def contents(self, name: str) -> TableMetadata:
        return (
            self.writes[name].result()
            if name in self.writes
            else self.before.contents(name)
        )

    def append(self, name: str, source: DataFrameSource) -> None:
        """Append rows to a table."""
        self._update(name, lambda current: self._write(name, source, current))

    def replace(
        self, name: str, source: DataFrameSource, partitions: PartitionValues = None
    ) -> None:
        """Overwrite the rows that `read(name, partitions)` returns, by default the whole table."""

        def overwrite(current: TableMetadata) -> TableMetadata:
            replaced = set(current.of(partitions))
            retained = {
                f: value for f, value in current.folders.items() if f not in replaced
            }
            return self._write(name, source, replace(current, folders=retained))

        self._update(name, overwrite)

    def replace_several(
        self, names: Sequence[str], df: DataFrame, table: Column
    ) -> None:
        """Overwrite several tables in one pass over `df`, routing each row by the `table` column.

        `df` must have the columns of every declared table in `names`, with the declared types.
        """
        folder = self._new_folder(names[0])
        table_dirs = write_partitioned(
            df, table, self.store.location / folder, _get_sort_columns(names[0])
        )
        for name in names:
            columns = (
                DECLARED_TABLES[name].stored_columns
                if name in DECLARED_TABLES
                else dict(df.dtypes)
            )
            folders = (
                {f"{folder}/{table_dirs[name]}": None} if name in table_dirs else {}
            )
            self._set(
                name, TableMetadata(columns, folders, self.contents(name).filed_by)
            )

    def reset(self, name: str, *paths: str, filed_by: str | None = None) -> None:
        """Truncate a declared table, or point it at existing Parquet files without copying them."""
        table = DECLARED_TABLES[name]
        folders = {str(Location(self.store.spark, p)): None for p in paths}
        self._set(
            name,
            TableMetadata(table.stored_columns, folders, filed_by or table.filed_by),
        )

    def commit(self) -> None:
        """Wait for all writes and publish them. Raise if one failed or another job committed first."""
        wait(self.writes.values())
        if written := {name: future.result() for name, future in self.writes.items()}:
            tables = {**self.before.tables, **written}
            temp_file = self.store.location / f"_versions/{uuid.uuid4().hex}.draft"
            temp_file.write_text(
                json.dumps({name: asdict(t) for name, t in tables.items()}, indent=1)
            )
            try:
                temp_file.rename(self.store.version_file(self.number))
            except FileExistsError:
                raise CommitConflictError(
                    f"another job wrote version {self.number} first"
                ) from None

    def _set(self, name: str, metadata: TableMetadata) -> None:
        if name in self.writes:
            self.writes[name].result()
        self.writes[name] = Future()
        self.writes[name].set_result(metadata)

    def _update(
        self, name: str, update_fn: Callable[[TableMetadata], TableMetadata]
    ) -> None:
        previous_write = self.writes.get(name)
        self.writes[name] = submit_in_background(
            self.store.spark,
            lambda: update_fn(
                previous_write.result()
                if previous_write
                else self.before.contents(name)
            ),
        )

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, source: DataFrameSource, base_metadata: TableMetadata
    ) -> TableMetadata:
        df = source if isinstance(source, DataFrame) else source()
        columns = (
            DECLARED_TABLES[name].stored_columns
            if name in DECLARED_TABLES
            else dict(df.dtypes)
        )
        df = df.selectExpr(
            *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in columns.items())
        )
        folder = self._new_folder(name)
        sort_cols = _get_sort_columns(name)
        target = self.store.location / folder
        if base_metadata.filed_by:
            partition_dirs = write_partitioned(
                df, expr(base_metadata.filed_by), target, sort_cols
            )
            new_folders = {
                f"{folder}/{subdir}": value for value, subdir in partition_dirs.items()
            }
        else:
            (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.parquet(
                str(target)
            )
            new_folders = {folder: None}
        return TableMetadata(
            columns, {**base_metadata.folders, **new_folders}, base_metadata.filed_by
        )


def _get_sort_columns(name: str) -> tuple[str, ...]:
    return DECLARED_TABLES[name].sorted_by if name in DECLARED_TABLES else ()


class Store:
    """The tables under one root directory. Read with `store["trips"]`, write with `store.change()`."""

    def __init__(self, spark: SparkSession, location: str | PathLike | Location):
        self.spark = spark
        self.location = Location(spark, location)
        self._latest = StoreVersion(self, 0, {})

    def __getitem__(self, name: str) -> DataFrame:
        return self.current()[name]

    def path_of(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.location}/{folder}"

    def version_file(self, number: int) -> Location:
        return self.location / f"_versions/{number:010d}.json"

    def current(self) -> StoreVersion:
        """Return the latest committed version. Use it for consistent reads across tables."""
        number = self._latest.number
        if not self.version_file(number).exists():
            file_names = (self.location / "_versions").names()
            number = max(
                (int(name[:-5]) for name in file_names if name.endswith(".json")),
                default=0,
            )
        while self.version_file(number + 1).exists():
            number += 1
        if number != self._latest.number:
            raw_metadata = (
                json.loads(self.version_file(number).read_text()) if number else {}
            )
            self._latest = StoreVersion(
                self, number, {n: TableMetadata(**t) for n, t in raw_metadata.items()}
            )
        return self._latest

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is committed on error."""
        txn = Transaction(self.current())
        try:
            yield txn
        finally:
            wait(txn.writes.values())
        txn.commit()
