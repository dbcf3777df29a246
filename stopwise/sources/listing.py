"""Distributed directory listing, so that no single process holds every file name in memory."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from stopwise.files import Location
from stopwise.sinks.whole_files import SharedFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Directory entries have a null size.
_ENTRY_SCHEMA = pa.schema(
    {"place": pa.string(), "size": pa.int64(), "modified_ms": pa.int64()}
)
_ROOT_ENTRY = "", None, None
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: Location, depth: int) -> DataFrame:
    """List each file's relative path (`place`), `size` and `modified_ms`, including empty files.

    Subdirectories down to `depth` are distributed across tasks. Names that Spark's readers treat as
    hidden are skipped. File systems only accessible through Hadoop are listed on the driver instead.
    """
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    if not SharedFolder.reaches(str(folder)):
        return spark.createDataFrame(
            list(_expand_directories(folder, [_ROOT_ENTRY], deep=True)), schema
        )
    list_entries = partial(_list_entry_batches, folder=str(folder))
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS place", "bigint(NULL) AS size", "bigint(NULL) AS modified_ms"
    )
    for _ in range(depth):
        entries = entries.mapInArrow(partial(list_entries, deep=False), schema)
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "place")
    return entries.mapInArrow(partial(list_entries, deep=True), schema)


def _list_entry_batches(
    batches: Iterator[pa.RecordBatch], folder: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    input_entries = (
        tuple(entry.values()) for batch in batches for entry in batch.to_pylist()
    )
    entries = _expand_directories(SharedFolder(folder), input_entries, deep)
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_ENTRY_SCHEMA))
        )


def _expand_directories(
    root: SharedFolder | Location, entries: Iterable[tuple], deep: bool
) -> Iterator[tuple]:
    """Yield the entries with each directory replaced by its children, recursively if `deep`."""
    for relative_path, size, modified_ms in entries:
        if size is not None:
            yield relative_path, size, modified_ms
            continue
        visible = (
            entry for entry in root.entries(relative_path) if not _is_hidden(entry[0])
        )
        children = (
            (f"{relative_path}/{name}", *metadata) for name, *metadata in visible
        )
        yield from _expand_directories(root, children, deep) if deep else children


def _is_hidden(name: str) -> bool:
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )
