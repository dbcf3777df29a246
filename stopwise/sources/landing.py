"""Readers for the landing zones where a downloader writes schedule archives and realtime snapshots.

    <archives>/authority=<name>/feed_seq=<number>/<archive name>.zip
    <snapshots>/poll=<epoch ms>/authority=<name>/endpoint=<name>/<fetch time in epoch ms>.pb

Landed files are immutable. Each poll directory should be published atomically with a rename.
A zero-byte file is treated like any other failed download. A manifest (a CSV file with a header)
provides the metadata that is not encoded in the paths.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_extract,
    replace,
    substring_index,
    timestamp_add,
    try_url_decode,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from stopwise.files import Location
from stopwise.functions.times import from_epoch
from stopwise.operators.keyed import broadcast_if_small, union_all
from stopwise.schemas import LONG, STRING, to_ddl
from stopwise.scratch import materialize
from stopwise.sources.dataset import INPUT_COLUMNS
from stopwise.sources.listing import list_files
from stopwise.store import Store

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ARCHIVE_LAYOUT = "*.zip", {"authority": STRING, "feed_seq": LONG}
_SNAPSHOT_LAYOUT = "*.pb", {"poll": LONG, "authority": STRING, "endpoint": STRING}
_NAMED_DELIVERIES = 1000


@dataclass(frozen=True)
class LandingZone:
    """A landing directory used as a streaming source.

    `arrivals` triggers a micro-batch when files land, but like any file scan it skips empty files.
    Each batch therefore gets its rows from `read`, which returns those a store has not ingested.
    """

    arrivals: DataFrame
    read: Callable[[Store], DataFrame]


def landed_archives(
    spark: SparkSession,
    folder: str,
    manifest: str,
    stream: bool = False,
    new_to: Store | None = None,
) -> DataFrame | LandingZone:
    """Read landed zip files as `schedule_archives` rows, or return a `LandingZone` if `stream`.

    The manifest has the columns authority, archive_name and agency_id. Archives already loaded
    into the `new_to` store are skipped.
    """
    if stream:
        read = partial(landed_archives, spark, folder, manifest, False)
        return LandingZone(
            _scan_binary_files(spark.readStream, str(folder), *_ARCHIVE_LAYOUT), read
        )
    listing = _list_partitioned_files(spark, folder, *_ARCHIVE_LAYOUT, depth=2)
    if new_to:
        listing = listing.join(new_to["loaded_archives"], "feed_seq", "left_anti")
    files = _files(listing, folder, *_ARCHIVE_LAYOUT)
    archives = files.withColumns(
        {"archive_name": col("name"), "fetched_at": _epoch_ms_to_utc("landed_ms")}
    )
    enriched = _join_manifest(
        archives, manifest, ["authority", "archive_name"], ["agency_id"]
    )
    return enriched.select(*INPUT_COLUMNS["schedule_archives"])


def landed_snapshots(
    spark: SparkSession,
    folder: str,
    manifest: str,
    stream: bool = False,
    new_to: Store | None = None,
) -> DataFrame | LandingZone:
    """Read landed snapshot files as `rt_snapshots` rows, or return a `LandingZone` if `stream`.

    The manifest has the columns authority, endpoint, url and entity_type. `fetch_id` is derived
    from the file's relative path, so it is stable across runs. Snapshots already used to refresh
    the arrivals in the `new_to` store are skipped.
    """
    if stream:
        read = partial(landed_snapshots, spark, folder, manifest, False)
        return LandingZone(
            _scan_binary_files(spark.readStream, str(folder), *_SNAPSHOT_LAYOUT), read
        )
    listing = _list_partitioned_files(spark, folder, *_SNAPSHOT_LAYOUT, depth=1)
    if new_to:
        applied = new_to["applied_snapshots"].filter("refreshed")
        key = ["poll_at", "authority", "fetch_id"]
        listing = listing.withColumns(_fetch_metadata_columns()).join(
            applied, key, "left_anti"
        )
    snapshots = _files(listing, folder, *_SNAPSHOT_LAYOUT).withColumns(
        _fetch_metadata_columns()
    )
    enriched = _join_manifest(
        snapshots, manifest, ["authority", "endpoint"], ["url", "entity_type"]
    )
    return enriched.select(*INPUT_COLUMNS["rt_snapshots"])


def read_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    return spark.read.csv(str(manifest), header=True)


def _scan_binary_files(
    reader: DataFrameReader | DataStreamReader,
    folders: str | list[str],
    pattern: str,
    levels: Mapping[str, str],
) -> DataFrame:
    binary_reader = reader.format("binaryFile").schema(
        f"{_BINARY_FILE_SCHEMA}, {to_ddl(levels)}"
    )
    return binary_reader.option("pathGlobFilter", pattern).load(folders)


def _list_partitioned_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    levels: Mapping[str, str],
    depth: int,
) -> DataFrame:
    """List files with their partition values and their directory at `depth` as `delivery`."""

    def unescape(value: Column) -> Column:
        return coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)

    root = Location(spark, folder)
    partition_cols = (
        unescape(regexp_extract("path", f".*/{level}=([^/]*)/", 1))
        .cast(dtype)
        .alias(level)
        for level, dtype in levels.items()
    )
    return (
        list_files(spark, root, depth)
        .filter(col("place").endswith(pattern.removeprefix("*")))
        .withColumn("path", concat(lit(str(root)), "place"))
        .withColumn("delivery", substring_index("place", "/", depth + 1))
        .select(
            "path",
            _file_name_column(),
            *partition_cols,
            "delivery",
            "size",
            expr("modified_ms AS landed_ms"),
        )
    )


def _files(
    listing: DataFrame, folder: str, pattern: str, levels: Mapping[str, str]
) -> DataFrame:
    """Read the `content` of exactly the listed files, including the empty ones that a scan skips.

    If the files belong to few enough deliveries, only those directories are scanned.
    """
    spark = listing.sparkSession
    listing = materialize(listing)
    key = ["name", *levels]
    empty_files = listing.filter("size = 0").select(
        "path", *key, lit(b"").alias("content"), "landed_ms"
    )
    non_empty_files = listing.filter("size > 0")
    deliveries = (
        non_empty_files.select("delivery")
        .distinct()
        .limit(_NAMED_DELIVERIES + 1)
        .collect()
    )
    if not deliveries:
        return empty_files

    root = str(Location(spark, folder))
    can_prune = len(deliveries) <= _NAMED_DELIVERIES
    folders = [root + row.delivery for row in deliveries] if can_prune else [root]
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in folders]
    files = _scan_binary_files(
        spark.read.option("basePath", root), escaped_paths, pattern, levels
    ).select(
        "path",
        _file_name_column(),
        *levels,
        "content",
        unix_millis("modificationTime").alias("landed_ms"),
    )
    # Defer files that land after the listing to the next run, so no poll is missing its empty files.
    relative_path = substring_index("path", "/", -len(key))
    listed_paths = broadcast_if_small(
        non_empty_files.select(relative_path.alias("wanted")), non_empty_files.count()
    )
    return union_all(
        [
            files.join(listed_paths, relative_path == col("wanted"), "left_semi"),
            empty_files,
        ]
    )


def _file_name_column() -> Column:
    return substring_index("path", "/", -1).alias("name")


def _fetch_metadata_columns() -> dict[str, Column]:
    fetched_ms = substring_index("name", ".", 1).cast("long")
    return {
        "fetch_id": xxhash64("poll", "authority", "endpoint", fetched_ms),
        "poll_at": _epoch_ms_to_utc("poll"),
        "fetched_at": _epoch_ms_to_utc(fetched_ms),
    }


def _epoch_ms_to_utc(epoch_ms: Column | str) -> Column:
    return timestamp_add("MILLISECOND", epoch_ms, from_epoch(lit(0)))


def _join_manifest(
    files: DataFrame, manifest: str, key: list[str], value_cols: list[str]
) -> DataFrame:
    """Join the manifest columns. An unlisted file fails the job instead of being silently dropped."""
    entries = read_manifest(files.sparkSession, manifest).select(*key, *value_cols)
    missing_entry_error = raise_error(
        concat(lit("the manifest does not describe "), "path")
    )
    return files.join(entries, key, "left").withColumns(
        {name: coalesce(name, missing_entry_error) for name in value_cols}
    )
