"""Reader for a directory with one `<table>.parquet` per timetable table and raw feed table."""

from __future__ import annotations

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from stopwise.schemas import INT, LONG, STRING, TIMESTAMP, TIMETABLE_TABLES, to_ddl
from stopwise.sources.snapshots import payload_types

INPUT_COLUMNS: dict[str, Mapping[str, str]] = {
    **{name: table.columns for name, table in TIMETABLE_TABLES.items()},
    # One row per downloaded zip archive. A higher feed_seq means a later delivery.
    "schedule_archives": {
        "feed_seq": LONG,
        "authority": STRING,
        "agency_id": STRING,
        "archive_name": STRING,
        "fetched_at": TIMESTAMP,
        "content": "binary",
    },
    # One row per CSV record of a feed that was delivered already extracted.
    "feed_records": {
        "feed_seq": LONG,
        "file_name": STRING,
        "row_pos": LONG,
        "authority": STRING,
        "agency_id": STRING,
        "fetched_at": TIMESTAMP,
        "header": "array<string>",
        "cells": "array<string>",
    },
    # One row per fetch of a realtime endpoint. poll_at is the start time of the fetch's poll.
    "rt_snapshots": {
        "fetch_id": LONG,
        "poll_at": TIMESTAMP,
        "authority": STRING,
        "url": STRING,
        "endpoint": STRING,
        "entity_type": STRING,
        "fetched_at": TIMESTAMP,
        "content": "binary",
    },
    # One row per entity of an already decoded fetch.
    "rt_entities": {
        "fetch_id": LONG,
        "entity_pos": INT,
        "authority": STRING,
        "endpoint": STRING,
        "fetched_at": TIMESTAMP,
        "feed_timestamp": LONG,
        "entity_id": STRING,
        **payload_types(),
    },
}


class Dataset:
    """Reads a directory's tables by name using their declared schemas, e.g. `dataset["trips"]`."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(
            self.path(name)
        )
