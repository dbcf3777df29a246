"""Builders for small test inputs: ZIP archives, protobuf messages, DataFrames and datasets."""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.operators.ordered import GROUP_LIMIT_SETTING
from stopwise.schemas import WEEKDAYS, to_ddl
from stopwise.sources.dataset import INPUT_COLUMNS

NOON = datetime(2024, 1, 15, 12)

# Exercise large-scale code paths on small inputs: split groups, and disable automatic
# broadcast joins and partition coalescing.
CLUSTER_LIKE_CONF = {
    GROUP_LIMIT_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def to_epoch_seconds(time: datetime) -> int:
    return int(time.replace(tzinfo=UTC).timestamp())


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_COLUMNS[name])))
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_COLUMNS[name])
    )


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write one Parquet file per input table. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_zip(
    files: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive_row(
    feed_seq: int, content: bytes | Mapping | None, agency_id: str = "A"
) -> dict:
    return {
        "feed_seq": feed_seq,
        "authority": "north",
        "agency_id": agency_id,
        "archive_name": "feed.zip",
        "fetched_at": NOON,
        "content": make_zip(content) if isinstance(content, Mapping) else content,
    }


def make_calendar_row(
    service_id: str = "s", first_day: int = 0, last_day: int = 0
) -> dict:
    """Build a `calendar` row for a daily service between two day offsets from `NOON`."""
    start_date, end_date = (
        NOON.date() + timedelta(days) for days in (first_day, last_day)
    )
    weekday_flags = dict.fromkeys(WEEKDAYS, 1)
    return {
        "service_id": service_id,
        "start_date": start_date,
        "end_date": end_date,
        **weekday_flags,
    }


def trip(trip_id: str, **fields: object) -> dict:
    return {
        "trip_id": trip_id,
        "route_id": "r",
        "agency_id": "A",
        "service_id": "s",
        **fields,
    }


def stop(stop_id: str, lat: float = 1, lon: float = 1, **fields: object) -> dict:
    coordinates = {"stop_lat": Decimal(f"{lat:.7f}"), "stop_lon": Decimal(f"{lon:.7f}")}
    return {"stop_id": stop_id, "stop_name": stop_id, **coordinates, **fields}


def make_stop_times(trip_id: str, **times: str | None) -> list[dict]:
    """Build a trip's `stop_times` rows from `stop_id=time` keyword arguments."""
    return [
        {"trip_id": trip_id, "stop_sequence": sequence, "stop_id": stop_id}
        | dict.fromkeys(("arrival_time", "departure_time"), time)
        for sequence, (stop_id, time) in enumerate(times.items(), start=1)
    ]


def shape(shape_id: str, *points: tuple[float, float]) -> list[dict]:
    return [
        {"agency_id": "A", "shape_id": shape_id, "shape_pt_sequence": sequence}
        | {"shape_pt_lat": Decimal(f"{lat:.7f}"), "shape_pt_lon": Decimal(f"{lon:.7f}")}
        for sequence, (lat, lon) in enumerate(points)
    ]


def entity(fetch_id: int, entity_id: str | None = "e", **fields: object) -> dict:
    """Build an `rt_entities` row. By default, a higher `fetch_id` counts as received later."""
    defaults = {
        "authority": "north",
        "endpoint": "all",
        "fetched_at": NOON,
        "entity_pos": 0,
    }
    return {**defaults, "fetch_id": fetch_id, "entity_id": entity_id, **fields}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
