"""Test timetable version history, retirement of expired rows and GTFS export."""

import csv
import io
import zipfile
from datetime import timedelta

import pytest

from stopwise import Dataset
from stopwise.plans import editions
from stopwise.queries.stores import create_store_from_dataset
from stopwise.schemas import TIMETABLE_TABLES
from tests.builders import (
    NOON,
    make_stop_times,
    make_calendar_row,
    settings,
    shape,
    stop,
    trip,
    write_dataset,
)
from tests.comparison import records


def make_agency_row(agency_id: str) -> dict:
    columns = ("agency_id", "agency_name", "agency_url", "agency_timezone")
    return dict(zip(columns, (agency_id, "Old", "u", "UTC")))


def test_reads_timetable_as_of_any_delivery(spark, tmp_path):
    agency_names = {
        (1, 0): "Old",
        (2, 0): "Draft",
        (2, 1): "New",
        (3, 0): "",
        (4, 0): "Old",
    }
    feed_records = [
        {
            "feed_seq": feed_seq,
            "row_pos": row_pos,
            "fetched_at": NOON + timedelta(feed_seq),
        }
        | {
            "file_name": "agency.txt",
            "header": list(make_agency_row("A")),
            "cells": ["A", name, "u", "UTC"],
        }
        for (feed_seq, row_pos), name in agency_names.items()
    ]
    data = Dataset(
        spark,
        write_dataset(
            tmp_path, agency=[make_agency_row("A")], feed_records=feed_records
        ),
    )
    history = editions.record_timetable_history(
        create_store_from_dataset(data), data["feed_records"]
    )

    version_columns = ("version", "feed_seq", "valid_to", "changed_columns")
    versions = history["agency_versions"].select(*version_columns)
    assert sorted(map(tuple, versions.collect())) == [
        (1, None, NOON + timedelta(2), []),
        (2, 2, NOON + timedelta(4), ["agency_name"]),
        (3, 4, None, ["agency_name"]),
    ]
    for feed_seq, name in ((1, "Old"), (2, "New"), (3, "New"), (4, "Old")):
        (row,) = editions.read_timetable_as_of(history, feed_seq)["agency"].collect()
        assert row.agency_name == name
    assert history["rejected_records"].select("feed_seq", "reason").collect() == [
        (3, "missing")
    ]


def test_retirement_keeps_active_rows_and_is_idempotent(spark, tmp_path):
    tables = {
        "calendar": [make_calendar_row("over", -9, -1), make_calendar_row("s", -9, 0)],
        "routes": [
            {"route_id": route_id, "agency_id": "A"}
            for route_id in ("r", "closed", "never used")
        ],
        "trips": [
            trip("last", shape_id="shared"),
            trip("old", service_id="over", shape_id="shared"),
            trip("older", service_id="over", route_id="closed", shape_id="own"),
            trip("stray", service_id="unknown"),
        ],
        "stop_times": [
            row
            for trip_id in ("last", "old", "no trip")
            for row in make_stop_times(trip_id, a=None, b=None)
        ],
        "shapes": [*shape("shared", (1, 1)), *shape("own", (1, 1), (2, 2), (3, 3))],
    }
    store = create_store_from_dataset(Dataset(spark, write_dataset(tmp_path, **tables)))
    assert sorted(
        map(tuple, editions.retire_timetable(store, NOON.date()).collect())
    ) == [
        ("calendar", "over", None, 1),
        ("routes", "closed", "A", 1),
        ("shapes", "own", "A", 3),
        ("stop_times", "old", None, 2),
        ("trips", "old", None, 1),
        ("trips", "older", None, 1),
    ]
    assert [store[name].count() for name in tables] == [1, 2, 2, 4, 1]
    assert editions.retire_timetable(store, NOON.date()).collect() == []


def test_each_exported_zip_is_self_contained(spark, tmp_path):
    stop_name = 'Quay "B",\r\nnorth side é'
    data_dir = write_dataset(
        tmp_path / "data",
        agency=[make_agency_row("A"), make_agency_row("../a")],
        stops=[
            stop("quay", stop_name=stop_name, parent_station="hall", agency_id="../a"),
            stop("hall", parent_station="quay"),
            stop("unused"),
        ],
        calendar=[make_calendar_row()],
        trips=[trip("t")],
        stop_times=make_stop_times("t", quay="8:00:00", nowhere=None),
    )
    store = create_store_from_dataset(Dataset(spark, data_dir))
    assert len(records(editions.export_schedule_feeds(store, tmp_path / "zips"))) == 16

    feeds = {}
    for path in (tmp_path / "zips").iterdir():
        with zipfile.ZipFile(path) as archive:
            csv_by_table = {
                table: archive.read(f"{table}.txt").decode()
                for table in TIMETABLE_TABLES
            }
        assert all(
            csv_by_table[n].startswith(",".join(t.columns) + "\n")
            for n, t in TIMETABLE_TABLES.items()
        )
        feed = {
            table: list(csv.DictReader(io.StringIO(text)))
            for table, text in csv_by_table.items()
        }
        assert [row["stop_name"] for row in feed["stops"]] == ["hall", stop_name]
        feeds[feed["agency"][0]["agency_id"]] = feed
    assert [row["start_date"] for row in feeds["A"]["calendar"]] == ["20240115"]
    assert [row["arrival_time"] for row in feeds["A"]["stop_times"]] == ["8:00:00", ""]
    assert feeds["../a"]["trips"] == []
    with pytest.raises(FileExistsError):
        editions.export_schedule_feeds(store, tmp_path / "zips")


@pytest.fixture
def one_large_feed(spark, tmp_path):
    trip_ids = [f"t{number:03d}" for number in reversed(range(200))]
    stops = dict.fromkeys(f"s{number}" for number in range(12))
    data_dir = write_dataset(
        tmp_path / "data",
        agency=[make_agency_row("A")],
        trips=[trip(trip_id) for trip_id in trip_ids],
        stop_times=[
            row for trip_id in trip_ids for row in make_stop_times(trip_id, **stops)
        ],
    )
    return create_store_from_dataset(Dataset(spark, data_dir))


def test_export_compresses_feed_in_parallel_and_preserves_order(
    spark, one_large_feed, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        editions.export_schedule_feeds(one_large_feed, tmp_path / "zips")
    (path,) = (tmp_path / "zips").iterdir()
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        member = archive.getinfo("stop_times.txt")
        rows = csv.DictReader(io.StringIO(archive.read(member).decode()))
    keys = [(row["trip_id"], int(row["stop_sequence"])) for row in rows]
    assert keys == sorted(set(keys)) and len(keys) == 2400
    # Each task's lines fit in one batch, and each compressed batch ends with a DEFLATE flush marker.
    compressed_bytes = path.read_bytes()[member.header_offset :][: member.compress_size]
    assert compressed_bytes.count(b"\x00\x00\xff\xff") >= 4


def test_export_reads_back_zip_exceeding_binary_file_limit(
    spark, one_large_feed, tmp_path
):
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        counts = editions.export_schedule_feeds(
            one_large_feed, tmp_path / "zips"
        ).collect()
    nonzero_counts = {row.file_name: row.records for row in counts if row.records}
    assert nonzero_counts == {"agency.txt": 1, "trips.txt": 200, "stop_times.txt": 2400}
