"""Tests that landing directories are listed on executors and only new deliveries are scanned."""

import os
from pathlib import Path

import pytest

from stopwise.files import Location
from stopwise.sinks.whole_files import SharedFolder
from stopwise.sources import landing
from tests.test_command_line import put

# All file contents are synthetic and are never decoded.
SPECIAL_CHARS_NAME = "a b+[c]{d}%2Fé"


@pytest.fixture
def archives(tmp_path) -> tuple[str, str]:
    for feed_seq, content in enumerate((b"one", b"", b"three"), 1):
        path = put(
            tmp_path
            / f"zips/authority={SPECIAL_CHARS_NAME}/feed_seq={feed_seq}/bus.zip",
            content,
        )
        os.utime(path, (60 * feed_seq, 60 * feed_seq))
    for ignored_path in (
        ".incoming/bus.zip",
        "_tmp/bus.zip",
        "feed_seq=3/.bus.zip",
        "feed_seq=3/log",
    ):
        put(tmp_path / f"zips/authority={SPECIAL_CHARS_NAME}/{ignored_path}", b"")
    manifest_csv = "authority,archive_name,agency_id\na b+[c]{d}/é,bus.zip,A"
    return str(tmp_path / "zips"), put(tmp_path / "zips.csv", manifest_csv)


def assert_all_archives(df) -> None:
    actual = df.selectExpr(
        "feed_seq", "string(content)", "minute(fetched_at)"
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, "one", 1), (2, "", 2), (3, "three", 3)]


def test_lists_files_and_modification_times_on_executors(spark, archives, monkeypatch):
    def fail_on_driver_listing(*_):
        pytest.fail("files were listed outside the tasks")

    monkeypatch.setattr(type(spark.range(0)), "inputFiles", fail_on_driver_listing)
    monkeypatch.setattr(Location, "entries", fail_on_driver_listing, raising=False)
    assert_all_archives(landing.landed_archives(spark, *archives))


def test_falls_back_to_full_scan_for_hadoop_only_filesystem(
    spark, archives, monkeypatch
):
    assert not SharedFolder.reaches("other://host/zips")
    monkeypatch.setattr(SharedFolder, "reaches", lambda _: False)
    assert_all_archives(landing.landed_archives(spark, *archives))


def test_reads_all_deliveries_when_path_limit_is_exceeded(spark, archives, monkeypatch):
    monkeypatch.setattr(landing, "_NAMED_DELIVERIES", 1)
    assert_all_archives(landing.landed_archives(spark, *archives))


def test_loaded_archives_are_not_scanned(spark, store, archives):
    with store.change() as txn:
        loaded_df = landing.landed_archives(spark, *archives).filter("feed_seq < 3")
        txn.append("loaded_archives", loaded_df)
    pending_df = landing.landed_archives(spark, *archives, stream=True).read(store)
    assert [row.feed_seq for row in pending_df.collect()] == [3]
    assert sum(path.endswith(".zip") for path in pending_df.inputFiles()) == 1


def test_applied_polls_are_rescanned_only_when_they_have_new_files(
    spark, store, tmp_path
):
    def write_snapshot(poll: int, fetched_at: int, content: bytes) -> None:
        put(
            tmp_path
            / f"polls/poll={poll}/authority=007/endpoint=trips/{fetched_at}.pb",
            content,
        )

    manifest = put(
        tmp_path / "polls.csv", "authority,endpoint,url,entity_type\n007,trips,u,Alert"
    )
    landing_dir = str(tmp_path / "polls")
    write_snapshot(1, 10, b"applied")
    write_snapshot(2, 20, b"applied")
    with store.change() as txn:
        applied_df = landing.landed_snapshots(spark, landing_dir, manifest)
        txn.append("applied_snapshots", applied_df.selectExpr("*", "true AS refreshed"))
    stream = landing.landed_snapshots(spark, landing_dir, manifest, stream=True)
    assert stream.read(store).isEmpty()

    write_snapshot(1, 11, b"late")
    write_snapshot(3, 30, b"")
    pending_df = stream.read(store)
    assert sorted(bytes(row.content) for row in pending_df.collect()) == [b"", b"late"]
    assert "20.pb" not in {Path(path).name for path in pending_df.inputFiles()}
