"""End-to-end CLI tests, from files in landing directories to tables in a store."""

from pathlib import Path

import pytest

from stopwise.cli import main
from stopwise.sources.landing import landed_archives, landed_snapshots
from stopwise.streaming.feeds import follow_snapshots
from tests.builders import NOON, make_zip

TIMETABLE_FILES = {
    "agency.txt": "agency_id,agency_name,agency_url,agency_timezone\nA,Buses,u,UTC",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\ns1,Harbour,1,2",
    "routes.txt": "route_id,agency_id,route_short_name,route_type\nr,A,7,3",
    "trips.txt": "trip_id,route_id,service_id\nt,r,daily",
    "stop_times.txt": "trip_id,stop_id,stop_sequence,arrival_time\nt,s1,1,12:20:00",
}


def put(path: Path, content: bytes | str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


@pytest.fixture
def archives(tmp_path) -> list[str]:
    put(tmp_path / "zips/authority=007/feed_seq=1/bus.zip", make_zip(TIMETABLE_FILES))
    manifest = put(
        tmp_path / "zips.csv", "authority,archive_name,agency_id\n007,bus.zip,A"
    )
    return ["--archives", str(tmp_path / "zips"), manifest]


@pytest.fixture
def snapshots(tmp_path) -> list[str]:
    manifest_csv = "authority,endpoint,url,entity_type\n007,trips,https://feeds.example/,TripUpdate"
    return [
        "--snapshots",
        str(tmp_path / "polls"),
        put(tmp_path / "polls.csv", manifest_csv),
    ]


def test_file_missing_from_manifest_raises(spark, tmp_path, archives):
    put(tmp_path / "zips/authority=007/feed_seq=2/ferry.zip", make_zip(TIMETABLE_FILES))
    with pytest.raises(Exception, match="manifest does not describe .*ferry.zip"):
        landed_archives(spark, *archives[1:]).collect()


def test_query_command_writes_to_output_directory(spark, small_data, tmp_path):
    main(["query", "service_days", small_data, "--output", str(tmp_path / "days")])
    assert spark.read.parquet(str(tmp_path / "days")).columns == [
        "service_id",
        "service_date",
        "added",
    ]


@pytest.mark.parametrize("command", ["load-schedule", "follow-schedule"])
def test_empty_archive_is_logged_as_failed(store, tmp_path, archives, command):
    put(tmp_path / "zips/authority=007/feed_seq=2/bus.zip", b"")
    main([command, str(store.location), *archives])
    fetch_log = (
        store["gtfs_fetches"]
        .filter("fetched_at IS NOT NULL")
        .select("feed_seq", "status")
    )
    assert sorted(map(tuple, fetch_log.collect())) == [(1, 1), (2, 0)]


def test_poll_handles_empty_directory(store, tmp_path, snapshots):
    (tmp_path / "polls").mkdir()
    main(
        [
            "poll",
            str(store.location),
            *snapshots,
            "--at",
            NOON.isoformat(),
            "--authority",
            "007",
        ]
    )
    assert [row.authority for row in store["applied_snapshots"].collect()] == ["007"]
