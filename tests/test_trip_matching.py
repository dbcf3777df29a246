"""Tests for matching vehicle tracks to trips with schedule, shape and time-of-day edge cases."""

from collections import defaultdict
from datetime import timedelta

import pytest

from stopwise.queries.operations import infer_vehicle_trips
from tests.builders import (
    NOON,
    make_stop_times,
    entity,
    to_epoch_seconds,
    make_calendar_row,
    shape,
    trip,
    write_dataset,
)
from tests.comparison import records

MIDNIGHT_EPOCH = to_epoch_seconds(NOON) - 12 * 3600


def format_gtfs_time(seconds: int) -> str:
    return f"{seconds // 3600}:{seconds // 60 % 60}:{seconds % 60}"


@pytest.fixture(scope="module")
def tracks(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return matches by vehicle. Each trip runs east on its own latitude; the loop also returns."""
    # Every other leg of the long trip takes nine times as long as the one before.
    scheduled_seconds = [8 * 3600 + 100 * (n // 2) + 10 * (n % 2) for n in range(200)]
    long_stop_times = make_stop_times(
        "long",
        **{
            f"s{n}": format_gtfs_time(seconds)
            for n, seconds in enumerate(scheduled_seconds)
        },
    )
    reports_by_vehicle = {
        "on long": [(scheduled_seconds[n] + 45, 1, n / 1000) for n in (51, 54, 57, 60)],
        "on loop": [
            (9 * 3600 + 60 * m, 2, min(m, 20 - m) / 200) for m in (6, 8, 12, 14)
        ],
        "at night": [(86_400 + 60 * m, 3, (m + 10) / 200) for m in (-4, -2, 2, 4)],
        "very late": [(11 * 3600 + 60 * m, 4, m / 200) for m in range(2, 20, 3)],
        "astray": [(10 * 3600 + 60 * m, 4.003, m / 200) for m in range(2, 20, 3)],
        "extra": [(10 * 3600 + 60 * (45 + m), 4, (20 - m) / 200) for m in (2, 5)],
    }
    vehicle_positions = [
        {"vehicle": {"id": vehicle_id}, "timestamp": MIDNIGHT_EPOCH + seconds}
        | {"position": {"latitude": lat, "longitude": lon}}
        for vehicle_id, track in reports_by_vehicle.items()
        for seconds, lat, lon in track
    ]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("tracks"),
        calendar=[make_calendar_row("s", -1, 1)],
        trips=[
            trip(trip_id, shape_id=trip_id)
            for trip_id in ("long", "loop", "night", "plain")
        ],
        shapes=[
            *shape("long", (1, 0), (1, 0.199)),
            *shape("loop", (2, 0), (2, 0.05), (2, 0)),
            *shape("night", (3, 0), (3, 0.1)),
            *shape("plain", (4, 0), (4, 0.1)),
        ],
        stop_times=[
            *(
                stop_time | {"shape_dist_traveled": 111 * n}
                for n, stop_time in enumerate(long_stop_times)
            ),
            *make_stop_times("loop", a="9:00:00", b="9:10:00", c="9:20:00"),
            *make_stop_times("night", a="23:50:00", b="24:10:00"),
            *make_stop_times("plain", a="10:00:00", b="10:20:00"),
        ],
        rt_entities=[
            entity(n, vehicle=position) for n, position in enumerate(vehicle_positions)
        ],
    )
    matches_by_vehicle = defaultdict(list)
    for row in records(infer_vehicle_trips(spark, data_dir)):
        matches_by_vehicle[row["vehicle_id"]].append(row)
    assert all(
        len(matches_by_vehicle[vehicle_id]) == len(track)
        for vehicle_id, track in reports_by_vehicle.items()
    )
    return matches_by_vehicle


@pytest.mark.parametrize(
    ("vehicle", "trip_id", "delay"),
    [
        ("on long", "long", 45),
        ("on loop", "loop", 0),
        ("at night", "night", 0),
        ("very late", "plain", timedelta(hours=1).seconds),
        ("astray", "plain", 0),
    ],
)
def test_all_reports_in_track_match_expected_trip_and_delay(
    tracks, vehicle, trip_id, delay
):
    for row in tracks[vehicle]:
        assert (row["trip_id"], row["service_date"]) == (trip_id, NOON.date())
        assert abs(row["delay_seconds"] - delay) <= 1
        assert row["confidence"] == pytest.approx(tracks[vehicle][0]["confidence"])
        assert row["confidence"] > 0.9


def test_unmatched_vehicle_has_null_trip_and_confidence(tracks):
    assert {(row["trip_id"], row["confidence"]) for row in tracks["extra"]} == {
        (None, None)
    }
