"""Small boundary-case tests for each rule, with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from stopwise.queries import arrivals, period
from stopwise.queries.catalog import get_named_queries
from tests.builders import (
    NOON,
    make_stop_times,
    entity,
    to_epoch_seconds,
    make_calendar_row,
    shape,
    stop,
    trip,
    write_dataset,
)

TODAY_OFFSET_DAYS = (period.TODAY - NOON.date()).days
TODAY_ONLY_CALENDAR = [make_calendar_row("s", TODAY_OFFSET_DAYS, TODAY_OFFSET_DAYS)]


def datetime_today_at(time: str) -> datetime:
    return datetime.fromisoformat(f"{period.TODAY} {time}")


def epoch_today_at(time: str) -> int:
    return to_epoch_seconds(datetime_today_at(time))


def update(
    fetch_id: int, trip_id: str, *stop_time_updates: dict, **fields: object
) -> dict:
    """Build a trip update that defaults to today's trip, fetched after all its stop times."""
    trip_descriptor = {"trip_id": trip_id, "start_date": "20250331"} | fields.pop(
        "run", {}
    )
    payload = {
        "trip": trip_descriptor,
        "stop_time_update": list(stop_time_updates),
        "delay": fields.pop("delay", None),
    }
    fields.setdefault("fetched_at", datetime(2025, 3, 31, 23))
    return entity(fetch_id, str(fetch_id), trip_update=payload, **fields)


def make_stop_time_update(stop_sequence: int, delay: int) -> dict:
    return {"stop_sequence": stop_sequence, "arrival": {"delay": delay}}


def make_alert(
    fetch_id: int, selectors: list[dict], *periods: tuple, effect: int = 1
) -> dict:
    active_periods = [{"start": start, "end": end} for start, end in periods]
    payload = {
        "effect": effect,
        "informed_entity": selectors,
        "active_period": active_periods,
    }
    return entity(fetch_id, str(fetch_id), alert=payload)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, columns: list[str], **tables) -> list[tuple]:
        result_df = get_named_queries()[query_name](
            spark, write_dataset(tmp_path, **tables)
        )
        return sorted(map(tuple, result_df.selectExpr(*columns).collect()))

    return run_query


def test_back_to_back_trips_do_not_increase_peak_trips(run):
    time_ranges = {
        "a": ("8:00:00", "9:00:00"),
        "b": ("9:00:00", "25:00:00"),
        "c": ("8:30:00",) * 2,
    }
    tables = {
        "calendar": TODAY_ONLY_CALENDAR,
        "trips": map(trip, [*time_ranges, "no calls"]),
        "stop_times": [
            row
            for trip_id, (start, end) in time_ranges.items()
            for row in make_stop_times(trip_id, x=start, y=end)
        ],
    }
    columns = ["trips", "first_second", "last_second", "service_seconds", "peak_trips"]
    assert run("route_service_levels", columns, **tables) == [
        (3, 28_800, 90_000, 61_200, 1)
    ]


def test_exactly_half_the_scheduled_headway_is_not_bunched(run):
    trip_specs = {"a": ("8:00:00", 600), "b": ("8:10:00", 300), "c": ("8:20:00", -1)}
    tables = {
        "trips": map(trip, trip_specs),
        "stop_times": [
            row
            for trip_id, (time, _) in trip_specs.items()
            for row in make_stop_times(trip_id, x=time)
        ],
        "rt_entities": [
            update(n, trip_id, make_stop_time_update(1, trip_specs[trip_id][1]))
            for n, trip_id in enumerate(trip_specs)
        ],
    }
    columns = ["trip_id", "observed_gap", "planned_gap", "bunched"]
    assert run("headway_bunching", columns, **tables) == [
        ("b", 300, 600, False),
        ("c", 299, 600, True),
    ]


def test_missing_times_are_interpolated_by_distance_when_valid(run):
    times = {
        "a": "0:00:00",
        "b": None,
        "c": "soon",
        "d": None,
        "e": "0:10:00",
        "f": None,
    }
    distances_m = [0, 100, 2000, 1000, 1000, 1100]
    stop_times = [
        row | {"shape_dist_traveled": distance}
        for row, distance in zip(make_stop_times("t", **times), distances_m)
    ]
    columns = ["stop_sequence", "arrival_seconds", "method"]
    _, seconds, methods = zip(
        *run("interpolate_stop_times", columns, stop_times=stop_times)
    )
    assert seconds == (0, 60, 300, 600, 600, None)
    assert methods == ("given", "distance", "count", "distance", "given", "none")


def test_transfer_window_is_two_to_thirty_minutes(run):
    trip_specs = {
        "in": ("in", "8:00:00", 120),
        "x1": ("x", "8:01:59", 0),
        "x2": ("x", "8:02:00", 0),
        "x3": ("x", "8:03:00", 0),
        "y": ("y", "8:30:00", -1681),
        "z": ("z", "8:30:01", 0),
    }
    tables = {
        "calendar": TODAY_ONLY_CALENDAR,
        "trips": [
            trip(trip_id, route_id=route_id)
            for trip_id, (route_id, _, _) in trip_specs.items()
        ],
        "stop_times": [
            make_stop_times(trip_id, hub=time)[0]
            | {"drop_off_type": int(trip_id != "in")}
            for trip_id, (_, time, _) in trip_specs.items()
        ],
        "rt_entities": [
            update(n, trip_id, make_stop_time_update(1, trip_specs[trip_id][2]))
            for n, trip_id in enumerate(trip_specs)
        ],
    }
    columns = ["to_route_id", "planned", "measured", "missed", "mean_wait_seconds"]
    actual = run("transfer_reliability", columns, **tables)
    assert actual == [("x", 1, 1, 0, 0), ("y", 1, 1, 1, None)]


def test_observed_arrivals_use_latest_update_and_exclude_future_arrivals(run):
    skipped_update = make_stop_time_update(4, 0) | {"schedule_relationship": 1}
    tables = {
        "trips": [trip("t")],
        "stop_times": make_stop_times(
            "t", a="8:00:00", b="8:10:00", c="8:10:00", d="8:05:00"
        ),
        "rt_entities": [
            update(
                1,
                "t",
                make_stop_time_update(1, 5),
                make_stop_time_update(2, 0),
                make_stop_time_update(3, 1),
                skipped_update,
                fetched_at=datetime_today_at("08:10"),
            ),
            update(
                2,
                "t",
                make_stop_time_update(1, 99),
                make_stop_time_update(4, 0),
                fetched_at=datetime_today_at("08:09"),
            ),
        ],
    }
    assert run("observed_arrivals", ["stop_id", "delay_seconds"], **tables) == [
        ("a", 5),
        ("b", 0),
    ]


def test_on_time_window_is_one_minute_early_to_five_minutes_late(run):
    tables = {
        "trips": [trip("t")],
        "stop_times": make_stop_times(
            "t", a="8:00:00", b="8:10:00", c="8:20:00", d="8:30:00"
        ),
        "rt_entities": [
            update(
                1,
                "t",
                make_stop_time_update(1, -61),
                make_stop_time_update(2, -60),
                make_stop_time_update(3, 300),
                make_stop_time_update(4, 301),
            )
        ],
    }
    rollup_label_expr = "coalesce(string(service_date), route_id, agency_id)"
    columns = [
        rollup_label_expr,
        "early",
        "on_time",
        "late",
        "on_time_share",
        "mean_delay",
        "p90_delay",
    ]
    assert run("on_time_performance", columns, **tables) == [
        (label, 1, 2, 1, 0.5, 120, 301) for label in ("2025-03-31", "A", "r")
    ]


def test_horizons_round_down_to_five_minute_buckets_capped_at_thirty(run):
    delay_by_fetch_time = {
        "07:00": -20,
        "08:30": 120,
        "08:55": -61,
        "08:55:01": 60,
        "09:00": 0,
    }
    tables = {
        "trips": [trip("t")],
        "stop_times": make_stop_times("t", a="9:00:00"),
        "rt_entities": [
            update(
                n,
                "t",
                make_stop_time_update(1, delay_by_fetch_time[time]),
                fetched_at=datetime_today_at(time),
            )
            for n, time in enumerate(delay_by_fetch_time)
        ],
    }
    columns = [
        "horizon_minutes",
        "predictions",
        "mean_error",
        "mean_abs_error",
        "within_minute",
    ]
    assert run("prediction_accuracy", columns, **tables) == [
        (0, 1, 60, 60, 1),
        (5, 1, -61, 61, 0),
        (30, 2, 50, 70, 1),
    ]


def test_segments_require_consecutive_stops_and_non_negative_travel_time(run):
    delays = {
        "backwards": -601,
        "instant": -600,
        "planned": 0,
        "slow": 300,
        "slower": 600,
    }
    direct_stop_times = [
        row
        for trip_id in delays
        for row in make_stop_times(trip_id, a="8:00:00", b="8:10:00")
    ]
    tables = {
        "trips": map(trip, [*delays, "via"]),
        "stop_times": direct_stop_times
        + make_stop_times("via", a="8:00:00", m="8:05:00", b="8:10:00"),
        "rt_entities": [
            *(
                update(
                    n,
                    trip_id,
                    make_stop_time_update(1, 0),
                    make_stop_time_update(2, delays[trip_id]),
                )
                for n, trip_id in enumerate(delays)
            ),
            update(9, "via", make_stop_time_update(1, 0), make_stop_time_update(3, 0)),
        ],
    }
    columns = [
        "to_stop_id",
        "passages",
        "median_seconds",
        "p90_seconds",
        "mean_lost_seconds",
    ]
    assert run("segment_travel_times", columns, **tables) == [("b", 4, 600, 1200, 75)]


def test_latest_update_across_authorities_determines_trip_status(run):
    yesterday = {"start_date": "20250330"}
    tables = {
        "calendar": [make_calendar_row("s", TODAY_OFFSET_DAYS - 1, TODAY_OFFSET_DAYS)],
        "trips": map(
            trip, ["restored", "deleted", "canceled", "today", "quiet", "silent"]
        ),
        "rt_entities": [
            update(1, "restored", run=yesterday | {"schedule_relationship": 3}),
            update(2, "restored", run=yesterday),
            update(3, "deleted", run=yesterday),
            update(
                4,
                "deleted",
                run=yesterday | {"schedule_relationship": 7},
                authority="south",
            ),
            update(5, "canceled", run=yesterday | {"schedule_relationship": 3}),
            update(6, "today"),
            update(7, "unplanned", run=yesterday),
        ],
    }
    columns = ["string(service_date)", "planned", "operated", "canceled", "unseen"]
    assert run("service_delivery", columns, **tables) == [("2025-03-30", 6, 1, 2, 3)]


def test_daily_distance_excludes_gaps_over_15_minutes_and_speeds_over_50_mps(run):
    # A quarter of a degree on the equator is 27,798.7 m, which takes just under 556 s at 50 m/s.
    def make_position_report(step: int, timestamp: int) -> dict:
        position = {"latitude": 0, "longitude": 1 + step / 4}
        payload = {"vehicle": {"id": "v"}, "position": position, "timestamp": timestamp}
        return entity(step, vehicle=payload)

    reports = [
        make_position_report(*pair)
        for pair in enumerate([1, 557, 1112, 2012, 2913, 86_400])
    ]
    columns = [
        "day(report_date)",
        "gaps",
        "jumps",
        "round(distance_m)",
        "tracked_seconds",
    ]
    assert run("vehicle_daily_distance", columns, rt_entities=reports) == [
        (1, 1, 1, 55_597, 1456),
        (2, 0, 0, 0, 0),
    ]


def test_mean_wait_is_headway_weighted_and_excludes_no_pickup_stop_times(run):
    departure_times = {
        "a": "8:00:00",
        "b": "8:00:00",
        "c": "8:10:00",
        "shut": "8:20:00",
        "d": "8:30:00",
    }
    tables = {
        "calendar": TODAY_ONLY_CALENDAR,
        "trips": map(trip, departure_times),
        "stop_times": [
            make_stop_times(trip_id, x=time)[0]
            | {"pickup_type": int(trip_id == "shut")}
            for trip_id, time in departure_times.items()
        ],
    }
    columns = ["departures", "min_gap", "max_gap", "mean_gap", "mean_wait"]
    assert run("scheduled_headways", columns, **tables) == [(4, 0, 1200, 600, 500)]


def test_service_date_is_marked_added_only_if_absent_from_weekly_calendar(run):
    calendar_exceptions = [
        ("s", 0, 1),
        ("s", 1, 2),
        ("s", 2, 3),
        ("s", 5, 1),
        ("s", 6, 2),
        ("extra", 0, 1),
    ]
    tables = {
        "calendar": [make_calendar_row("s", 0, 2), make_calendar_row("reversed", 2, 0)],
        "calendar_dates": [
            {
                "service_id": service_id,
                "date": NOON.date() + timedelta(offset_days),
                "exception_type": exception_type,
            }
            for service_id, offset_days, exception_type in calendar_exceptions
        ],
    }
    assert run(
        "service_days", ["service_id", "day(service_date)", "added"], **tables
    ) == [("extra", 15, True), ("s", 15, False), ("s", 17, False), ("s", 20, True)]
