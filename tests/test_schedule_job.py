"""Tests for loading zipped schedule deliveries in batch and streaming mode."""

import pytest
from stopwise.plans.schedule import load_schedule, log_archives
from stopwise.queries import schedule as queries
from stopwise.schemas import TIMETABLE_TABLES
from tests.builders import make_archive_row, make_dataframe
from tests.comparison import records


def test_load_quarantines_bad_records_and_is_idempotent_after_logging(spark, store):
    first_feed = {
        "agency.txt": "agency_id,agency_name,agency_url,agency_timezone\nA,Buses,u,UTC",
        "stops.txt": "stop_id,agency_id,stop_name,stop_lat,stop_lon\n"
        "a1,other,Old,1,2\na1,other,New,1,2\nA1,,Upper,1,2\nbad,,Bad,abc,2",
        "routes.txt": "route_id,route_type\nr,3",
        "trips.txt": "trip_id,route_id,service_id\nt,r,s",
        "stop_times.txt": "trip_id,stop_id,stop_sequence\nt,bad,1",
    }
    second_feed = {"routes.txt": "route_id,agency_id,route_type\nr,A,3"}
    archives_df = make_dataframe(
        spark,
        "schedule_archives",
        [
            make_archive_row(1, first_feed),
            make_archive_row(2, second_feed),
            make_archive_row(3, None),
        ],
    )

    log_archives(store, archives_df.filter("feed_seq = 1"))
    for _ in range(2):
        load_schedule(store, archives_df)
        stops = store["stops"].select("stop_id", "agency_id", "stop_name").collect()
        assert sorted(map(tuple, stops)) == [("A1", "A", "Upper"), ("a1", "A", "New")]
        assert [store[name].count() for name in TIMETABLE_TABLES] == [
            1,
            2,
            1,
            0,
            0,
            0,
            0,
            0,
        ]
        rejected = (
            store["rejected_records"]
            .select("table_name", "column_name", "reason")
            .collect()
        )
        assert sorted(map(tuple, rejected)) == [
            ("routes", "agency_id", "missing"),
            ("stop_times", "stop_id", "orphan"),
            ("stop_times", "trip_id", "orphan"),
            ("stops", "stop_lat", "bad_value"),
            ("trips", "route_id", "orphan"),
        ]
        fetch_log = store["gtfs_fetches"].select("feed_seq", "status").collect()
        assert sorted(map(tuple, fetch_log)) == [(1, 1), (2, 1), (3, 0)]
