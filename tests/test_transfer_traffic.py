"""Tests that the transfer search is limited to stops served by multiple routes.

All timetables in this module are synthetic.
"""

import pytest

from stopwise.analytics.punctuality import observed_arrivals
from stopwise.analytics.service import dated_calls
from stopwise.analytics.transfers import transfer_reliability
from stopwise.scratch import materialize
from stopwise.sources.dataset import Dataset
from tests.builders import (
    CLUSTER_LIKE_CONF,
    make_stop_times,
    make_calendar_row,
    settings,
    trip,
    write_dataset,
)

NUM_DAYS = 50


def planned(spark, folder, **tables) -> dict[tuple, int]:
    dataset = Dataset(
        spark,
        write_dataset(
            folder, calendar=[make_calendar_row(last_day=NUM_DAYS - 1)], **tables
        ),
    )
    observed_df = observed_arrivals(dataset["rt_entities"], dataset)
    transfers = materialize(
        transfer_reliability(dated_calls(dataset, None, None), observed_df)
    ).collect()
    return {
        (row.stop_id, row.from_route_id, row.to_route_id): row.planned
        for row in transfers
    }


def test_dated_stop_times_at_single_route_stops_are_not_shuffled(
    spark, tmp_path, traffic, as_on_a_cluster
):
    single_route_stops = {f"s{n}": f"11:{n:02}:00" for n in range(40)}
    stop_times = [
        *make_stop_times("in", **single_route_stops, hub="12:00:00"),
        *make_stop_times("out", hub="12:10:00"),
    ]
    trips = [trip(trip_id, route_id=trip_id) for trip_id in ("in", "out")]
    actual = planned(spark, tmp_path, trips=trips, stop_times=stop_times)
    assert actual == {("hub", "in", "out"): NUM_DAYS}
    assert max(traffic.shuffles) <= 4 * NUM_DAYS and not traffic.broadcasts


@pytest.mark.parametrize(
    "values", [{}, CLUSTER_LIKE_CONF], ids=["short lines", "long lines"]
)
def test_null_ids_and_duplicate_stop_times_are_handled_consistently(
    spark, tmp_path, values
):
    trips = [
        trip("in"),
        trip("foreign", agency_id="B"),
        trip("foreign without route", agency_id="B", route_id=None),
        trip("without route", route_id=None),
    ]
    stop_times = [
        *make_stop_times("in", a="12:00:00", b="12:00:00", c="12:00:00", d=None) * 2,
        *make_stop_times("foreign", a="12:10:00", d="12:10:00") * 2,
        *make_stop_times("foreign without route", b="12:10:00"),
        *make_stop_times("without route", c="12:10:00"),
        *(
            make_stop_times(trip_id, x=time)[0] | {"stop_sequence": 9, "stop_id": None}
            for trip_id, time in (("in", "12:00:00"), ("foreign", "12:10:00"))
        ),
    ]
    with settings(spark, values):
        actual = planned(spark, tmp_path, trips=trips, stop_times=stop_times)
    assert actual == {("a", "r", "r"): 2 * NUM_DAYS, ("b", "r", None): 2 * NUM_DAYS}


def test_empty_timetable_has_no_transfers(spark, tmp_path):
    assert planned(spark, tmp_path) == {}
