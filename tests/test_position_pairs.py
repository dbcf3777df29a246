"""Tests that joining trip updates to positions shuffles only history within the join window."""

from datetime import timedelta

from stopwise.streaming.entities import JOBS
from tests.builders import NOON, entity, make_dataframe


def test_history_outside_join_window_is_not_shuffled(
    spark, store, as_on_a_cluster, traffic
):
    def make_entity_row(fetch_id: int, entity_type: str, offset_seconds: int) -> dict:
        fetched_at = NOON + timedelta(seconds=offset_seconds)
        return entity(
            fetch_id, fetched_at=fetched_at, **{entity_type: {"trip": {"trip_id": "t"}}}
        )

    job = JOBS["updates_with_positions"]
    old_positions = [make_entity_row(n, "vehicle", -3600 - n) for n in range(10, 1010)]
    recent_positions = [
        make_entity_row(n, "vehicle", offset)
        for n, offset in enumerate((-61, -60, 0, 60, 61))
    ]
    job.apply(
        store, make_dataframe(spark, "rt_entities", old_positions + recent_positions)
    )
    traffic.reset()
    job.apply(
        store,
        make_dataframe(
            spark,
            "rt_entities",
            [make_entity_row(9, "trip_update", 0), *recent_positions],
        ),
    )
    pairs = (
        store["updates_with_positions"]
        .select("update_fetch_id", "vehicle_fetch_id")
        .collect()
    )
    assert sorted(map(tuple, pairs)) == [(9, 1), (9, 2), (9, 3)]
    assert sum(traffic.shuffles) < 1100
