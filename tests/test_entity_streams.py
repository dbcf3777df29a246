"""Test that streaming and history tables are unaffected by late, reordered or replayed batches."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id
from stopwise.plans import history
from stopwise.streaming import entities
from stopwise.streaming.entities import JOBS, trip_rows
from tests.builders import NOON, entity, to_epoch_seconds, make_dataframe

REFERENCE_SQL_NAMES = {
    "newest_positions": "stream_newest_positions",
    "route_delay_windows": "stream_route_delay_windows",
    "vehicle_sessions": "stream_vehicle_sessions",
    "updates_with_positions": "stream_updates_with_positions",
    "alert_versions": "stream_alert_changes",
    history.VEHICLE_HISTORY_TABLE: "vehicle_position_history",
    history.PREDICTION_HISTORY_TABLE: "stop_prediction_history",
}
UPDATE_FUNCTIONS = {
    **{table: job.apply for table, job in JOBS.items()},
    history.VEHICLE_HISTORY_TABLE: history.record_vehicle_reports,
    history.PREDICTION_HISTORY_TABLE: history.record_stop_predictions,
}


def make_vehicle_report(
    fetch_id: int, epoch_seconds: int, vehicle_id: str = "v"
) -> dict:
    return entity(
        fetch_id, vehicle={"vehicle": {"id": vehicle_id}, "timestamp": epoch_seconds}
    )


@pytest.mark.parametrize("table", ["vehicle_sessions", history.VEHICLE_HISTORY_TABLE])
def test_sparse_timestamps_keep_partition_count_bounded_without_losing_rows(
    spark, store, table
):
    rows = [make_vehicle_report(n, 1 + n * 37 * 86_400) for n in range(500)]
    UPDATE_FUNCTIONS[table](store, make_dataframe(spark, "rt_entities", rows))
    assert store[table].count() == 500
    assert all(
        len(contents.folders) <= 64 for contents in store.current().tables.values()
    )


def test_late_report_rewrites_only_its_own_multi_day_session(spark, store):
    start = to_epoch_seconds(NOON)
    four_day_reports = [make_vehicle_report(n, start + 600 * n) for n in range(4 * 144)]
    unrelated_report = make_vehicle_report(-1, start + 10 * 86_400, "other")
    UPDATE_FUNCTIONS["vehicle_sessions"](
        store,
        make_dataframe(spark, "rt_entities", [*four_day_reports, unrelated_report]),
    )
    folders_before = store.current().contents("vehicle_sessions").folders
    UPDATE_FUNCTIONS["vehicle_sessions"](
        store,
        make_dataframe(spark, "rt_entities", [make_vehicle_report(-2, start - 900)]),
    )
    assert sorted(row.reports for row in store["vehicle_sessions"].collect()) == [
        1,
        4 * 144 + 1,
    ]
    assert (
        len(
            folders_before.keys()
            & store.current().contents("vehicle_sessions").folders.keys()
        )
        == 1
    )


def test_alert_update_sorts_only_versions_of_affected_alert(spark, store, monkeypatch):
    def make_alerts_df(minute: int, count: int):
        fields = {
            "alert": {"effect": minute},
            "fetched_at": NOON + timedelta(minutes=minute),
        }
        rows = [entity(minute, str(n), entity_pos=n, **fields) for n in range(count)]
        return make_dataframe(spark, "rt_entities", rows)

    UPDATE_FUNCTIONS["alert_versions"](
        store, make_alerts_df(1, 50).union(make_alerts_df(2, 50))
    )
    row_counts = []
    monkeypatch.setattr(
        entities, "groups_are_small", lambda df, _: row_counts.append(df.count())
    )
    UPDATE_FUNCTIONS["alert_versions"](store, make_alerts_df(3, 1))
    version_counts = store["alert_versions"].groupBy("version").count().collect()
    assert row_counts == [2] and sorted(map(tuple, version_counts)) == [
        (1, 50),
        (2, 50),
        (3, 1),
    ]


def test_skewed_trip_join_is_distributed_across_tasks(spark, as_on_a_cluster):
    entity_types = ("vehicle", "trip_update")
    rows = [
        entity(n, **{entity_types[n % 8 == 0]: {"trip": {"trip_id": "t"}}})
        for n in range(4000)
    ]
    trip_rows_df = trip_rows(make_dataframe(spark, "rt_entities", rows))
    partition_ids_df = entities._pairs(trip_rows_df, trip_rows_df).select(
        spark_partition_id().alias("task")
    )
    counts = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(counts) == 500 * 3500 and max(counts) < sum(counts) / 2
