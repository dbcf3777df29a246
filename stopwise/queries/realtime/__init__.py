"""Queries that decode realtime feeds and maintain their state, history and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopwise.analytics import feed_checks
from stopwise.operators import deletion, entities, fetches
from stopwise.operators.keyed import union_all
from stopwise.operators.state import ENTITY_TABLES, summarize_state
from stopwise.plans import history, realtime, retention
from stopwise.queries import period
from stopwise.queries.stores import (
    select_declared_columns,
    create_store_from_dataset,
    create_store_with_state,
)
from stopwise.schemas import ENTITY_KEY, STATE_TABLES
from stopwise.sources import snapshots
from stopwise.sources.dataset import Dataset
from stopwise.store import Store


def decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct snapshot and return its decode status, header and entities."""
    return snapshots.decode_feed(Dataset(spark, data_dir)["rt_snapshots"])


def realtime_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into state tables seeded from the decoded entities and return row counts."""
    data = Dataset(spark, data_dir)
    merged_state = realtime.ingest_snapshots(
        create_store_with_state(data, STATE_TABLES), data["rt_snapshots"]
    )
    summary_df = summarize_state(merged_state, merged_state.number)
    return summary_df.withColumnRenamed("rows_written", "rows_from_snapshots")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log of successfully decoded snapshots."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    realtime.record_fetches(store, data["rt_snapshots"])
    return store["feed_fetches"]


def register_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each publishing authority with its first-seen URL."""
    data = Dataset(spark, data_dir)
    with create_store_from_dataset(data).change() as change:
        realtime.register_authorities(change, data["rt_snapshots"])
    return change["rt_authorities"]


def dispatch_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entity row by type and report which of its fields are set."""
    return entities.dispatch_entities(Dataset(spark, data_dir)["rt_entities"])


def vehicle_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated history of vehicle reports."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    history.record_vehicle_reports(store, data["rt_entities"])
    return select_declared_columns(store, history.VEHICLE_HISTORY_TABLE)


def stop_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of all stop predictions."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    history.record_stop_predictions(store, data["rt_entities"])
    return store[history.PREDICTION_HISTORY_TABLE]


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, stale and old snapshots per endpoint."""
    return feed_checks.feed_health(Dataset(spark, data_dir)["rt_snapshots"])


def realtime_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs referenced by realtime feeds but missing from the timetable."""
    data = Dataset(spark, data_dir)
    return feed_checks.find_unknown_ids(data["rt_entities"], data)


def _build_state_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return select_declared_columns(
        create_store_with_state(Dataset(spark, data_dir), [name]), name
    )


def upsert_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each vehicle entity."""
    return _build_state_table(spark, data_dir, "vehicle_positions")


def replace_carriages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest carriage details for each vehicle entity."""
    return _build_state_table(spark, data_dir, "vehicle_carriage_details")


def upsert_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each trip update entity."""
    return _build_state_table(spark, data_dir, "trip_updates")


def replace_stop_time_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stop time updates for each trip update entity."""
    return _build_state_table(spark, data_dir, "stop_time_updates")


def upsert_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each alert."""
    return _build_state_table(spark, data_dir, "alerts")


def replace_alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current active periods of each alert."""
    return _build_state_table(spark, data_dir, "alert_active_periods")


def replace_alert_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's current informed entities (agencies, routes, trips and stops)."""
    return _build_state_table(spark, data_dir, "alert_informed_entities")


def replace_alert_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current translations of each alert's URL, header and description."""
    return _build_state_table(spark, data_dir, "alert_translations")


def expire_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete fetches from before the last complete day and return each entity's last fetch."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    entities_df = data["rt_entities"]
    with store.change() as change:
        realtime.merge_entities(change, entities_df, tables=ENTITY_TABLES.values())
        change.append(
            "feed_fetches", fetches.build_fetch_log_from_entities(entities_df)
        )
    retention.expire_fetches(
        store, before=period.start_of_day(period.LAST_COMPLETE_DAY)
    )
    return union_all(
        store[name].select(
            lit(kind).alias("kind"), *ENTITY_KEY, "last_fetch_id", "updated_at"
        )
        for kind, name in ENTITY_TABLES.items()
    )
