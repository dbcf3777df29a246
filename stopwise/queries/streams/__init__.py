"""Queries that replay stored entities through the streaming jobs, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.queries.stores import select_declared_columns, create_store_from_dataset
from stopwise.sources.dataset import Dataset
from stopwise.streaming.entities import replay_entities


def _run_stream_to_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    replay_entities(store, data["rt_entities"], table)
    return select_declared_columns(store, table)


def stream_newest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position by event time (the vehicle-reported timestamp)."""
    return _run_stream_to_table(spark, data_dir, "newest_positions")


def stream_route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays per route over 15-minute sliding windows."""
    return _run_stream_to_table(spark, data_dir, "route_delay_windows")


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's reports into sessions separated by inactivity gaps."""
    return _run_stream_to_table(spark, data_dir, "vehicle_sessions")


def stream_updates_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip update to the same trip's vehicle positions fetched within one minute of it."""
    return _run_stream_to_table(spark, data_dir, "updates_with_positions")


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each alert, with one version per content change."""
    return _run_stream_to_table(spark, data_dir, "alert_versions")
