"""Queries that compute, refresh and list live ETAs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.analytics import feed_checks
from stopwise.functions.fields import NullPolicy
from stopwise.functions.times import epoch_seconds, timestamp_literal
from stopwise.operators import boards, eta
from stopwise.operators.state import EntityState
from stopwise.plans import realtime
from stopwise.plans.feeds import run_feeds
from stopwise.queries import period
from stopwise.queries.stores import select_declared_columns, create_store_from_dataset
from stopwise.schemas import ENTITY_KEY, LIVE_ETA
from stopwise.sources.dataset import Dataset
from stopwise.store import Store
from stopwise.streaming.batches import replay_in_batches
from stopwise.streaming.feeds import follow_snapshots

DATABASE_URL_SETTING = "spark.stopwise.database.url"
OUTAGE_AFTER = timedelta(minutes=10)


def unnamed_stop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop time updates that get no ETA because their stop cannot be resolved."""
    data = Dataset(spark, data_dir)
    return eta.find_unresolved_stop_updates(
        eta.build_arrival_state(data["rt_entities"]), data
    ).selectExpr(
        *ENTITY_KEY, "pos", "receipt.fetch_id", "trip_id", "stop_sequence", "reason"
    )


def realtime_poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling job for each poll in order and return the live ETAs."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    realtime.run_polls(store, data["rt_snapshots"])
    return store[LIVE_ETA.name]


def realtime_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all polls in a single batch, as after an outage, and return the live ETAs."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    realtime.catch_up(store, data["rt_snapshots"])
    return store[LIVE_ETA.name]


def outage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ETAs after an extra, empty poll of the authorities with failed fetches.

    Their ETAs are still refreshed and pruned. Rows for other authorities are unchanged.
    """
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    snapshots_df = data["rt_snapshots"]
    realtime.catch_up(store, snapshots_df)
    if last_poll_at := snapshots_df.agg(F.max("poll_at")).first()[0]:
        rejected_df = store["rejected_snapshots"]
        realtime.run_poll(
            store, snapshots_df, last_poll_at + OUTAGE_AFTER, authorities=rejected_df
        )
    detail_cols = ("trip_id", "eta", "eta_source", "refreshed_at")
    return store[LIVE_ETA.name].select(*LIVE_ETA.key, *detail_cols)


def realtime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshots as a stream, with restarts, and return the live ETAs."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    replay_in_batches(
        data["rt_snapshots"], epoch_seconds("poll_at"), partial(follow_snapshots, store)
    )
    return store[LIVE_ETA.name]


def _load_current_arrivals(
    spark: SparkSession, data_dir: str, *details: str
) -> DataFrame:
    data = Dataset(spark, data_dir)
    return eta.compute_current_arrivals(data["rt_entities"], data).select(*details)


def etas_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next five ETAs for each stop."""
    detail_cols = [
        "stop_name",
        *ENTITY_KEY,
        "stop_sequence",
        "trip_id",
        "route_short_name",
        "trip_headsign",
        "eta",
        "eta_source",
        "delay_seconds",
        "occupancy_status",
    ]
    ranked_df = boards.rank_etas_by_stop(
        _load_current_arrivals(spark, data_dir, "stop_id", *detail_cols), count=5
    )
    return ranked_df.select("stop_id", "place", *detail_cols)


def etas_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all live ETAs for each route, ranked by arrival time."""
    detail_cols = [
        "route_short_name",
        *ENTITY_KEY,
        "trip_id",
        "direction_id",
        "stop_sequence",
        "stop_id",
        "stop_name",
        "eta",
        "delay_seconds",
    ]
    ranked_df = boards.rank_etas_by_route(
        _load_current_arrivals(spark, data_dir, "route_id", *detail_cols)
    )
    return ranked_df.select("route_id", "place", *detail_cols)


def etas_by_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's remaining ETAs, ranked by arrival time, with the vehicle position."""
    detail_cols = [
        *ENTITY_KEY,
        "start_date",
        "stop_sequence",
        "stop_id",
        "stop_name",
        "scheduled_arrival",
        "eta",
        "vehicle_lat",
        "vehicle_lon",
    ]
    ranked_df = boards.rank_etas_by_trip(
        _load_current_arrivals(spark, data_dir, "trip_id", *detail_cols)
    )
    return ranked_df.select("trip_id", "place", *detail_cols)


def eta_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each authority's ETAs by source, under both null policies."""
    data = Dataset(spark, data_dir)
    return feed_checks.eta_source_coverage(data["rt_entities"], data)
