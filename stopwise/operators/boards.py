"""Rank live arrivals by ETA within each stop, route or trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from stopwise.functions.columns import nulls_last_sort_keys
from stopwise.functions.eta import is_past
from stopwise.operators.keyed import top_n_per_key
from stopwise.operators.ordered import count_before, with_running_aggregates
from stopwise.schemas import LIVE_ETA

# Sort by ETA with nulls last, breaking ties by the arrival's key.
_ETA_ORDER = ("eta", *LIVE_ETA.key)


def rank_etas_by_stop(etas: DataFrame, count: int) -> DataFrame:
    """Return the next `count` arrivals per stop across authorities, ranked from 1 in `place`."""
    return top_n_per_key(
        etas, ["stop_id"], [asc_nulls_last(c) for c in _ETA_ORDER], count
    )


def rank_etas_by_route(etas: DataFrame) -> DataFrame:
    """Return all arrivals of each route, ranked from 1 in `place`."""
    return _add_eta_rank(etas, "route_id")


def rank_etas_by_trip(etas: DataFrame) -> DataFrame:
    """Return all arrivals of each trip, ranked from 1 in `place`."""
    return _add_eta_rank(etas, "trip_id")


def _add_eta_rank(etas: DataFrame, partition_key: str) -> DataFrame:
    keyed_etas = etas.filter(col(partition_key).isNotNull())
    with_counts = with_running_aggregates(
        keyed_etas,
        [partition_key],
        nulls_last_sort_keys(*_ETA_ORDER),
        place=count_before(),
    )
    return with_counts.withColumn("place", expr("coalesce(place, 0) + 1"))


def build_arrival_board(etas: DataFrame, now: Column, count: int) -> DataFrame:
    """Build each stop's arrival board as of `now`: its next `count` arrivals with a countdown."""
    upcoming = etas.filter(col("eta").isNotNull() & ~is_past(col("eta"), now))
    return rank_etas_by_stop(upcoming, count).select(
        "stop_id",
        "place",
        "stop_name",
        "authority",
        "entity_id",
        "trip_id",
        "route_short_name",
        "trip_headsign",
        "eta",
        "eta_source",
        (col("eta") - now).cast("long").alias("seconds_away"),
    )
