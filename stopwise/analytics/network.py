"""Time-independent graph analytics on the stop network: connectivity and minimum ride counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stopwise.analytics.service import is_boarding_allowed
from stopwise.functions import codes
from stopwise.operators.components import connected_components
from stopwise.operators.keyed import broadcast_if_small, skew_safe_lookup, union_all
from stopwise.operators.ordered import (
    with_trip_aggregates,
    min_before,
    trips_fit_in_task,
)
from stopwise.schemas import TableProvider
from stopwise.scratch import materialize


def stop_network_components(timetable: TableProvider) -> DataFrame:
    """Assign each stop to a connected component, using trips and parent stations as edges.

    Each stop on a trip is linked to the trip's minimum `stop_id`. This yields the same components
    as linking all pairs, with only one edge per call.
    """
    stops = timetable["stops"]
    stop_ids = stops.select("stop_id")
    calls = skew_safe_lookup(
        timetable["stop_times"].select("trip_id", "stop_id"),
        stop_ids,
        ["stop_id"],
        "left_semi",
    )
    min_stop_ids = calls.groupBy("trip_id").agg(F.min("stop_id").alias("b"))
    trip_edges = skew_safe_lookup(calls, min_stop_ids, ["trip_id"], "inner").selectExpr(
        "stop_id AS a", "b"
    )
    parent_links = stops.selectExpr("stop_id AS a", "parent_station AS b")
    station_edges = skew_safe_lookup(
        parent_links, stop_ids.toDF("b"), ["b"], "left_semi"
    )
    components = connected_components(
        stop_ids.toDF("node"), trip_edges.unionByName(station_edges)
    )
    return components.withColumnRenamed("node", "stop_id")


def rail_stops(timetable: TableProvider) -> DataFrame:
    """Return the distinct stops served by rail routes."""
    rail_routes = timetable["routes"].filter(col("route_type") == codes.RAIL)
    rail_trips = skew_safe_lookup(
        timetable["trips"], rail_routes, ["route_id", "agency_id"], "left_semi"
    )
    calls = skew_safe_lookup(
        timetable["stop_times"], rail_trips, ["trip_id"], "left_semi"
    )
    return calls.select("stop_id").distinct()


def min_rides_from_origins(stop_times: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the minimum number of rides from any of the `origins` to each served stop.

    Also returns the origin, breaking ties by lowest id. Both values are null for unreachable stops.
    This is a multi-source breadth-first search: each iteration expands the frontier by one ride,
    propagating the minimum origin id along every trip.
    """
    calls = stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        is_boarding_allowed("pickup_type").alias("boards"),
        is_boarding_allowed("drop_off_type").alias("alights"),
    )
    fits_in_task = trips_fit_in_task(stop_times)
    frontier = origins.selectExpr("stop_id", "0 AS rides", "stop_id AS origin_stop_id")
    visited: list[DataFrame] = []
    visited_count = 0
    while frontier_size := (frontier := materialize(frontier)).count():
        visited.append(frontier)
        visited_count += frontier_size
        calls_with_rides = skew_safe_lookup(
            calls, broadcast_if_small(union_all(visited), visited_count), ["stop_id"]
        )
        candidates = calls_with_rides.filter(
            f"if(rides IS NULL, alights, boards AND rides = {len(visited) - 1})"
        )
        frontier = (
            with_trip_aggregates(
                candidates, fits_in_task, on_board=min_before("origin_stop_id")
            )
            .filter("rides IS NULL AND on_board IS NOT NULL")
            .groupBy("stop_id")
            .agg(
                lit(len(visited)).alias("rides"),
                F.min("on_board").alias("origin_stop_id"),
            )
        )
    served_stops = stop_times.select("stop_id").distinct()
    return served_stops.join(union_all([*visited, frontier]), "stop_id", "left")
