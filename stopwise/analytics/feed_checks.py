"""Data quality checks for realtime feed health and consistency with the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from stopwise.functions.fields import NullPolicy, null_if_zero
from stopwise.functions.times import epoch_seconds, from_epoch
from stopwise.operators.entities import (
    ALERT,
    TRIP_UPDATE,
    VEHICLE,
    select_entities_of_kind,
)
from stopwise.operators.eta import build_arrival_state, join_vehicles, resolve_etas
from stopwise.operators.keyed import skew_safe_lookup, union_all
from stopwise.operators.ordered import max_before, with_running_aggregates, sum_before
from stopwise.schemas import TableProvider
from stopwise.sources.snapshots import OK, decode_feed

_ENDPOINT_KEY = ("authority", "endpoint")

# SQL expressions for the arrays of trip, route and stop ids that each entity kind references.
_REFERENCED_ID_EXPRS = {
    VEHICLE: ("array(trip.trip_id)", "array(trip.route_id)", "array(stop_id)"),
    TRIP_UPDATE: (
        "array(trip.trip_id)",
        "array(trip.route_id)",
        "stop_time_update.stop_id",
    ),
    ALERT: (
        "informed_entity.trip.trip_id",
        "informed_entity.route_id",
        "informed_entity.stop_id",
    ),
}
_ID_KINDS = ("trip", "route", "stop")


def feed_health(snapshots: DataFrame) -> DataFrame:
    """Compute failure counts, the longest failure streak and snapshot staleness per endpoint.

    A snapshot is stale if its header timestamp is no newer than that of an earlier snapshot.
    """
    fetches = decode_feed(snapshots, with_entities=False).select(
        *_ENDPOINT_KEY,
        "fetched_at",
        "fetch_id",
        "entity_count",
        (col("outcome") == OK).alias("decoded"),
        null_if_zero("header.timestamp", "feed_timestamp"),
    )
    running_stats = with_running_aggregates(
        fetches,
        _ENDPOINT_KEY,
        ["fetched_at", "fetch_id"],
        successes=sum_before(col("decoded").cast("int")),
        newest=max_before("feed_timestamp"),
    )
    # Gaps and islands: consecutive failures share the same count of preceding successes.
    streaks = running_stats.groupBy(*_ENDPOINT_KEY, coalesce("successes", lit(0))).agg(
        count("*").alias("fetches"),
        count_if(~col("decoded")).alias("failed"),
        F.sum(coalesce("entity_count", lit(0))).alias("entities"),
        count_if(col("feed_timestamp") <= col("newest")).alias("stale"),
        F.max(epoch_seconds("fetched_at") - col("feed_timestamp")).alias("age"),
    )
    return streaks.groupBy(*_ENDPOINT_KEY).agg(
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed"),
        F.max("failed").alias("longest_failure_run"),
        F.sum("entities").alias("entities"),
        F.sum("stale").alias("stale"),
        F.max("age").alias("max_age_seconds"),
    )


def find_unknown_ids(entities: DataFrame, timetable: TableProvider) -> DataFrame:
    """Find trip, route and stop ids in each authority's feeds that are not in the timetable."""
    referenced_ids = union_all(
        select_entities_of_kind(entities, kind)
        .selectExpr(
            "authority",
            "receipt",
            f"stack(3, 'trip', {trip_ids}, 'route', {route_ids}, 'stop', {stop_ids}) AS (id_kind, ids)",
        )
        .selectExpr(
            "authority", "receipt", "id_kind", "posexplode(ids) AS (pos, unknown_id)"
        )
        for kind, (trip_ids, route_ids, stop_ids) in _REFERENCED_ID_EXPRS.items()
    ).filter("unknown_id <> ''")
    known_ids = union_all(
        timetable[f"{kind}s"].selectExpr(
            f"'{kind}' AS id_kind", f"{kind}_id AS unknown_id"
        )
        for kind in _ID_KINDS
    )
    # Deduplicate redelivered rows after the anti join, when only the unknown ids remain.
    unknown_ids = skew_safe_lookup(
        referenced_ids, known_ids, known_ids.columns, "left_anti"
    ).distinct()
    return unknown_ids.groupBy("authority", "id_kind", "unknown_id").agg(
        count("*").alias("mentions"),
        F.min("receipt.fetched_at").alias("first_seen"),
        F.max("receipt.fetched_at").alias("last_seen"),
    )


def eta_source_coverage(entities: DataFrame, timetable: TableProvider) -> DataFrame:
    """Count total and unusable ETAs per null policy, authority and ETA source."""

    def build_etas(policy: NullPolicy) -> DataFrame:
        state = build_arrival_state(entities, policy)
        trips = join_vehicles(state["trip_updates"], state["vehicle_positions"])
        etas = resolve_etas(trips, state["stop_time_updates"], timetable["stop_times"])
        return etas.withColumn("policy", lit(policy.value))

    has_position = col("vehicle_lat").isNotNull() & col("vehicle_lon").isNotNull()
    return (
        union_all(map(build_etas, NullPolicy))
        .groupBy("policy", "authority", "eta_source")
        .agg(
            count("*").alias("etas"),
            count_if(col("eta").isNull()).alias("null_etas"),
            count_if(col("eta") == from_epoch(lit(0))).alias("epoch_etas"),
            count_if(col("scheduled_arrival").isNull()).alias("unscheduled"),
            count_if(has_position).alias("with_position"),
        )
    )
