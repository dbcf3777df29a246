"""Live ETAs: join the realtime state to the timetable and maintain the resulting table.

All joins are equi-joins against one row per key, so none drops or duplicates an arrival. Trip-level
details are joined before the stop updates, while there is still one row per trip. The state, trips
and stop times are never broadcast, as every refresh would send them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, min_by

from stopwise.functions import codes
from stopwise.functions.eta import (
    effective_delay,
    eta_source,
    is_past,
    resolve_eta,
    scheduled_arrival,
)
from stopwise.functions.fields import NullPolicy
from stopwise.functions.times import service_date, service_seconds
from stopwise.operators.keyed import top_n_per_key, disable_broadcast, skew_safe_lookup
from stopwise.operators.state import EntityState
from stopwise.schemas import ENTITY_KEY, LIVE_ETA, TableProvider

# The state tables that ETAs are computed from.
ETA_INPUT_TABLES = ("stop_time_updates", "trip_updates", "vehicle_positions")

# Columns that are set on insert and never overwritten by a refresh.
INSERT_ONLY_COLUMNS = ("trip_id", "start_date")

# Identifies an arrival within a trip update: the stop sequence, falling back to the stop ID.
SLOT_EXPR = "coalesce('#' || stop_sequence, '@' || stop_id) AS slot"

# Lineage and rejection reason for an update whose stop cannot be resolved.
REJECTION_EXPRS = {
    "receipt": "receipt",
    "pos": "pos",
    "reason": "if(stop_sequence IS NULL, 'no_stop_given', 'no_such_call')",
}

_BASE_ETA_COLUMNS = (
    *ENTITY_KEY,
    *INSERT_ONLY_COLUMNS,
    "stop_sequence",
    "stop_id",
    "scheduled_arrival",
    "eta",
    "eta_source",
    "delay_seconds",
    "stop_schedule_relationship",
)


def build_arrival_state(
    entities: DataFrame, policy: NullPolicy = NullPolicy.PARITY
) -> EntityState:
    """Build the subset of the entity state needed to predict arrivals."""
    return EntityState(entities, policy, departures=False)


def filter_authority(df: DataFrame, authorities: DataFrame) -> DataFrame:
    """Keep the rows whose authority appears in `authorities`."""
    return skew_safe_lookup(
        df, authorities.select("authority"), ["authority"], "left_semi"
    )


def filter_active_trips(trip_updates: DataFrame) -> DataFrame:
    """Keep the trip updates whose trip is neither canceled nor deleted."""
    return trip_updates.filter(
        ~col("schedule_relationship").isin(*codes.TRIP_NOT_RUNNING)
    )


def filter_served_stops(stop_time_updates: DataFrame) -> DataFrame:
    """Keep the stop updates whose stop is not skipped."""
    return stop_time_updates.filter(
        ~col("schedule_relationship").eqNullSafe(codes.STOP_SKIPPED)
    )


def join_trips(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the trip's headsign and agency, and its route and direction where the feed has none."""
    planned_trips = trips.selectExpr(
        "trip_id",
        "agency_id",
        "trip_headsign",
        "route_id AS planned_route_id",
        "direction_id AS planned_direction_id",
    )
    return resolve_identifiers(
        skew_safe_lookup(disable_broadcast(trip_updates), planned_trips, ["trip_id"]),
        "route_id",
        "direction_id",
    )


def resolve_identifiers(df: DataFrame, *columns: str) -> DataFrame:
    """Coalesce each column with the timetable's `planned_<name>`, preferring the feed's value."""
    resolved = {name: coalesce(name, f"planned_{name}") for name in columns}
    return df.withColumns(resolved).drop(*(f"planned_{name}" for name in columns))


def join_routes(trip_updates: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the route names from the trip's agency, falling back to the route's lowest agency ID."""
    route_names = routes.selectExpr(
        "route_id",
        "agency_id",
        "struct(route_short_name, route_long_name) AS own_route",
    )
    fallback_names = route_names.groupBy("route_id").agg(
        min_by("own_route", "agency_id").alias("any_route")
    )
    joined = skew_safe_lookup(
        skew_safe_lookup(trip_updates, route_names, ["route_id", "agency_id"]),
        fallback_names,
        ["route_id"],
    )
    return (
        joined.withColumn("route", coalesce("own_route", "any_route"))
        .selectExpr("*", "route.*")
        .drop("own_route", "any_route", "route")
    )


def join_vehicles(trip_updates: DataFrame, vehicle_positions: DataFrame) -> DataFrame:
    """Add the most recently reported vehicle position for each authority and trip."""
    join_key = ["authority", "trip_id"]
    latest_positions = top_n_per_key(
        vehicle_positions.filter("trip_id IS NOT NULL"),
        join_key,
        [desc_nulls_last("timestamp"), "entity_id"],
        count=1,
    )
    vehicles = latest_positions.selectExpr(
        *join_key,
        "current_status AS vehicle_current_status",
        "latitude AS vehicle_lat",
        "longitude AS vehicle_lon",
        "bearing AS vehicle_bearing",
        "speed AS vehicle_speed",
        "occupancy_status",
    )
    return skew_safe_lookup(disable_broadcast(trip_updates), vehicles, join_key)


def join_stop_updates(
    trip_updates: DataFrame, stop_time_updates: DataFrame
) -> DataFrame:
    """Join active trip updates to their stop updates, returning one row per served stop update."""
    served_stops = filter_served_stops(stop_time_updates).selectExpr(
        *ENTITY_KEY,
        "receipt",
        "pos",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "arrival_delay",
        "schedule_relationship AS stop_schedule_relationship",
    )
    return (
        filter_active_trips(trip_updates)
        .withColumnRenamed("schedule_relationship", "trip_schedule_relationship")
        .drop("receipt")
        .join(disable_broadcast(served_stops), list(ENTITY_KEY))
    )


def filter_active_stop_times(
    trip_updates: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Keep the stop times of active trips, a small fraction of a timetable that spans months."""
    return stop_times.join(filter_active_trips(trip_updates), "trip_id", "left_semi")


def join_stop_times(stop_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add the scheduled stop and arrival time, joining on trip ID and stop sequence."""
    planned_stop_times = stop_times.select(
        "trip_id",
        col("stop_sequence").cast("long"),
        col("stop_id").alias("planned_stop_id"),
        col("arrival_time").alias("planned_time"),
    )
    return skew_safe_lookup(
        disable_broadcast(stop_updates),
        planned_stop_times,
        ["trip_id", "stop_sequence"],
    )


def join_stops(etas: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the stop name."""
    return skew_safe_lookup(etas, stops.select("stop_id", "stop_name"), ["stop_id"])


def resolve_etas(
    trip_updates: DataFrame,
    stop_time_updates: DataFrame,
    stop_times: DataFrame,
    zone: str = "UTC",
    keep_unnamed: bool = False,
) -> DataFrame:
    """Compute the ETA at every served stop, keeping all columns of the trip update.

    An update is unresolved if neither it nor the timetable provides a stop ID. Such updates are
    dropped unless `keep_unnamed` is set, which keeps them with a null `stop_id` and the
    `REJECTION_EXPRS` columns populated. Resolved updates for the same stop are deduplicated,
    keeping the last. `zone` is the time zone of the timetable.
    """
    dated_trips = trip_updates.withColumn("service_date", service_date("start_date"))
    stop_window = Window.partitionBy(*ENTITY_KEY, "slot")
    # Compute both deduplication candidates here, while the rows are still partitioned by entity.
    updates = (
        join_stop_updates(dated_trips, stop_time_updates)
        .selectExpr("*", SLOT_EXPR)
        .withColumns(
            {
                "last_pos": F.max("pos").over(stop_window),
                "last_named_pos": F.expr("max(if(stop_id IS NULL, NULL, pos))").over(
                    stop_window
                ),
            }
        )
    )
    is_latest = F.expr("pos = if(planned_stop_id IS NULL, last_named_pos, last_pos)")
    is_unresolved = F.expr("stop_id IS NULL AND planned_stop_id IS NULL")
    deduplicated = join_stop_times(updates, stop_times).filter(
        is_latest | is_unresolved if keep_unnamed else is_latest
    )

    arrival_time = col("arrival_time")
    stop_delay = col("arrival_delay")
    trip_delay = col("delay")
    planned_arrival = scheduled_arrival(
        col("service_date"), service_seconds("planned_time")
    )
    return (
        resolve_identifiers(deduplicated, "stop_id")
        .withColumns(
            {
                "scheduled_arrival": planned_arrival,
                "delay_seconds": effective_delay(stop_delay, trip_delay),
                "eta_source": eta_source(arrival_time, stop_delay, trip_delay),
                **{
                    name: F.expr(f"if(stop_id IS NULL, {expr}, NULL)")
                    for name, expr in REJECTION_EXPRS.items()
                },
            }
        )
        .withColumn(
            "eta",
            resolve_eta(
                arrival_time, col("delay_seconds"), col("scheduled_arrival"), zone
            ),
        )
        .drop("slot", "last_pos", "last_named_pos", "planned_time")
    )


def live_eta(
    state: TableProvider,
    timetable: TableProvider,
    zone: str = "UTC",
    keep_unnamed: bool = False,
) -> DataFrame:
    """Compute the ETAs of all active trips, enriched with route, stop and vehicle details.

    With `keep_unnamed`, the same pass also returns the rows and columns of
    `find_unresolved_stop_updates`.
    """
    trips = _enrich_trip_updates(state, timetable)
    active_stop_times = filter_active_stop_times(
        state["trip_updates"], timetable["stop_times"]
    )
    etas = resolve_etas(
        trips, state["stop_time_updates"], active_stop_times, zone, keep_unnamed
    )
    columns = [*LIVE_ETA.columns, *(REJECTION_EXPRS if keep_unnamed else ())]
    return join_stops(etas, timetable["stops"]).selectExpr(*columns)


def compute_base_etas(
    state: TableProvider,
    timetable: TableProvider,
    zone: str = "UTC",
    *extra_columns: str,
) -> DataFrame:
    """Like `live_eta` with `keep_unnamed`, but without the columns `enrich_etas` adds."""
    updates = state["trip_updates"]
    active_stop_times = filter_active_stop_times(updates, timetable["stop_times"])
    etas = resolve_etas(
        updates, state["stop_time_updates"], active_stop_times, zone, keep_unnamed=True
    )
    return etas.select(*_BASE_ETA_COLUMNS, *REJECTION_EXPRS, *extra_columns)


def enrich_etas(
    etas: DataFrame, state: TableProvider, timetable: TableProvider, *extra_columns: str
) -> DataFrame:
    """Add trip, route, vehicle and stop details to the output of `compute_base_etas`."""
    detail_columns = [
        name
        for name in LIVE_ETA.columns
        if name not in (*_BASE_ETA_COLUMNS, "stop_name")
    ]
    trips = (
        _enrich_trip_updates(state, timetable)
        .withColumnRenamed("schedule_relationship", "trip_schedule_relationship")
        .select(*ENTITY_KEY, *detail_columns)
    )
    with_stop_names = join_stops(
        etas.select(*_BASE_ETA_COLUMNS, *extra_columns), timetable["stops"]
    )
    return with_stop_names.join(disable_broadcast(trips), list(ENTITY_KEY))


def _enrich_trip_updates(state: TableProvider, timetable: TableProvider) -> DataFrame:
    trips = join_trips(state["trip_updates"], timetable["trips"])
    return join_routes(
        join_vehicles(trips, state["vehicle_positions"]), timetable["routes"]
    )


def filter_resolved_stops(etas: DataFrame) -> DataFrame:
    """Keep the rows with a resolved stop from ETAs computed with `keep_unnamed`."""
    return etas.filter("stop_id IS NOT NULL").drop(*REJECTION_EXPRS)


def filter_unresolved_stops(etas: DataFrame) -> DataFrame:
    """Keep the rows without a resolved stop from ETAs computed with `keep_unnamed`."""
    return etas.filter("stop_id IS NULL")


def find_unresolved_stop_updates(
    state: TableProvider, timetable: TableProvider
) -> DataFrame:
    """Return the served stop updates that get no ETA because their stop cannot be resolved."""
    missing_stop_id = state["stop_time_updates"].filter("stop_id IS NULL")
    rejection_columns = (f"{expr} AS {name}" for name, expr in REJECTION_EXPRS.items())
    return (
        join_stop_times(
            join_stop_updates(state["trip_updates"], missing_stop_id),
            timetable["stop_times"],
        )
        .filter("planned_stop_id IS NULL")
        .selectExpr(*ENTITY_KEY, "trip_id", "stop_sequence", *rejection_columns)
    )


def merge_live_eta(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the `existing` ETAs. Both must have the same columns.

    Matched rows are overwritten, even with nulls, except for `INSERT_ONLY_COLUMNS`. Unmatched
    existing rows are retained, even if their trip has since been canceled.
    """
    row_struct = f"struct({', '.join(existing.columns)})"
    joined = existing.selectExpr(*ENTITY_KEY, SLOT_EXPR, f"{row_struct} AS old").join(
        updates.selectExpr(*ENTITY_KEY, SLOT_EXPR, f"{row_struct} AS new"),
        [*ENTITY_KEY, "slot"],
        "full",
    )
    return joined.selectExpr(
        "coalesce(old, new) AS first", "coalesce(new, old) AS last"
    ).selectExpr(
        *(
            f"{'first' if name in INSERT_ONLY_COLUMNS else 'last'}.{name}"
            for name in existing.columns
        )
    )


def prune_live_eta(etas: DataFrame, as_of_times: DataFrame) -> DataFrame:
    """Remove the ETAs that have expired at their authority's `as_of` time.

    `as_of_times` has one row per authority. Rows of other authorities are retained, as are the
    unresolved rows included by `keep_unnamed`.
    """
    is_expired = is_past(col("eta"), col("as_of")) & col("stop_id").isNotNull()
    with_as_of = skew_safe_lookup(
        etas, as_of_times.select("authority", "as_of"), ["authority"]
    )
    return with_as_of.filter(~is_expired).selectExpr(*etas.columns)


def get_last_fetch_times(entities: DataFrame) -> DataFrame:
    """Return each authority's latest fetch time as `as_of`."""
    return entities.groupBy("authority").agg(F.max("fetched_at").alias("as_of"))


def compute_current_arrivals(
    entities: DataFrame,
    timetable: TableProvider,
    policy: NullPolicy = NullPolicy.PARITY,
) -> DataFrame:
    """Compute the unexpired ETAs directly from decoded entities, without a store."""
    etas = live_eta(build_arrival_state(entities, policy), timetable)
    return prune_live_eta(etas, get_last_fetch_times(entities))
