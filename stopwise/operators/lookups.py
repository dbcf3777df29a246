"""Batch lookups of alerts, realtime rows and timetable rows by key.

A keys DataFrame has the columns `target_kind` (such as route, stop or trip) and `target_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stopwise.operators.keyed import skew_safe_lookup, union_all
from stopwise.schemas import ENTITY_KEY, TableProvider

TARGET_KEY = ("target_kind", "target_id")


def explode_targets(df: DataFrame, *kinds: str) -> DataFrame:
    """Unpivot the `<kind>_id` columns into `TARGET_KEY`, returning one row per non-null ID."""
    stack_args = ", ".join(f"'{kind}', {kind}_id" for kind in kinds)
    stacked = df.selectExpr(
        "*", f"stack({len(kinds)}, {stack_args}) AS ({', '.join(TARGET_KEY)})"
    )
    return stacked.filter("target_id IS NOT NULL")


def extract_alert_targets(state: TableProvider) -> DataFrame:
    """Return one row per stored alert selector and the route, stop or trip it references."""
    targets = explode_targets(state["alert_informed_entities"], "route", "stop", "trip")
    return targets.select(*TARGET_KEY, *ENTITY_KEY)


def lookup_alerts(state: TableProvider, keys: DataFrame | None = None) -> DataFrame:
    """Return each target's alerts and matching selector counts, optionally limited to `keys`."""
    targets = extract_alert_targets(state)
    if keys is not None:
        targets = skew_safe_lookup(
            targets, keys.select(*TARGET_KEY).distinct(), TARGET_KEY, "left_semi"
        )
    selector_counts = targets.groupBy(*TARGET_KEY, *ENTITY_KEY).agg(
        count("*").alias("selectors")
    )
    return selector_counts.join(state["alerts"], list(ENTITY_KEY)).select(
        *selector_counts.columns, "effect", "severity_level", "header_text"
    )


def lookup_realtime(state: TableProvider, keys: DataFrame) -> DataFrame:
    """Look up vehicles and trip updates by route or trip, and stop updates by stop.

    Each key also has an `authority` and matches only that authority's rows.
    """
    join_key = ["authority", *TARGET_KEY]
    distinct_keys = keys.select(*join_key).distinct()
    detail_columns = ["trip_id", "vehicle_id", "updated_at"]

    def find_matches(table_name: str, *kinds: str) -> DataFrame:
        matches = skew_safe_lookup(
            explode_targets(state[table_name], *kinds),
            distinct_keys,
            join_key,
            "left_semi",
        )
        return matches.withColumn("table_name", lit(table_name))

    id_columns = [*join_key, "table_name", "entity_id"]
    stop_updates = find_matches("stop_time_updates", "stop").join(
        state["trip_updates"].select(*ENTITY_KEY, *detail_columns), list(ENTITY_KEY)
    )
    return union_all(
        [
            stop_updates.select(*id_columns, "pos", *detail_columns),
            find_matches("vehicle_positions", "route", "trip").select(
                *id_columns, *detail_columns
            ),
            find_matches("trip_updates", "route", "trip").select(
                *id_columns, *detail_columns
            ),
        ]
    )


def lookup_schedule(timetable: TableProvider, keys: DataFrame) -> DataFrame:
    """Return each stop time matched by trip, stop or route once, with `by_<kind>` match flags."""
    trips = timetable["trips"].select("trip_id", "agency_id", "route_id", "service_id")
    stop_times = timetable["stop_times"].select(
        "trip_id", "stop_sequence", "stop_id", "departure_time"
    )
    return _match_lookup_keys(
        skew_safe_lookup(stop_times, trips, ["trip_id"]), keys, "trip", "stop", "route"
    )


def lookup_trips(trips: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each trip matched by route or service once, with `by_<kind>` match flags."""
    return _match_lookup_keys(trips, keys, "route", "service")


def lookup_shapes(shapes: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the shape points of the agencies in `keys`."""
    return _match_lookup_keys(shapes, keys, "agency").drop("by_agency")


def _match_lookup_keys(df: DataFrame, keys: DataFrame, *kinds: str) -> DataFrame:
    flags = [f"by_{kind}" for kind in kinds]
    flagged = df
    for kind, flag in zip(kinds, flags):
        ids = keys.filter(col("target_kind") == kind).selectExpr(
            f"target_id AS {kind}_id"
        )
        flagged = skew_safe_lookup(
            flagged, ids.distinct().withColumn(flag, lit(True)), [f"{kind}_id"]
        )
    return (
        flagged.filter(" OR ".join(flags))
        .fillna(False, flags)
        .select(*df.columns, *flags)
    )
