"""Flat history tables of vehicle reports and stop predictions. The state keeps only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, when

from stopwise.functions import codes
from stopwise.functions.columns import evaluate_once
from stopwise.functions.fields import enum_with_default, text
from stopwise.functions.geo import valid_position
from stopwise.functions.times import epoch_to_local, service_date, valid_epoch_or_null
from stopwise.operators.entities import TRIP_UPDATE, VEHICLE, select_entities_of_kind
from stopwise.operators.keyed import latest_per_key

VEHICLE_KEY = ("authority", "vehicle_id")
REPORT_KEY = (*VEHICLE_KEY, "reported_at")

# Maps each stop prediction column to its source field in a stop time update.
PREDICTION_FIELDS = {
    "stop_sequence": "stop_sequence",
    "stop_id": "stop_id",
    "stop_schedule_relationship": "schedule_relationship",
    **{
        f"{event}_{field}": f"{event}.{field}"
        for event in ("arrival", "departure")
        for field in ("delay", "time", "uncertainty", "scheduled_time")
    },
    "assigned_stop_id": "stop_time_properties.assigned_stop_id",
    "stop_headsign": "stop_time_properties.stop_headsign",
}


def extract_vehicle_reports(entities: DataFrame) -> DataFrame:
    """Extract every vehicle report with a vehicle ID and a valid timestamp, including duplicates.

    Coordinates are null unless they form a valid position. Zeros are preserved and no defaults
    are applied.
    """
    has_valid_position = valid_position("position.latitude", "position.longitude")
    vehicles = select_entities_of_kind(entities, VEHICLE)
    return vehicles.filter(
        (col("vehicle.id") != "") & valid_epoch_or_null("timestamp").isNotNull()
    ).select(
        "authority",
        text("vehicle.id", "vehicle_id"),
        epoch_to_local("timestamp").alias("reported_at"),
        "receipt",
        "receipt.fetch_id",
        text("trip.trip_id"),
        text("trip.route_id"),
        service_date("trip.start_date").alias("service_date"),
        when(has_valid_position, col("position.latitude")).alias("latitude"),
        when(has_valid_position, col("position.longitude")).alias("longitude"),
        "position.bearing",
        "position.speed",
        "current_stop_sequence",
        text("stop_id"),
        "occupancy_status",
        "occupancy_percentage",
    )


def vehicle_position_history(entities: DataFrame) -> DataFrame:
    """Return the last received row for each vehicle and report time, as feeds repeat reports."""
    reports = extract_vehicle_reports(entities).drop("bearing")
    return latest_per_key(reports, REPORT_KEY, "receipt").drop("receipt")


def extract_stop_predictions(
    entities: DataFrame, *columns: str, distinct: bool = True
) -> DataFrame:
    """Explode trip updates into one row per stop, with the requested `PREDICTION_FIELDS`.

    Only these fields are read from Parquet. With `distinct=False`, redelivered rows are not
    deduplicated, which saves a shuffle for callers that deduplicate by key anyway.
    """
    # Zip individual fields rather than exploding the whole array, so Spark can prune the rest.
    fields = (
        col(f"stop_time_update.{PREDICTION_FIELDS[name]}").alias(name)
        for name in columns
    )
    updates = select_entities_of_kind(entities, TRIP_UPDATE).select(
        "receipt.*",
        "authority",
        text("trip.trip_id"),
        "trip.start_date",
        enum_with_default(
            "trip.schedule_relationship", codes.SCHEDULED, "trip_schedule_relationship"
        ),
        arrays_zip(*fields).alias("stops"),
    )
    if distinct:
        updates = updates.dropDuplicates(["fetch_id", "entity_pos"])

    normalized_columns = {
        **{
            name: text(f"stop.{name}")
            for name in ("stop_id", "assigned_stop_id", "stop_headsign")
        },
        "stop_schedule_relationship": enum_with_default(
            "stop.stop_schedule_relationship", codes.SCHEDULED
        ),
    }
    dated_updates = updates.withColumn(
        "service_date", evaluate_once(service_date("start_date"))
    )
    return dated_updates.selectExpr("*", "posexplode(stops) AS (pos, stop)").select(
        "fetch_id",
        "entity_pos",
        "pos",
        "authority",
        "fetched_at",
        "trip_id",
        "service_date",
        "trip_schedule_relationship",
        *(normalized_columns.get(name, f"stop.{name}") for name in columns),
    )


def stop_prediction_history(entities: DataFrame) -> DataFrame:
    """Return every fetched stop prediction, with all its fields as reported by the feed."""
    return extract_stop_predictions(entities, *PREDICTION_FIELDS)
