"""Route realtime entities by payload type and flatten each payload into table rows.

The flatten and explode functions take the output of `select_entities_of_kind`. Each output row
keeps the authority, entity ID and receipt of its source row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, expr, lit, when
from pyspark.sql.types import ArrayType

from stopwise.functions import codes
from stopwise.functions.fields import (
    NullPolicy,
    coordinate_decimal,
    enum_with_default,
    first_translation,
    null_if_zero,
    text,
)
from stopwise.schemas import ENTITY_KEY
from stopwise.sources.snapshots import payload_types

# In order of precedence: an entity with several payloads gets the first matching kind.
KINDS = VEHICLE, TRIP_UPDATE, ALERT = ("vehicle", "trip_update", "alert")

# Alert fields for which all translations are stored.
TRANSLATED_FIELDS = ("url", "header_text", "description_text")

_LINEAGE_COLUMNS = (*ENTITY_KEY, "receipt")


def _is_missing_sql(field: str) -> str:
    """Return a SQL predicate that is true when a top-level entity field is null."""
    # The second check is redundant, but lets Parquet read one small field, not the whole payload.
    probe_field = {VEHICLE: "timestamp", TRIP_UPDATE: "timestamp", ALERT: "cause"}.get(
        field
    )
    pruning_predicate = (
        f" AND coalesce({field}.{probe_field}, 0) = 0" if probe_field else ""
    )
    return f"({field} IS NULL{pruning_predicate})"


def populated_fields() -> Column:
    """Return an array of the names of an entity's non-null top-level fields."""
    field_to_column = {"id": "entity_id", **{name: name for name in payload_types()}}
    name_exprs = (
        f"if({_is_missing_sql(column)}, array(), array('{name}'))"
        for name, column in field_to_column.items()
    )
    return expr(f"concat({', '.join(name_exprs)})")


def dispatch_entities(entities: DataFrame) -> DataFrame:
    """Return each distinct entity row with its kind, or a null kind if no table stores its payload."""
    entity_kind = coalesce(
        *(when(~expr(_is_missing_sql(kind)), kind) for kind in KINDS)
    )
    return entities.select(
        "fetch_id",
        "entity_pos",
        "authority",
        "endpoint",
        coalesce("entity_id", lit("")).alias("entity_id"),
        entity_kind.alias("kind"),
        populated_fields().alias("populated"),
    ).distinct()


def select_with_lineage(entities: DataFrame, *columns: str) -> DataFrame:
    """Select the entity key, `receipt` and `columns`. A null entity ID becomes an empty string."""
    return entities.selectExpr(
        "authority",
        "coalesce(entity_id, '') AS entity_id",
        "struct(fetched_at, fetch_id, entity_pos) AS receipt",
        *columns,
    )


def is_kind(kind: str) -> Column:
    """Return a predicate matching entity rows of the given kind."""
    no_earlier_payload = map(_is_missing_sql, KINDS[: KINDS.index(kind)])
    return expr(" AND ".join([f"{kind} IS NOT NULL", *no_earlier_payload]))


def select_entities_of_kind(
    entities: DataFrame, kind: str, *extra_columns: str
) -> DataFrame:
    """Select entities of one kind, with their payload fields as columns, plus `extra_columns`."""
    return select_with_lineage(
        entities.filter(is_kind(kind)), f"{kind}.*", *extra_columns
    )


def drop_departures(rows: DataFrame) -> DataFrame:
    """Null out the departure and properties of each stop time update so that they are not read.

    Spark cannot prune nested fields of an exploded array, but can prune those left out of a zip.
    """
    element_type = rows.schema["stop_time_update"].dataType.elementType
    field_arrays = (
        (
            array().cast(ArrayType(field.dataType))
            if field.name in ("departure", "stop_time_properties")
            else col(f"stop_time_update.{field.name}")
        )
        for field in element_type
    )
    aliased_arrays = (
        values.alias(name) for values, name in zip(field_arrays, element_type.names)
    )
    return rows.withColumn("stop_time_update", arrays_zip(*aliased_arrays))


def _descriptor_columns(policy: NullPolicy) -> list[Column]:
    """Return the trip and vehicle descriptor columns of a vehicle position or trip update."""
    return [
        *(
            text(f"trip.{name}")
            for name in ("trip_id", "route_id", "start_time", "start_date")
        ),
        policy.code("trip.direction_id", default=0),
        enum_with_default("trip.schedule_relationship", codes.SCHEDULED),
        text("vehicle.id", "vehicle_id"),
        text("vehicle.label", "vehicle_label"),
    ]


def _last_fetch_columns() -> list[Column]:
    return [
        expr("receipt.fetch_id AS last_fetch_id"),
        expr("receipt.fetched_at AS updated_at"),
    ]


def _explode_structs(
    rows: DataFrame, array_column: str, *extra_columns: str
) -> DataFrame:
    """Explode an array of structs into rows, with the index in `pos` and the fields as columns."""
    exploded = rows.selectExpr(
        *_LINEAGE_COLUMNS,
        *extra_columns,
        f"posexplode({array_column}) AS (pos, element)",
    )
    return exploded.selectExpr(*_LINEAGE_COLUMNS, *extra_columns, "pos", "element.*")


def flatten_vehicle_positions(rows: DataFrame, policy: NullPolicy) -> DataFrame:
    """Flatten each vehicle's position, trip and occupancy into columns."""
    return rows.select(
        *_LINEAGE_COLUMNS,
        *_last_fetch_columns(),
        *_descriptor_columns(policy),
        *(
            coordinate_decimal(policy.number(f"position.{name}")).alias(name)
            for name in ("latitude", "longitude")
        ),
        *(
            policy.number(f"position.{name}")
            for name in ("bearing", "speed", "odometer")
        ),
        *map(
            policy.number,
            ("current_stop_sequence", "occupancy_percentage", "timestamp"),
        ),
        text("stop_id"),
        policy.code("current_status", default=codes.IN_TRANSIT_TO),
        policy.code("congestion_level", default=codes.UNKNOWN_CONGESTION),
        policy.code("occupancy_status", default=codes.OCCUPANCY_EMPTY),
    )


def explode_carriages(rows: DataFrame, policy: NullPolicy) -> DataFrame:
    """Return one row per carriage, numbered by array index. Negative percentages become null."""
    percentage = when(
        col("occupancy_percentage") >= 0, policy.number("occupancy_percentage")
    )
    return _explode_structs(rows, "multi_carriage_details").select(
        *_LINEAGE_COLUMNS,
        col("pos").alias("carriage_sequence"),
        text("id", "carriage_id"),
        text("label"),
        policy.code("occupancy_status", default=codes.OCCUPANCY_NO_DATA),
        percentage.alias("occupancy_percentage"),
    )


def flatten_trip_updates(rows: DataFrame, policy: NullPolicy) -> DataFrame:
    """Flatten the trip-level fields of each trip update into columns."""
    return rows.select(
        *_LINEAGE_COLUMNS,
        *_last_fetch_columns(),
        *_descriptor_columns(policy),
        policy.number("timestamp"),
        policy.number("delay"),
    )


def explode_stop_time_updates(rows: DataFrame, policy: NullPolicy) -> DataFrame:
    """Return one row per stop time update, with its predicted arrival and departure."""
    events = ("arrival", "departure")
    return _explode_structs(rows, "stop_time_update").select(
        *_LINEAGE_COLUMNS,
        "pos",
        policy.number("stop_sequence"),
        text("stop_id"),
        enum_with_default("schedule_relationship", codes.SCHEDULED),
        *(
            policy.event_field(e, field)
            for e in events
            for field in ("delay", "time", "uncertainty")
        ),
        *(
            policy.extension(f"{e}.scheduled_time", f"{e}_scheduled_time")
            for e in events
        ),
        *(
            policy.extension(f"nullif(stop_time_properties.{name}, '')", name)
            for name in ("stop_headsign", "assigned_stop_id")
        ),
    )


def flatten_alerts(rows: DataFrame, policy: NullPolicy) -> DataFrame:
    """Flatten each alert into its enum codes and the first translation of each text field."""
    return rows.select(
        *_LINEAGE_COLUMNS,
        *_last_fetch_columns(),
        policy.code_from_one("cause", default=codes.UNKNOWN_CAUSE),
        policy.code_from_one("effect", default=codes.UNKNOWN_EFFECT),
        policy.code_from_one("severity_level", default=codes.UNKNOWN_SEVERITY),
        *map(first_translation, (*TRANSLATED_FIELDS, "cause_detail", "effect_detail")),
    )


def explode_active_periods(rows: DataFrame) -> DataFrame:
    """Return one row per alert active period. A missing or zero bound becomes null (open-ended)."""
    return _explode_structs(rows, "active_period").select(
        *_LINEAGE_COLUMNS,
        "pos",
        null_if_zero("`start`", "start_time"),
        null_if_zero("`end`", "end_time"),
    )


def explode_informed_entities(rows: DataFrame, policy: NullPolicy) -> DataFrame:
    """Return one row per entity selector: the agency, route, trip or stop that an alert affects."""
    return _explode_structs(rows, "informed_entity").select(
        *_LINEAGE_COLUMNS,
        "pos",
        text("agency_id", "agency_selector"),
        *map(text, ("route_id", "trip.trip_id", "stop_id")),
        *map(policy.number, ("route_type", "direction_id")),
    )


def explode_translations(rows: DataFrame) -> DataFrame:
    """Return one row per translation of an alert's URL, header and description."""
    unpivoted = rows.unpivot(
        list(_LINEAGE_COLUMNS), list(TRANSLATED_FIELDS), "field_name", "translated"
    )
    return _explode_structs(unpivoted, "translated.translation", "field_name").select(
        *_LINEAGE_COLUMNS,
        "field_name",
        "pos",
        text("language"),
        text("text", "text_value"),
        *(
            lit(None).cast("string").alias(name)
            for name in ("image_url", "image_media_type")
        ),
    )
