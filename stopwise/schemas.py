"""Table definitions for the store: column types, primary keys, required columns and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame

STRING = "string"
INT = "int"
LONG = "bigint"
FLOAT = "float"
DOUBLE = "double"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
DEGREES = "decimal(10,7)"
METRES = "decimal(10,3)"


class TableProvider(Protocol):
    """Provides DataFrames by table name, e.g. a store, a dataset or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key in which `columns` reference the primary key of the `parent` table."""

    parent: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A table definition.

    `provenance` columns are stored after the data columns and record each row's lineage. Large
    tables are partitioned by the SQL expression `filed_by`, so jobs can prune partitions they do
    not touch. `sorted_by` sorts the data files by the columns that readers filter on.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    links: tuple[ForeignKey, ...] = ()
    provenance: Mapping[str, str] = field(default_factory=dict)
    filed_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.provenance}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


AUTHORITY_BUCKETS = 4
LONG_SESSIONS_PARTITION = "-1"


def authority_bucket_expr(num_buckets: int = AUTHORITY_BUCKETS) -> str:
    return f"pmod(hash(authority), {num_buckets})"


def _feed_day_partition_expr(timestamp_col: str) -> str:
    """Map dates onto a fixed number of partitions, since feeds can report arbitrary timestamps."""
    return f"pmod(unix_date(date({timestamp_col})), 64)"


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The source archive of a timetable row and the store version that ingested it.
_SCHEDULE_PROVENANCE = {"feed_seq": LONG, "store_version": LONG}
_AGENCY_FK = ForeignKey("agency", ("agency_id",))

# GTFS schedule tables in dependency order (parents before children).
TIMETABLE_TABLES = _index_by_name(
    Table(
        "agency",
        {
            "agency_id": STRING,
            "agency_name": STRING,
            "agency_url": STRING,
            "agency_timezone": STRING,
            "agency_lang": STRING,
            "agency_phone": STRING,
            "agency_fare_url": STRING,
            "agency_email": STRING,
        },
        key=("agency_id",),
        required=("agency_id", "agency_name", "agency_url", "agency_timezone"),
        provenance=_SCHEDULE_PROVENANCE,
    ),
    Table(
        "stops",
        {
            "stop_id": STRING,
            "agency_id": STRING,
            "stop_code": STRING,
            "stop_name": STRING,
            "stop_desc": STRING,
            "stop_lat": DEGREES,
            "stop_lon": DEGREES,
            "zone_id": STRING,
            "stop_url": STRING,
            "location_type": INT,
            "parent_station": STRING,
            "wheelchair_boarding": INT,
            "platform_code": STRING,
        },
        key=("stop_id",),
        required=("stop_id", "stop_name", "stop_lat", "stop_lon"),
        links=(_AGENCY_FK,),
        provenance=_SCHEDULE_PROVENANCE,
    ),
    Table(
        "routes",
        {
            "route_id": STRING,
            "agency_id": STRING,
            "route_short_name": STRING,
            "route_long_name": STRING,
            "route_desc": STRING,
            "route_type": INT,
            "route_url": STRING,
            "route_color": STRING,
            "route_text_color": STRING,
        },
        key=("route_id", "agency_id"),
        required=("route_id", "agency_id", "route_type"),
        links=(_AGENCY_FK,),
        provenance=_SCHEDULE_PROVENANCE,
    ),
    Table(
        "calendar",
        {
            "service_id": STRING,
            **dict.fromkeys(WEEKDAYS, INT),
            "start_date": DATE,
            "end_date": DATE,
        },
        key=("service_id",),
        required=("service_id", *WEEKDAYS, "start_date", "end_date"),
        provenance=_SCHEDULE_PROVENANCE,
    ),
    Table(
        "calendar_dates",
        {"service_id": STRING, "date": DATE, "exception_type": INT},
        key=("service_id", "date"),
        required=("service_id", "date", "exception_type"),
        provenance=_SCHEDULE_PROVENANCE,
    ),
    Table(
        "trips",
        {
            "trip_id": STRING,
            "route_id": STRING,
            "agency_id": STRING,
            "service_id": STRING,
            "trip_headsign": STRING,
            "trip_short_name": STRING,
            "direction_id": INT,
            "block_id": STRING,
            "shape_id": STRING,
            "wheelchair_accessible": INT,
            "bikes_allowed": INT,
        },
        key=("trip_id",),
        required=("trip_id", "route_id", "agency_id", "service_id"),
        links=(ForeignKey("routes", ("route_id", "agency_id")),),
        provenance=_SCHEDULE_PROVENANCE,
    ),
    Table(
        "stop_times",
        {
            "trip_id": STRING,
            "arrival_time": STRING,
            "departure_time": STRING,
            "stop_id": STRING,
            "stop_sequence": INT,
            "stop_headsign": STRING,
            "pickup_type": INT,
            "drop_off_type": INT,
            "shape_dist_traveled": METRES,
            "timepoint": INT,
        },
        key=("trip_id", "stop_sequence"),
        required=("trip_id", "stop_id", "stop_sequence"),
        links=(ForeignKey("trips", ("trip_id",)), ForeignKey("stops", ("stop_id",))),
        provenance=_SCHEDULE_PROVENANCE,
        sorted_by=("trip_id", "stop_sequence"),
    ),
    Table(
        "shapes",
        {
            "agency_id": STRING,
            "shape_id": STRING,
            "shape_pt_lat": DEGREES,
            "shape_pt_lon": DEGREES,
            "shape_pt_sequence": INT,
            "shape_dist_traveled": METRES,
        },
        key=("agency_id", "shape_id", "shape_pt_sequence"),
        required=(
            "agency_id",
            "shape_id",
            "shape_pt_lat",
            "shape_pt_lon",
            "shape_pt_sequence",
        ),
        links=(_AGENCY_FK,),
        provenance=_SCHEDULE_PROVENANCE,
    ),
)

ENTITY_KEY = ("authority", "entity_id")
_ENTITY_COLUMNS = dict.fromkeys(ENTITY_KEY, STRING)

# An entity row's fetch time, fetch ID and position in the fetch. Receipts sort in arrival order.
RECEIPT_TYPE = f"struct<fetched_at:{TIMESTAMP},fetch_id:{LONG},entity_pos:{INT}>"
_REALTIME_PROVENANCE = {
    "receipt": RECEIPT_TYPE,
    "poll_at": TIMESTAMP,
    "store_version": LONG,
}
_AUTHORITY_FK = ForeignKey("rt_authorities", ("authority",))
_FETCH_FK = ForeignKey("feed_fetches", ("last_fetch_id",))
_TRIP_COLUMNS = {
    "trip_id": STRING,
    "route_id": STRING,
    "direction_id": INT,
    "start_time": STRING,
    "start_date": STRING,
    "schedule_relationship": INT,
}
_EVENT_COLUMNS = {
    "arrival_delay": INT,
    "arrival_time": LONG,
    "arrival_uncertainty": INT,
    "arrival_scheduled_time": LONG,
    "departure_delay": INT,
    "departure_time": LONG,
    "departure_uncertainty": INT,
    "departure_scheduled_time": LONG,
}


def _entity_table(name: str, columns: Mapping[str, str]) -> Table:
    return Table(
        name,
        {**_ENTITY_COLUMNS, "last_fetch_id": LONG, **columns, "updated_at": TIMESTAMP},
        key=ENTITY_KEY,
        required=(*ENTITY_KEY, "updated_at"),
        links=(_AUTHORITY_FK, _FETCH_FK),
        provenance=_REALTIME_PROVENANCE,
        filed_by=authority_bucket_expr(),
    )


def _child_table(
    name: str, parent: str, place: Mapping[str, str], columns: Mapping[str, str]
) -> Table:
    return Table(
        name,
        {**_ENTITY_COLUMNS, **place, **columns},
        key=(*ENTITY_KEY, *place),
        required=(*ENTITY_KEY, *place),
        links=(ForeignKey(parent, ENTITY_KEY),),
        provenance=_REALTIME_PROVENANCE,
        filed_by=authority_bucket_expr(),
    )


# The latest state of every GTFS Realtime entity.
STATE_TABLES = _index_by_name(
    _entity_table(
        "vehicle_positions",
        {
            "vehicle_id": STRING,
            "vehicle_label": STRING,
            **_TRIP_COLUMNS,
            "latitude": DEGREES,
            "longitude": DEGREES,
            "bearing": FLOAT,
            "speed": FLOAT,
            "odometer": DOUBLE,
            "current_stop_sequence": LONG,
            "stop_id": STRING,
            "current_status": INT,
            "congestion_level": INT,
            "occupancy_status": INT,
            "occupancy_percentage": INT,
            "timestamp": LONG,
        },
    ),
    _child_table(
        "vehicle_carriage_details",
        parent="vehicle_positions",
        place={"carriage_sequence": INT},
        columns={
            "carriage_id": STRING,
            "label": STRING,
            "occupancy_status": INT,
            "occupancy_percentage": INT,
        },
    ),
    _entity_table(
        "trip_updates",
        {
            **_TRIP_COLUMNS,
            "vehicle_id": STRING,
            "vehicle_label": STRING,
            "timestamp": LONG,
            "delay": INT,
        },
    ),
    _child_table(
        "stop_time_updates",
        parent="trip_updates",
        place={"pos": INT},
        columns={
            "stop_sequence": LONG,
            "stop_id": STRING,
            **_EVENT_COLUMNS,
            "schedule_relationship": INT,
            "stop_headsign": STRING,
            "assigned_stop_id": STRING,
        },
    ),
    _entity_table(
        "alerts",
        {
            "cause": INT,
            "effect": INT,
            "severity_level": INT,
            "url": STRING,
            "header_text": STRING,
            "description_text": STRING,
            "cause_detail": STRING,
            "effect_detail": STRING,
        },
    ),
    _child_table(
        "alert_active_periods",
        parent="alerts",
        place={"pos": INT},
        columns={"start_time": LONG, "end_time": LONG},
    ),
    _child_table(
        "alert_informed_entities",
        parent="alerts",
        place={"pos": INT},
        columns={
            "agency_selector": STRING,
            "route_id": STRING,
            "route_type": INT,
            "direction_id": INT,
            "trip_id": STRING,
            "stop_id": STRING,
        },
    ),
    _child_table(
        "alert_translations",
        parent="alerts",
        place={"field_name": STRING, "pos": INT},
        columns={
            "language": STRING,
            "text_value": STRING,
            "image_url": STRING,
            "image_media_type": STRING,
        },
    ),
)

# One predicted arrival per trip update and stop_sequence (or stop_id if the sequence is missing).
LIVE_ETA = Table(
    "live_eta",
    {
        **_ENTITY_COLUMNS,
        "trip_id": STRING,
        "route_id": STRING,
        "route_short_name": STRING,
        "route_long_name": STRING,
        "trip_headsign": STRING,
        "direction_id": INT,
        "start_date": STRING,
        "vehicle_id": STRING,
        "vehicle_label": STRING,
        "trip_schedule_relationship": INT,
        "stop_sequence": LONG,
        "stop_id": STRING,
        "stop_name": STRING,
        "scheduled_arrival": TIMESTAMP,
        "eta": TIMESTAMP,
        "eta_source": STRING,
        "delay_seconds": INT,
        "stop_schedule_relationship": INT,
        "vehicle_current_status": INT,
        "vehicle_lat": DEGREES,
        "vehicle_lon": DEGREES,
        "vehicle_bearing": FLOAT,
        "vehicle_speed": FLOAT,
        "occupancy_status": INT,
    },
    key=(*ENTITY_KEY, "stop_sequence", "stop_id"),
    required=(*ENTITY_KEY, "stop_id", "eta_source"),
    links=(_AUTHORITY_FK, ForeignKey("trip_updates", ENTITY_KEY)),
    provenance={"refreshed_at": TIMESTAMP},
    filed_by=authority_bucket_expr(),
    sorted_by=("stop_id", "eta"),
)

LOG_TABLES = _index_by_name(
    Table(
        "gtfs_fetches",
        {
            "feed_seq": LONG,
            "authority": STRING,
            "file": STRING,
            "fetched_at": TIMESTAMP,
            "row_counts": f"map<{STRING},{LONG}>",
            "status": INT,
        },
        key=("feed_seq",),
        required=("feed_seq", "authority", "file", "fetched_at", "status"),
    ),
    Table(
        "rt_authorities",
        {"authority": STRING, "url": STRING, "created_at": TIMESTAMP},
        key=("authority",),
        required=("authority", "url", "created_at"),
    ),
    Table(
        "feed_fetches",
        {
            "fetch_id": LONG,
            "authority": STRING,
            "endpoint": STRING,
            "entity_type": STRING,
            "fetched_at": TIMESTAMP,
            "feed_timestamp": LONG,
            "feed_version": STRING,
            "entity_count": LONG,
            "status": INT,
        },
        key=("fetch_id",),
        required=("fetch_id", "authority", "endpoint", "fetched_at", "status"),
        links=(_AUTHORITY_FK,),
        filed_by="date(fetched_at)",
    ),
)

# Inputs already processed. Unlike the log tables, these determine which inputs a job skips.
PROGRESS_TABLES = _index_by_name(
    Table(
        "loaded_archives", {"feed_seq": LONG}, key=("feed_seq",), required=("feed_seq",)
    ),
    Table(
        "applied_snapshots",
        {
            "authority": STRING,
            "poll_at": TIMESTAMP,
            "fetch_id": LONG,
            "refreshed": "boolean",
        },
        key=("authority", "poll_at", "fetch_id", "refreshed"),
        required=("authority", "poll_at", "refreshed"),
        filed_by="date(poll_at)",
    ),
)

# Quarantined input, with the rejection reason.
QUARANTINE_TABLES = _index_by_name(
    Table(
        "rejected_records",
        {
            "feed_seq": LONG,
            "table_name": STRING,
            "row_pos": LONG,
            "column_name": STRING,
            "reason": STRING,
            "raw_value": STRING,
            "parent_table": STRING,
        },
        key=("feed_seq", "table_name", "row_pos", "column_name"),
        required=("feed_seq", "table_name", "row_pos", "column_name", "reason"),
    ),
    Table(
        "rejected_snapshots",
        {
            "fetch_id": LONG,
            "authority": STRING,
            "endpoint": STRING,
            "fetched_at": TIMESTAMP,
            "reason": STRING,
        },
        key=("fetch_id",),
        required=("fetch_id", "authority", "endpoint", "fetched_at", "reason"),
        filed_by="date(fetched_at)",
    ),
    Table(
        "rejected_stop_updates",
        {
            **_ENTITY_COLUMNS,
            "receipt": RECEIPT_TYPE,
            "pos": INT,
            "trip_id": STRING,
            "stop_sequence": LONG,
            "reason": STRING,
        },
        key=(*ENTITY_KEY, "receipt", "pos"),
        required=(*ENTITY_KEY, "receipt", "pos", "reason"),
    ),
)

_VEHICLE_COLUMNS = {"authority": STRING, "vehicle_id": STRING}
_REPORT_COLUMNS = {**_VEHICLE_COLUMNS, "reported_at": TIMESTAMP}

# Change-tracked alert columns. A change to any of them creates a new alert version.
ALERT_CONTENT_COLUMNS = {
    "cause": INT,
    "effect": INT,
    "severity_level": INT,
    "header_text": STRING,
    "description_text": STRING,
}


def _keyed_table(
    name: str, key: Mapping[str, str], columns: Mapping[str, str], **kwargs: Any
) -> Table:
    return Table(
        name, {**key, **columns}, key=tuple(key), required=tuple(key), **kwargs
    )


# Output tables maintained by the streaming jobs, and their logs of previously seen records.
STREAMING_TABLES = _index_by_name(
    _keyed_table(
        "newest_positions",
        key=_VEHICLE_COLUMNS,
        columns={
            "reported_at": TIMESTAMP,
            "fetch_id": LONG,
            "trip_id": STRING,
            "latitude": FLOAT,
            "longitude": FLOAT,
            "bearing": FLOAT,
            "speed": FLOAT,
        },
        provenance={"receipt": RECEIPT_TYPE},
    ),
    _keyed_table(
        "route_delay_windows",
        key={"agency_id": STRING, "route_id": STRING, "window_start": TIMESTAMP},
        columns={
            "readings": LONG,
            "late_readings": LONG,
            "mean_delay": DOUBLE,
            "max_delay": INT,
        },
        provenance={"total_delay": LONG},
        filed_by=_feed_day_partition_expr("window_start"),
    ),
    _keyed_table(
        "seen_delays",
        key={
            "authority": STRING,
            "trip_id": STRING,
            "read_at": TIMESTAMP,
            "delay": INT,
        },
        columns={},
        filed_by=_feed_day_partition_expr("read_at"),
    ),
    _keyed_table(
        "vehicle_sessions",
        key={**_VEHICLE_COLUMNS, "started_at": TIMESTAMP},
        columns={"ended_at": TIMESTAMP, "reports": LONG},
        filed_by=f"if(ended_at - started_at > INTERVAL 1 DAY, {LONG_SESSIONS_PARTITION},"
        f" {_feed_day_partition_expr('ended_at')})",
    ),
    _keyed_table(
        "seen_reports",
        key=_REPORT_COLUMNS,
        columns={},
        filed_by=_feed_day_partition_expr("reported_at"),
    ),
    _keyed_table(
        "updates_with_positions",
        key={
            "update_fetch_id": LONG,
            "update_entity_pos": INT,
            "vehicle_fetch_id": LONG,
            "vehicle_entity_pos": INT,
        },
        columns={
            "authority": STRING,
            "trip_id": STRING,
            "fetched_at": TIMESTAMP,
            "delay": INT,
            "latitude": FLOAT,
            "longitude": FLOAT,
            "occupancy_status": INT,
        },
        filed_by="date(fetched_at)",
    ),
    _keyed_table(
        "seen_trip_rows",
        key={"fetch_id": LONG, "entity_pos": INT},
        columns={
            "kind": STRING,
            "authority": STRING,
            "trip_id": STRING,
            "fetched_at": TIMESTAMP,
            "delay": INT,
            "latitude": FLOAT,
            "longitude": FLOAT,
            "occupancy_status": INT,
        },
        filed_by="date(fetched_at)",
    ),
    _keyed_table(
        "alert_versions",
        key={**_ENTITY_COLUMNS, "version": INT},
        columns={
            "valid_from": TIMESTAMP,
            "valid_to": TIMESTAMP,
            **ALERT_CONTENT_COLUMNS,
        },
        provenance={"receipt": RECEIPT_TYPE},
        filed_by="coalesce(string(date(valid_to)), 'open')",
    ),
    _keyed_table(
        "seen_alerts",
        key={**_ENTITY_COLUMNS, "receipt": RECEIPT_TYPE},
        columns=ALERT_CONTENT_COLUMNS,
        filed_by="date(receipt.fetched_at)",
    ),
)

# Full history of vehicle position reports and stop predictions.
HISTORY_TABLES = _index_by_name(
    _keyed_table(
        "vehicle_position_history",
        key=_REPORT_COLUMNS,
        columns={
            "fetch_id": LONG,
            "trip_id": STRING,
            "route_id": STRING,
            "service_date": DATE,
            "latitude": FLOAT,
            "longitude": FLOAT,
            "speed": FLOAT,
            "current_stop_sequence": LONG,
            "stop_id": STRING,
            "occupancy_status": INT,
            "occupancy_percentage": INT,
        },
        provenance={"receipt": RECEIPT_TYPE},
        filed_by=_feed_day_partition_expr("reported_at"),
    ),
    _keyed_table(
        "stop_prediction_history",
        key={"fetch_id": LONG, "entity_pos": INT, "pos": INT},
        columns={
            "authority": STRING,
            "fetched_at": TIMESTAMP,
            "trip_id": STRING,
            "service_date": DATE,
            "trip_schedule_relationship": INT,
            "stop_sequence": LONG,
            "stop_id": STRING,
            "stop_schedule_relationship": INT,
            **_EVENT_COLUMNS,
            "assigned_stop_id": STRING,
            "stop_headsign": STRING,
        },
        filed_by="date(fetched_at)",
    ),
)

STORE_TABLES = {
    **TIMETABLE_TABLES,
    **LOG_TABLES,
    **STATE_TABLES,
    LIVE_ETA.name: LIVE_ETA,
}
DECLARED_TABLES = {
    **STORE_TABLES,
    **PROGRESS_TABLES,
    **QUARANTINE_TABLES,
    **STREAMING_TABLES,
    **HISTORY_TABLES,
}
