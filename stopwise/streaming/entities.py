"""Tables maintained incrementally from a stream of decoded entities.

Arbitrarily late data is accepted, so no watermark could ever expire streaming state. These jobs
instead record processed rows in Parquet log tables partitioned by day. Each micro-batch reads and
rewrites only the affected days and commits log and result atomically, so replays are idempotent.

Each job has two stages. The first extracts its rows from the entities and runs on the stream
itself, so unused fields are pruned. The second, `update_*`, applies a batch of them to the store.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    make_interval,
    sequence,
    session_window,
    struct,
    timestamp_add,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from stopwise.analytics.punctuality import LATE_THRESHOLD_SECONDS
from stopwise.analytics.service import ROUTE_KEY
from stopwise.functions import codes
from stopwise.functions.fields import NullPolicy
from stopwise.functions.times import (
    DAY,
    MINUTE,
    epoch_seconds,
    epoch_to_local,
    valid_epoch_or_null,
    utc_day,
)
from stopwise.operators.entities import (
    ALERT,
    TRIP_UPDATE,
    VEHICLE,
    flatten_alerts,
    is_kind,
    select_entities_of_kind,
)
from stopwise.operators.history import REPORT_KEY, VEHICLE_KEY, extract_vehicle_reports
from stopwise.operators.keyed import (
    broadcast_if_small,
    disable_broadcast,
    skew_safe_lookup,
    upsert_by_key,
    salted_join,
    union_all,
)
from stopwise.operators.ordered import (
    next_value,
    groups_are_small,
    previous_value,
    with_running_aggregates,
    sum_before,
)
from stopwise.schemas import (
    ALERT_CONTENT_COLUMNS,
    ENTITY_KEY,
    LONG_SESSIONS_PARTITION,
    STREAMING_TABLES,
)
from stopwise.scratch import materialize
from stopwise.sources.snapshots import payload_types
from stopwise.store import Transaction, Store
from stopwise.streaming.batches import start_stream, replay_in_batches

WINDOW_SECONDS = 15 * MINUTE
SLIDE_SECONDS = 5 * MINUTE
SESSION_GAP_SECONDS = 15 * MINUTE
JOIN_TOLERANCE_SECONDS = MINUTE

_JOIN_BUCKET_SECONDS = 10 * JOIN_TOLERANCE_SECONDS


def located_reports(entities: DataFrame) -> DataFrame:
    """Return the vehicle reports that have a valid position."""
    reports = extract_vehicle_reports(entities).filter("latitude IS NOT NULL")
    return reports.select(*STREAMING_TABLES["newest_positions"].stored_columns)


def update_newest_positions(store: Store, reports: DataFrame) -> None:
    """Upsert each vehicle's latest position by event time, so stale late rows cannot overwrite it."""
    with store.change() as txn:
        existing = txn["newest_positions"]
        latest = upsert_by_key(existing, reports, VEHICLE_KEY, "reported_at", "receipt")
        txn.replace("newest_positions", latest)


def delay_readings(entities: DataFrame) -> DataFrame:
    """Extract trip-level delays and their timestamps from the updates of running trips."""
    relationship = coalesce("trip.schedule_relationship", lit(codes.SCHEDULED))
    return (
        select_entities_of_kind(entities, TRIP_UPDATE)
        .filter(
            valid_epoch_or_null("timestamp").isNotNull()
            & ~relationship.isin(*codes.TRIP_NOT_RUNNING)
        )
        .filter("delay IS NOT NULL AND trip.trip_id IS NOT NULL")
        .select(
            "authority",
            "trip.trip_id",
            epoch_to_local("timestamp").alias("read_at"),
            "delay",
        )
    )


def update_route_delay_windows(store: Store, readings: DataFrame) -> None:
    """Merge new delay readings into per-route sliding windows, looking up routes in `trips`."""
    window = F.window(
        "read_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )

    with store.change() as txn:
        new_readings = _append_new_rows(txn, "seen_delays", readings)
        increments = skew_safe_lookup(
            new_readings, txn["trips"], ["trip_id"], "inner"
        ).select(
            *ROUTE_KEY,
            window["start"].alias("window_start"),
            lit(1).alias("readings"),
            (col("delay") > LATE_THRESHOLD_SECONDS).cast("int").alias("late_readings"),
            col("delay").alias("total_delay"),
            col("delay").alias("max_delay"),
        )
        partitions = txn.parts_shared_with("route_delay_windows", increments)
        windows = (
            union_all([increments, txn.read("route_delay_windows", partitions)])
            .groupBy(*ROUTE_KEY, "window_start")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("readings", "late_readings", "total_delay")
                ),
                (F.sum("total_delay") / F.sum("readings")).alias("mean_delay"),
                F.max("max_delay").alias("max_delay"),
            )
        )
        txn.replace("route_delay_windows", windows, partitions)


def report_times(entities: DataFrame) -> DataFrame:
    """Return each vehicle's report times, including reports without a position."""
    return extract_vehicle_reports(entities).select(*REPORT_KEY)


def update_vehicle_sessions(store: Store, reports: DataFrame) -> None:
    """Sessionize new vehicle reports by extending, merging or creating sessions.

    Only sessions within one session gap of a vehicle's daily range of new reports are recomputed.
    """
    gap = expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    with store.change() as txn:
        new_reports = _append_new_rows(txn, "seen_reports", reports)
        # An affected session ends within a day of the report or is in the long-sessions partition.
        offsets = (-SESSION_GAP_SECONDS, DAY // 2, DAY + SESSION_GAP_SECONDS)
        candidate_ends = _shift_timestamps(new_reports, "reported_at", *offsets)
        probes = candidate_ends.selectExpr(
            "reported_at AS started_at", "reported_at AS ended_at"
        )
        partitions = txn.parts_shared_with("vehicle_sessions", probes) | {
            LONG_SESSIONS_PARTITION
        }
        time_ranges = new_reports.groupBy(
            struct(*VEHICLE_KEY).alias("vehicle"), to_date("reported_at")
        ).agg(
            (F.min("reported_at") - gap).alias("since"),
            (F.max("reported_at") + gap).alias("until"),
        )
        overlaps = expr("ended_at >= since AND started_at <= until")
        overlaps &= struct(*VEHICLE_KEY) == col("vehicle")
        existing = txn.read("vehicle_sessions", partitions)
        affected_sessions = materialize(
            skew_safe_lookup(existing, time_ranges, overlaps, "left_semi")
        )

        # Reports in one gap-sized bucket always share a session, so pre-aggregate before the shuffle.
        bucket = floor(epoch_seconds("reported_at") / SESSION_GAP_SECONDS).alias(
            "stretch"
        )
        partial_sessions = new_reports.groupBy(*VEHICLE_KEY, bucket).agg(
            F.min("reported_at").alias("started_at"),
            F.max("reported_at").alias("ended_at"),
            count("*").alias("reports"),
        )
        # The extra half second keeps reports that are exactly one gap apart in the same session.
        gap_duration = make_interval(
            secs=expr(f"bigint(ended_at - started_at) + {SESSION_GAP_SECONDS}.5")
        )
        sessions = (
            union_all([partial_sessions, affected_sessions])
            .groupBy(*VEHICLE_KEY, session_window("started_at", gap_duration))
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("reports").alias("reports"),
            )
        )
        _replace_rows(txn, "vehicle_sessions", affected_sessions, sessions)


def trip_rows(entities: DataFrame) -> DataFrame:
    """Return the trip updates and vehicle positions that have a non-empty `trip_id`."""

    def select_kind(kind: str, *value_cols: str) -> DataFrame:
        rows = select_entities_of_kind(entities, kind).filter("trip.trip_id <> ''")
        return rows.selectExpr(
            "receipt.*", f"'{kind}' kind", "authority", "trip.trip_id", *value_cols
        )

    vehicles = select_kind(
        VEHICLE, "position.latitude", "position.longitude", "occupancy_status"
    )
    return union_all([select_kind(TRIP_UPDATE, "delay"), vehicles])


def update_position_pairs(store: Store, rows: DataFrame) -> None:
    """Join trip updates to vehicle positions of the same trip fetched within the join tolerance.

    Each pair is appended exactly once, by the batch in which its second row arrives. Previously
    seen rows are only shuffled if their fetch time is close to that of a new row.
    """
    bucket = floor(epoch_seconds("fetched_at") / JOIN_TOLERANCE_SECONDS)
    with store.change() as txn:
        new_rows = _append_new_rows(txn, "seen_trip_rows", rows)
        fetch_times = new_rows.select("fetched_at").distinct()
        probes = materialize(
            _shift_timestamps(
                fetch_times,
                "fetched_at",
                -JOIN_TOLERANCE_SECONDS,
                0,
                JOIN_TOLERANCE_SECONDS,
            )
        )
        buckets = probes.select(bucket.alias("slot")).distinct()
        partitions = txn.before.parts_shared_with("seen_trip_rows", probes)
        num_buckets, min_bucket, max_bucket = buckets.agg(
            count("*"), F.min("slot"), F.max("slot")
        ).first()
        seen_rows = txn.before.read("seen_trip_rows", partitions).filter(
            bucket.between(min_bucket, max_bucket)
        )
        seen_rows = seen_rows.join(
            broadcast_if_small(buckets, num_buckets), bucket == col("slot"), "left_semi"
        )
        candidates = union_all([new_rows.withColumn("is_new", lit(True)), seen_rows])
        pairs = _pairs(candidates, candidates, "is_new").filter(
            "update_is_new OR vehicle_is_new"
        )
        txn.append("updates_with_positions", pairs)


def _pairs(
    update_rows: DataFrame, vehicle_rows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Range join on trip and time bucket, replicating each update to every bucket it may match in.

    Buckets are much wider than the join tolerance, so most updates need only one.
    """

    def time_bucket(offset: int) -> Column:
        return floor((epoch_seconds("fetched_at") + offset) / _JOIN_BUCKET_SECONDS)

    def prefix_columns(prefix: str) -> list[Column]:
        return [
            col(name).alias(f"{prefix}_{name}")
            for name in ("fetch_id", "entity_pos", *extra_cols)
        ]

    buckets = explode(
        sequence(
            time_bucket(-JOIN_TOLERANCE_SECONDS), time_bucket(JOIN_TOLERANCE_SECONDS)
        )
    )
    updates = update_rows.filter(col("kind") == TRIP_UPDATE).select(
        *prefix_columns("update"),
        "authority",
        "trip_id",
        "fetched_at",
        "delay",
        buckets.alias("slot"),
    )
    vehicles = vehicle_rows.filter(col("kind") == VEHICLE).select(
        *prefix_columns("vehicle"),
        "authority",
        "trip_id",
        time_bucket(0).alias("slot"),
        col("fetched_at").alias("seen_at"),
        "latitude",
        "longitude",
        "occupancy_status",
    )
    return salted_join(updates, vehicles, ["authority", "trip_id", "slot"]).filter(
        f"abs(fetched_at - seen_at) <= INTERVAL {JOIN_TOLERANCE_SECONDS} SECONDS"
    )


def alert_contents(entities: DataFrame) -> DataFrame:
    """Flatten alert entities into the `seen_alerts` schema."""
    alerts = flatten_alerts(select_entities_of_kind(entities, ALERT), NullPolicy.PARITY)
    return alerts.select(*STREAMING_TABLES["seen_alerts"].columns)


def update_alert_versions(store: Store, alerts: DataFrame) -> None:
    """Maintain an SCD Type 2 history of alerts, with one version per content change.

    Only alerts in the batch are processed. Versions that ended before an alert's earliest new row
    are left unchanged. Later versions are recomputed from the log, so late-arriving rows are
    inserted in the correct order.
    """
    time_col = "receipt.fetched_at"
    content = struct(*ALERT_CONTENT_COLUMNS)

    with store.change() as txn:
        new_alerts = _append_new_rows(txn, "seen_alerts", alerts)
        affected_keys = materialize(
            new_alerts.groupBy(*ENTITY_KEY).agg(F.min(time_col).alias("since"))
        )
        num_keys, earliest = affected_keys.agg(count("*"), F.min("since")).first()
        if not num_keys:
            return

        def read_affected(name: str) -> DataFrame:
            partitions = {
                day for day in txn.before.parts(name) if day >= utc_day(earliest)
            }
            keys = broadcast_if_small(affected_keys, num_keys)
            return txn.before.read(name, partitions).join(keys, list(ENTITY_KEY))

        stale_versions = materialize(
            read_affected("alert_versions").filter("coalesce(valid_to >= since, true)")
        )
        base_versions = stale_versions.filter("valid_from < since").select(
            *new_alerts.columns, "version"
        )
        rows = union_all(
            [
                new_alerts,
                read_affected("seen_alerts").filter(f"{time_col} >= since"),
                base_versions,
            ]
        )
        has_small_groups = groups_are_small(rows, ENTITY_KEY)
        with_previous = with_running_aggregates(
            rows,
            ENTITY_KEY,
            ["receipt"],
            has_small_groups,
            last_said=previous_value(content),
        )
        changes = with_previous.filter(~content.eqNullSafe(col("last_said"))).drop(
            "last_said"
        )
        # The base version contributes its own number, so numbering continues from it.
        increment = coalesce("version", lit(1))
        aggregates = {
            "earlier": sum_before(increment),
            "valid_to": next_value(time_col),
        }
        versions = with_running_aggregates(
            changes, ENTITY_KEY, ["receipt"], has_small_groups, **aggregates
        ).withColumns(
            {
                "version": coalesce("earlier", lit(0)) + increment,
                "valid_from": col(time_col),
            }
        )
        _replace_rows(txn, "alert_versions", stale_versions, versions)


class StreamingJob(NamedTuple):
    """The extract and update stages that maintain a table, and the entity kinds they read."""

    pick: Callable[[DataFrame], DataFrame]
    update: Callable[[Store, DataFrame], None]
    kinds: tuple[str, ...]

    def apply(self, store: Store, entities: DataFrame) -> None:
        """Apply one batch of entities without starting a streaming query."""
        self.update(store, self.pick(entities))


JOBS = {
    "newest_positions": StreamingJob(
        located_reports, update_newest_positions, (VEHICLE,)
    ),
    "route_delay_windows": StreamingJob(
        delay_readings, update_route_delay_windows, (TRIP_UPDATE,)
    ),
    "vehicle_sessions": StreamingJob(report_times, update_vehicle_sessions, (VEHICLE,)),
    "updates_with_positions": StreamingJob(
        trip_rows, update_position_pairs, (VEHICLE, TRIP_UPDATE)
    ),
    "alert_versions": StreamingJob(alert_contents, update_alert_versions, (ALERT,)),
}


def follow_entities(
    store: Store, entities: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates one of the tables in `JOBS` from a stream of `rt_entities` rows."""
    job = JOBS[table]
    return start_stream(store, job.pick(entities), table, job.update, every)


def replay_entities(
    store: Store, entities: DataFrame, table: str, num_batches: int = 3
) -> None:
    """Backfill one of the tables in `JOBS` by streaming stored entities in fetch order.

    Only the job's entity kinds are replayed, pruned to the fields that at least one job reads.
    """
    kinds = JOBS[table].kinds
    metadata_cols = [name for name in entities.columns if name not in payload_types()]
    payload_exprs = {
        VEHICLE: "struct(vehicle.trip, vehicle.position, vehicle.timestamp, vehicle.vehicle,"
        " vehicle.occupancy_status)",
        TRIP_UPDATE: "struct(trip_update.trip, trip_update.timestamp, trip_update.delay)",
        ALERT: "alert",
    }
    pruned = entities.filter(reduce(or_, map(is_kind, kinds))).selectExpr(
        *metadata_cols,
        *(
            f"if({kind} IS NULL, NULL, {payload_exprs[kind]}) AS {kind}"
            for kind in kinds
        ),
    )
    start_query = partial(follow_entities, store, table=table)
    replay_in_batches(
        pruned, epoch_seconds("fetched_at"), start_query, num_batches, entities.schema
    )


def _shift_timestamps(rows: DataFrame, time_col: str, *offsets: int) -> DataFrame:
    """Return `time_col` shifted by each of `offsets` seconds, one row per input row and offset."""
    shifted = (timestamp_add("SECOND", lit(offset), time_col) for offset in offsets)
    return rows.select(explode(array(*shifted)).alias(time_col))


def _append_new_rows(txn: Transaction, log_table: str, rows: DataFrame) -> DataFrame:
    """Append the distinct rows whose key is not yet in the log table, and return them."""
    seen_rows = txn.read(log_table, txn.parts_shared_with(log_table, rows))
    key = list(STREAMING_TABLES[log_table].key)
    # Partition by key up front so the anti join with the log does not need a second shuffle.
    partitioned = rows if set(rows.columns) == set(key) else rows.repartition(*key)
    new_rows = materialize(
        partitioned.distinct().join(disable_broadcast(seen_rows), key, "left_anti")
    )
    txn.append(log_table, new_rows)
    return new_rows


def _replace_rows(
    txn: Transaction, name: str, deletes: DataFrame, inserts: DataFrame
) -> None:
    """Delete stored rows by key and insert new ones. Only partitions with deletes are rewritten."""
    key = list(STREAMING_TABLES[name].key)
    partitions = txn.parts_shared_with(name, deletes)
    deleted_keys = broadcast_if_small(deletes.select(*key), deletes.count())
    retained = txn.read(name, partitions).join(deleted_keys, key, "left_anti")
    txn.replace(
        name, union_all([retained, inserts.select(*retained.columns)]), partitions
    )
