"""Timetable row versioning, service retirement and per-agency feed extraction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from stopwise.analytics.service import service_days
from stopwise.operators.keyed import latest_per_key, skew_safe_lookup, union_all
from stopwise.schemas import Table, TableProvider
from stopwise.scratch import materialize

# Key columns used to delete rows from each table when services are retired.
RETIREMENT_KEYS = {
    "calendar": ("service_id",),
    "calendar_dates": ("service_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id",),
    "routes": ("route_id", "agency_id"),
    "shapes": ("shape_id", "agency_id"),
}


def build_row_versions(
    stored: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Build each key's SCD Type 2 history: the stored row, then each delivery that changes it.

    `incoming` has typed records with `feed_seq`, `row_pos` and `fetched_at`. Only the last record
    per key and delivery is kept, so the window sorts at most one row per delivery for each key.
    A version is valid from `feed_seq` until `next_feed_seq`, and from `valid_from` to `valid_to`.
    """
    deduplicated = latest_per_key(incoming, [*table.key, "feed_seq"], "row_pos").drop(
        "row_pos"
    )
    version_window = Window.partitionBy(*table.key).orderBy("feed_seq")
    changed_column_names = (
        when(
            col("earlier").isNotNull() & ~col(name).eqNullSafe(col("earlier")[name]),
            name,
        )
        for name in sorted(table.columns)
    )
    return (
        union_all([stored.select(*table.columns), deduplicated])
        .withColumn("earlier", lag(struct(*table.columns)).over(version_window))
        .withColumn("changed_columns", array_compact(array(*changed_column_names)))
        .filter("earlier IS NULL OR size(changed_columns) > 0")
        .select(
            *table.columns,
            row_number().over(version_window).alias("version"),
            "feed_seq",
            lead("feed_seq").over(version_window).alias("next_feed_seq"),
            col("fetched_at").alias("valid_from"),
            lead("fetched_at").over(version_window).alias("valid_to"),
            "changed_columns",
        )
    )


def get_rows_as_of(versions: DataFrame, table: Table, feed_seq: int) -> DataFrame:
    """Return a table's snapshot after delivery `feed_seq`, from its `build_row_versions` output."""
    has_started = col("feed_seq").isNull() | (col("feed_seq") <= feed_seq)
    not_superseded = col("next_feed_seq").isNull() | (col("next_feed_seq") > feed_seq)
    return versions.filter(has_started & not_superseded).select(*table.columns)


def build_version_log(versions: DataFrame, table: Table) -> DataFrame:
    """Reduce `build_row_versions` output to keys and metadata, in a schema shared by all tables."""
    id_column = next(
        (n for n in table.key if n.endswith("_id") and n != "agency_id"), "agency_id"
    )
    other_keys = [name for name in table.key if name != id_column]
    key_exprs = (
        f"CAST({next((n for n in other_keys if n.endswith(suffix)), 'NULL')} AS {data_type}) AS key_{suffix}"
        for suffix, data_type in (
            ("agency_id", "string"),
            ("sequence", "int"),
            ("date", "date"),
        )
    )
    metadata_columns = (
        "version",
        "feed_seq",
        "valid_from",
        "valid_to",
        "changed_columns",
    )
    return versions.selectExpr(
        f"'{table.name}' AS table_name",
        f"{id_column} AS record_id",
        *key_exprs,
        *metadata_columns,
    )


def find_retired_keys(timetable: TableProvider, since: date) -> dict[str, DataFrame]:
    """Return the distinct keys unused from `since` onward for each table in `RETIREMENT_KEYS`.

    These are the known services that never run again, their trips, and the routes and shapes used
    only by those trips. Trips of unknown services are retained.
    """
    known_services = union_all(
        timetable[n].select("service_id") for n in ("calendar", "calendar_dates")
    )
    active_services = (
        service_days(timetable, first=since).select("service_id").distinct()
    )
    retired_services = materialize(
        known_services.distinct().join(active_services, "service_id", "left_anti")
    )
    flagged_trips = skew_safe_lookup(
        timetable["trips"],
        retired_services.withColumn("is_over", lit(True)),
        ["service_id"],
    )
    trips = materialize(
        flagged_trips.select("trip_id", "agency_id", "route_id", "shape_id", "is_over")
    )

    def find_unused_keys(name: str) -> DataFrame:
        flagged_keys = trips.groupBy(*RETIREMENT_KEYS[name]).agg(
            expr("count(is_over) = count(*) AS is_over")
        )
        return flagged_keys.filter(col("is_over")).drop("is_over")

    return {
        **dict.fromkeys(("calendar", "calendar_dates"), retired_services),
        **dict.fromkeys(
            ("trips", "stop_times"), trips.filter("is_over").select("trip_id")
        ),
        **{name: find_unused_keys(name) for name in ("routes", "shapes")},
    }


def split_timetable_by_agency(timetable: TableProvider) -> dict[str, DataFrame]:
    """Return the eight timetable tables, with each row repeated per agency `feed` that needs it.

    A feed contains its agency's routes, trips, shapes and stops, the stop times and calendars of
    those trips, the stops those stop times reference, and the ancestor stations of all its stops.
    """
    agencies = timetable["agency"].withColumn("feed", col("agency_id"))

    def select_agency_rows(name: str) -> DataFrame:
        return skew_safe_lookup(
            timetable[name],
            agencies.select("agency_id", "feed"),
            ["agency_id"],
            "inner",
        )

    def select_referenced_rows(
        name: str, join_key: str, referencing_df: DataFrame
    ) -> DataFrame:
        return skew_safe_lookup(
            timetable[name],
            referencing_df.select(join_key, "feed").distinct(),
            [join_key],
            "inner",
        )

    trips = select_agency_rows("trips")
    stop_times = skew_safe_lookup(
        timetable["stop_times"], trips.select("trip_id", "feed"), ["trip_id"], "inner"
    )
    feed_stops = union_all(
        df.select("feed", "stop_id") for df in (select_agency_rows("stops"), stop_times)
    )
    return {
        "agency": agencies,
        "stops": select_referenced_rows(
            "stops", "stop_id", _add_ancestor_stops(feed_stops, timetable["stops"])
        ),
        "routes": select_agency_rows("routes"),
        "calendar": select_referenced_rows("calendar", "service_id", trips),
        "calendar_dates": select_referenced_rows("calendar_dates", "service_id", trips),
        "trips": trips,
        "stop_times": stop_times,
        "shapes": select_agency_rows("shapes"),
    }


def _add_ancestor_stops(feed_stops: DataFrame, stops: DataFrame) -> DataFrame:
    """Add each feed's parent stations until no new ones are found, so cycles also terminate."""
    parents = stops.filter("parent_station IS NOT NULL").select(
        "stop_id", "parent_station"
    )
    levels = [materialize(feed_stops.distinct())]
    while not levels[-1].isEmpty():
        next_level = skew_safe_lookup(levels[-1], parents, ["stop_id"], "inner")
        next_level = next_level.selectExpr("feed", "parent_station AS stop_id")
        levels.append(materialize(next_level.subtract(union_all(levels))))
    return union_all(levels)
