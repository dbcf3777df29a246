"""Scheduled service analytics: service dates, arrival and departure times, and headways."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
    unix_date,
    when,
)

from stopwise.functions import codes
from stopwise.functions.columns import evaluate_once, set_digest
from stopwise.functions.times import (
    from_epoch,
    valid_zone_or_utc,
    service_day_start,
    service_seconds,
)
from stopwise.operators.keyed import disable_broadcast, skew_safe_lookup
from stopwise.schemas import WEEKDAYS, TableProvider
from stopwise.scratch import materialize

ROUTE_KEY = ("agency_id", "route_id")
_SERVICE_DAY_KEY = ("service_id", "service_date")


def is_boarding_allowed(boarding_type_col: str) -> Column:
    """Return whether a call's `pickup_type` or `drop_off_type` allows boarding or alighting."""
    return ~col(boarding_type_col).eqNullSafe(codes.NOT_AVAILABLE)


def service_days(
    timetable: TableProvider, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the active dates of each service, optionally limited to `first` through `last`.

    `added` flags dates that are active only because of a `calendar_dates` exception.
    """
    first, last = (lit(day).cast("date") for day in (first, last))
    start_day = unix_date(greatest("start_date", first))
    end_day = unix_date(least("end_date", last))
    regular_days = (
        timetable["calendar"]
        .filter(start_day <= end_day)
        .select(
            "service_id",
            array(*WEEKDAYS).alias("flags"),
            explode(sequence(start_day, end_day)),
        )
        .withColumn("service_date", date_from_unix_date("col"))
        .filter("flags[weekday(service_date)] = 1")
        .selectExpr(*_SERVICE_DAY_KEY, "false AS added", "false AS removed")
    )
    exceptions = (
        timetable["calendar_dates"]
        .filter(col("exception_type").isin(codes.SERVICE_ADDED, codes.SERVICE_REMOVED))
        .filter(col("date").between(coalesce(first, "date"), coalesce(last, "date")))
        .selectExpr(
            "service_id", "date", "true", f"exception_type = {codes.SERVICE_REMOVED}"
        )
    )
    return (
        regular_days.union(exceptions)
        .groupBy(*_SERVICE_DAY_KEY)
        .agg(bool_and("added").alias("added"), bool_or("removed").alias("removed"))
        .filter("NOT removed")
        .drop("removed")
    )


def trips_with_time_zone(timetable: TableProvider) -> DataFrame:
    """Add the agency's `time_zone` to each trip, defaulting to UTC if it is missing or invalid."""
    time_zones = timetable["agency"].select(
        "agency_id", valid_zone_or_utc("agency_timezone").alias("time_zone")
    )
    return skew_safe_lookup(timetable["trips"], time_zones, ["agency_id"]).fillna(
        {"time_zone": "UTC"}
    )


def planned_runs(
    trips: DataFrame, timetable: TableProvider, first: date | None, last: date | None
) -> DataFrame:
    """Expand trips to one row per active `service_date` from `first` through `last`."""
    active_days = service_days(timetable, first, last).drop("added")
    return skew_safe_lookup(trips, active_days, ["service_id"], "inner")


def dated_runs(runs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each run's key, route, direction and `day_start` in epoch seconds.

    `runs` is the result of applying `planned_runs` to `trips_with_time_zone`.
    """
    return runs.select(
        "service_date",
        "trip_id",
        *ROUTE_KEY,
        "direction_id",
        service_day_start("service_date", "time_zone").alias("day_start"),
        *extra_cols,
    )


def timed_calls(stop_times: DataFrame) -> DataFrame:
    """Return all calls, with `arrives` and `departs` in seconds since the service day started."""
    return stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        is_boarding_allowed("pickup_type").alias("boards"),
        is_boarding_allowed("drop_off_type").alias("alights"),
        service_seconds("arrival_time").alias("arrives"),
        service_seconds("departure_time").alias("departs"),
    )


def join_calls_to_runs(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Join `timed_calls` to `dated_runs` and convert the call times to epoch seconds."""
    epoch_cols = {name: col("day_start") + col(name) for name in ("arrives", "departs")}
    return (
        skew_safe_lookup(disable_broadcast(calls), runs, ["trip_id"], "inner")
        .withColumns(epoch_cols)
        .drop("day_start")
    )


def dated_calls(
    timetable: TableProvider, first: date | None, last: date | None
) -> DataFrame:
    """Return one row per run and call, with `arrives` and `departs` in epoch seconds."""
    runs = dated_runs(
        planned_runs(trips_with_time_zone(timetable), timetable, first, last)
    )
    return join_calls_to_runs(timed_calls(timetable["stop_times"]), runs)


def dated_timetable(timetable: TableProvider, first: date, last: date) -> DataFrame:
    """Return the calls for service dates `first` through `last`, with UTC timestamps."""
    return dated_calls(timetable, first, last).select(
        "service_date",
        "trip_id",
        "stop_sequence",
        *ROUTE_KEY,
        "direction_id",
        "stop_id",
        from_epoch("arrives").alias("arrives_at"),
        from_epoch("departs").alias("departs_at"),
    )


def trip_summary(timetable: TableProvider) -> DataFrame:
    """Summarize each trip with its route name, first and last call, and shape point count."""
    call_stats = (
        timetable["stop_times"]
        .groupBy("trip_id")
        .agg(
            count("*").alias("calls"),
            min_by("stop_id", "stop_sequence").alias("stop_id"),
            min_by("departure_time", "stop_sequence").alias("first_departure"),
            max_by("arrival_time", "stop_sequence").alias("last_arrival"),
        )
    )
    stop_names = timetable["stops"].selectExpr(
        "stop_id", "stop_name AS first_stop_name"
    )
    point_counts = timetable["shapes"].groupBy("agency_id", "shape_id").count()

    trips = timetable["trips"].join(call_stats, "trip_id", "left")
    trips = skew_safe_lookup(
        trips, timetable["routes"].select(*ROUTE_KEY, "route_long_name"), ROUTE_KEY
    )
    trips = skew_safe_lookup(
        skew_safe_lookup(trips, stop_names, ["stop_id"]),
        point_counts,
        ["agency_id", "shape_id"],
    )
    return trips.selectExpr(
        "trip_id",
        *ROUTE_KEY,
        "service_id",
        "trip_headsign",
        "route_long_name",
        "coalesce(calls, 0) AS calls",
        "first_stop_name",
        "first_departure",
        "last_arrival",
        "coalesce(count, 0) AS shape_points",
    )


def route_service_levels(timetable: TableProvider) -> DataFrame:
    """Compute the trip count, operating hours and peak vehicle requirement per route and day.

    A route's metrics are identical on all days with the same set of active services. They are
    computed for one representative date per pattern, which avoids joining trips to a year of dates.
    """
    time_cols = [service_seconds("arrival_time"), service_seconds("departure_time")]
    trip_spans = (
        timetable["stop_times"]
        .groupBy("trip_id")
        .agg(
            F.min(least(*time_cols)).alias("starts"),
            F.max(greatest(*time_cols)).alias("ends"),
        )
        .filter("starts IS NOT NULL")
    )
    events = trip_spans.join(timetable["trips"], "trip_id").selectExpr(
        *ROUTE_KEY, "service_id", "stack(2, starts, 1, ends, -1) AS (second, change)"
    )

    route_day_key = [*ROUTE_KEY, "service_date"]
    route_services = timetable["trips"].select(*ROUTE_KEY, "service_id").distinct()
    active_services = skew_safe_lookup(
        route_services, service_days(timetable), ["service_id"], "inner"
    )
    route_days = materialize(
        active_services.groupBy(*route_day_key)
        .agg(set_digest("service_id").alias("pattern"))
        .select(
            *route_day_key,
            F.min("service_date")
            .over(Window.partitionBy(*ROUTE_KEY, "pattern"))
            .alias("model_date"),
        )
    )
    pattern_key = [*ROUTE_KEY, "model_date"]
    pattern_services = active_services.join(
        route_days.filter("service_date = model_date"), route_day_key
    )

    # Pre-aggregate to one row per second to keep window partitions small, even for busy routes.
    trips_by_second = (
        skew_safe_lookup(events, pattern_services, [*ROUTE_KEY, "service_id"], "inner")
        .groupBy(*pattern_key, "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(pattern_key).orderBy("second")),
        )
    )
    service_levels = trips_by_second.groupBy(*pattern_key).agg(
        F.sum("started").alias("trips"),
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        F.sum(-col("change") * col("second")).alias("service_seconds"),
        F.max("under_way").alias("peak_trips"),
    )
    return route_days.join(service_levels, pattern_key).drop("model_date")


def scheduled_headways(timetable: TableProvider, day: date) -> DataFrame:
    """Compute scheduled headways for one day, per route, direction and stop.

    `mean_wait` is the expected wait for a rider who arrives at a random time.
    """
    group_cols = [*ROUTE_KEY, "direction_id", "stop_id"]
    runs = planned_runs(timetable["trips"], timetable, day, day)
    departures = (
        timetable["stop_times"]
        .filter(is_boarding_allowed("pickup_type"))
        .select(
            "trip_id",
            "stop_id",
            evaluate_once(service_seconds("departure_time")).alias("second"),
        )
        .filter("second IS NOT NULL")
    )
    # Pre-aggregate to one row per second to keep window partitions small, even for busy stops.
    previous_departure = lag("second").over(
        Window.partitionBy(group_cols).orderBy("second")
    )
    departures_by_second = (
        skew_safe_lookup(disable_broadcast(departures), runs, ["trip_id"], "inner")
        .groupBy(*group_cols, "second")
        .count()
        .withColumns(
            {
                "gap": col("second") - previous_departure,
                "tie": when(col("count") > 1, 0),
            }
        )
    )
    total_gap = coalesce(F.sum("gap"), lit(0))
    return departures_by_second.groupBy(*group_cols).agg(
        F.sum("count").alias("departures"),
        F.min(least("gap", "tie")).alias("min_gap"),
        F.max(greatest("gap", "tie")).alias("max_gap"),
        try_divide(total_gap, F.sum("count") - 1).alias("mean_gap"),
        try_divide(F.sum(col("gap") * col("gap")), 2 * total_gap).alias("mean_wait"),
    )
