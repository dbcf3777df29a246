"""Detect and repair timetable data quality issues that key and type checks do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from stopwise.functions.times import service_seconds
from stopwise.operators.keyed import skew_safe_lookup, union_all
from stopwise.operators.ordered import (
    with_trip_aggregates,
    next_value,
    previous_value,
    count_before,
    trips_fit_in_task,
)
from stopwise.schemas import TableProvider

CALL_KEY = ("trip_id", "stop_sequence")


def interpolate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Return each call's arrival time in seconds, linearly interpolating missing values.

    `method` is `given` for a time from the timetable, `distance` or `count` for one interpolated by
    distance or call count between the nearest known times, or `none` if one side has no known time.
    """
    fits_in_task = trips_fit_in_task(stop_times)
    known_time = coalesce(
        service_seconds("arrival_time"), service_seconds("departure_time")
    )
    calls = stop_times.select(
        *CALL_KEY,
        col("shape_dist_traveled").alias("metres"),
        known_time.alias("second"),
    )
    numbered_calls = with_trip_aggregates(
        calls, fits_in_task, number=count_before()
    ).fillna({"number": 0})
    known_point = expr("if(second IS NULL, NULL, struct(number, second, metres))")
    return (
        with_trip_aggregates(
            numbered_calls,
            fits_in_task,
            before=previous_value(known_point),
            after=next_value(known_point),
        )
        .selectExpr(
            *CALL_KEY,
            """CASE WHEN second IS NOT NULL THEN 'given'
                    WHEN before IS NULL OR after IS NULL THEN 'none'
                    WHEN before.metres < after.metres
                         AND metres BETWEEN before.metres AND after.metres THEN 'distance'
                    ELSE 'count' END AS method""",
            """coalesce(second, before.second + (after.second - before.second) * if(
                   method = 'distance',
                   double(metres - before.metres) / double(after.metres - before.metres),
                   (number - before.number) / (after.number - before.number)
               )) AS arrival_seconds""",
        )
        .select(*CALL_KEY, "arrival_seconds", "method")
    )


def timetable_quality(timetable: TableProvider) -> DataFrame:
    """Return one row per rule violated by a call or trip. `stop_sequence` is null for trips."""
    stop_times = timetable["stop_times"]
    trips = timetable["trips"]

    parsed_calls = stop_times.withColumns(
        {
            "arrives": service_seconds("arrival_time"),
            "departs": service_seconds("departure_time"),
        }
    ).selectExpr(
        *CALL_KEY,
        "arrives",
        "departs",
        """(arrival_time IS NOT NULL AND arrives IS NULL)
           OR (departure_time IS NOT NULL AND departs IS NULL) AS malformed_time""",
    )
    call_violations = (
        with_trip_aggregates(
            parsed_calls,
            trips_fit_in_task(stop_times),
            left_before=previous_value("departs"),
        )
        .selectExpr(
            *CALL_KEY,
            "malformed_time",
            "departs < arrives AS departs_before_arrival",
            "arrives < left_before AS runs_backwards",
        )
        .unpivot(list(CALL_KEY), None, "rule_name", "broken")
        .filter("broken")
    )

    def find_unmatched_trips(
        rule_name: str, df: DataFrame, valid_keys: DataFrame
    ) -> DataFrame:
        unmatched = skew_safe_lookup(df, valid_keys, valid_keys.columns, "left_anti")
        return unmatched.select("trip_id", lit(rule_name).alias("rule_name"))

    multi_call_trips = (
        stop_times.groupBy("trip_id").count().filter("count > 1").select("trip_id")
    )
    service_ids = union_all(
        timetable[table].select("service_id")
        for table in ("calendar", "calendar_dates")
    )
    shape_keys = timetable["shapes"].select("agency_id", "shape_id")
    return union_all(
        [
            call_violations.select("rule_name", *CALL_KEY),
            find_unmatched_trips("too_few_calls", trips, multi_call_trips),
            find_unmatched_trips("unknown_service", trips, service_ids.distinct()),
            find_unmatched_trips(
                "unknown_shape",
                trips.filter("shape_id IS NOT NULL"),
                shape_keys.distinct(),
            ),
        ]
    )
