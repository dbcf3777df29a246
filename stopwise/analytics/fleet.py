"""Fleet analytics: distance travelled, occupancy and active vehicle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lag,
    when,
)

from stopwise.analytics.service import ROUTE_KEY
from stopwise.functions import codes
from stopwise.functions.fields import text
from stopwise.functions.geo import distance_m
from stopwise.functions.times import MINUTE, epoch_seconds
from stopwise.operators.entities import VEHICLE, select_entities_of_kind
from stopwise.operators.history import VEHICLE_KEY
from stopwise.operators.keyed import skew_safe_lookup

# A vehicle's path cannot be inferred across a longer gap between reports.
MAX_REPORT_GAP_SECONDS = 15 * MINUTE
# A higher speed between consecutive reports is treated as a GPS error.
MAX_SPEED_M_PER_S = 50

# HyperLogLog sketches use 2^14 registers, which gives a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def vehicle_daily_distance(history: DataFrame) -> DataFrame:
    """Compute distance travelled per vehicle and UTC day, excluding reporting gaps and GPS jumps.

    The history has at most one report per vehicle per second, which bounds window partition size.
    """
    vehicle_day_key = [*VEHICLE_KEY, "report_date"]
    reports = history.filter("latitude IS NOT NULL").select(
        *VEHICLE_KEY,
        col("reported_at").cast("date").alias("report_date"),
        epoch_seconds("reported_at").alias("second"),
        "latitude",
        "longitude",
    )
    window = Window.partitionBy(*vehicle_day_key).orderBy("second")
    segments = reports.withColumns(
        {
            f"last_{name}": lag(name).over(window)
            for name in ("second", "latitude", "longitude")
        }
    ).withColumns(
        {
            "seconds": col("second") - col("last_second"),
            "metres": distance_m(
                "last_latitude", "last_longitude", "latitude", "longitude"
            ),
        }
    )
    seconds = col("seconds")
    metres = col("metres")
    is_gap = seconds > MAX_REPORT_GAP_SECONDS
    is_jump = ~is_gap & (metres > MAX_SPEED_M_PER_S * seconds)
    is_tracked = ~is_gap & ~is_jump
    return segments.groupBy(*vehicle_day_key).agg(
        count("*").alias("reports"),
        count_if(is_gap).alias("gaps"),
        count_if(is_jump).alias("jumps"),
        F.sum(when(is_tracked, metres).otherwise(0.0)).alias("distance_m"),
        F.sum(when(is_tracked, seconds).otherwise(0)).alias("tracked_seconds"),
    )


def occupancy_reports(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Return reports with a known occupancy status for scheduled trips, with a `crowded` flag."""
    status = col("occupancy_status")
    valid_reports = history.filter(
        status.between(codes.OCCUPANCY_EMPTY, codes.NOT_ACCEPTING_PASSENGERS)
    )
    trip_routes = trips.select("trip_id", *ROUTE_KEY, "direction_id")
    return skew_safe_lookup(
        valid_reports.drop("route_id"), trip_routes, ["trip_id"], "inner"
    ).withColumn("crowded", status >= codes.STANDING_ROOM_ONLY)


def route_crowding(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate vehicle occupancy by route, direction and UTC hour of day."""
    percentage = col("occupancy_percentage")
    return (
        occupancy_reports(history, trips)
        .groupBy(*ROUTE_KEY, "direction_id", hour("reported_at").alias("utc_hour"))
        .agg(
            count("*").alias("reports"),
            count_if("crowded").alias("crowded"),
            (count_if("crowded") / count("*")).alias("crowded_share"),
            avg(when(percentage >= 0, percentage)).alias("mean_percentage"),
        )
    )


def approx_active_fleet(entities: DataFrame) -> DataFrame:
    """Estimate distinct vehicle and trip counts per authority and day, with subtotals and totals.

    Each authority's total is computed by merging its daily HyperLogLog sketches. Ids are scoped by
    authority, so totals across authorities are plain sums.
    """
    reports = (
        select_entities_of_kind(entities, VEHICLE)
        .filter("vehicle.id <> ''")
        .select(
            "authority",
            col("receipt.fetched_at").cast("date").alias("fetch_date"),
            col("vehicle.id").alias("vehicles"),
            text("trip.trip_id", "trips"),
        )
    )
    count_cols = ("vehicles", "trips")
    group_cols = ["authority", "fetch_date"]
    return (
        reports.groupBy(*group_cols)
        .agg(
            *(hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name) for name in count_cols)
        )
        .groupingSets([group_cols, ["authority"]], *group_cols)
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in count_cols
            )
        )
        .groupingSets([group_cols, ["fetch_date"]], *group_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
