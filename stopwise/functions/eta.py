"""Column expressions that derive a stop's ETA from realtime and schedule data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, timestamp_add, when

from stopwise.functions.times import MINUTE, epoch_to_local, from_epoch, midnight_epoch

RT_TIME = "rt_time"
RT_DELAY = "rt_delay"
TRIP_DELAY = "trip_delay"
SCHEDULED = "scheduled"

# How long an arrival stays listed after its predicted time.
GRACE_SECONDS = 5 * MINUTE


def scheduled_arrival(date: Column, seconds: Column) -> Column:
    """Return the scheduled wall-clock time: midnight of the service date plus the service time."""
    return from_epoch(midnight_epoch(date) + seconds)


def effective_delay(stop_delay: Column, trip_delay: Column) -> Column:
    """Return the stop-level delay, falling back to the trip-level delay."""
    return coalesce(stop_delay, trip_delay)


def eta_source(arrival_time: Column, stop_delay: Column, trip_delay: Column) -> Column:
    """Return the highest-priority ETA source in the feed, whether or not a timetable exists."""
    return (
        when(arrival_time.isNotNull(), RT_TIME)
        .when(stop_delay.isNotNull(), RT_DELAY)
        .when(trip_delay.isNotNull(), TRIP_DELAY)
        .otherwise(SCHEDULED)
    )


def resolve_eta(
    arrival_time: Column, delay: Column, scheduled_time: Column, zone: str = "UTC"
) -> Column:
    """Return the feed's absolute time in `zone`, falling back to scheduled time plus any delay."""
    delayed_time = timestamp_add("SECOND", coalesce(delay, lit(0)), scheduled_time)
    return when(arrival_time.isNull(), delayed_time).otherwise(
        epoch_to_local(arrival_time, zone)
    )


def is_past(eta: Column, now: Column) -> Column:
    """Return whether `eta` is more than the grace period before `now`; false for a null ETA."""
    return coalesce(eta < timestamp_add("SECOND", lit(-GRACE_SECONDS), now), lit(False))
