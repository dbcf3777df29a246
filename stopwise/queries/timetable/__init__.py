"""Analytics queries over the stored timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import service, timetable_checks
from stopwise.queries import period
from stopwise.sources.dataset import Dataset


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service runs."""
    return service.service_days(Dataset(spark, data_dir))


def dated_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's stop times with absolute timestamps."""
    return service.dated_timetable(
        Dataset(spark, data_dir), period.FIRST_DAY, period.LAST_DAY
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored trip with its route, first and last stop times, and shape size."""
    return service.trip_summary(Dataset(spark, data_dir))


def route_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled trips, service hours and peak vehicles per route and day."""
    return service.route_service_levels(Dataset(spark, data_dir))


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute today's scheduled headways per route, direction and stop."""
    return service.scheduled_headways(Dataset(spark, data_dir), period.TODAY)


def interpolate_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop times, interpolating those missing from the timetable."""
    return timetable_checks.interpolate_stop_times(
        Dataset(spark, data_dir)["stop_times"]
    )


def timetable_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in stop times and trips that affect arrival times."""
    return timetable_checks.timetable_quality(Dataset(spark, data_dir))
