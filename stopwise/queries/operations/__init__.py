"""Operational analytics queries over the realtime feed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import fleet, forecasts, punctuality, transfers, trip_matching
from stopwise.analytics.service import dated_calls
from stopwise.operators.history import vehicle_position_history
from stopwise.plans.forecasts import write_forecast
from stopwise.queries import period
from stopwise.queries.stores import create_store_from_dataset
from stopwise.sources.dataset import Dataset


def observed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed arrival time and delay for each trip and stop."""
    data = Dataset(spark, data_dir)
    return punctuality.observed_arrivals(data["rt_entities"], data)


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance per route and day, with route and agency totals."""
    return punctuality.on_time_performance(observed_arrivals(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail delay percentiles per route and network-wide."""
    return punctuality.approx_delay_percentiles(observed_arrivals(spark, data_dir))


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the week's scheduled transfers between routes per stop, and those missed due to delays."""
    dated_stop_times_df = dated_calls(
        Dataset(spark, data_dir), period.FIRST_DAY, period.LAST_DAY
    )
    return transfers.transfer_reliability(
        dated_stop_times_df, observed_arrivals(spark, data_dir)
    )


def headway_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and scheduled headways at each stop and flag bunching."""
    return punctuality.headway_bunching(observed_arrivals(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of published predictions by prediction horizon."""
    entities_df = Dataset(spark, data_dir)["rt_entities"]
    return punctuality.prediction_accuracy(
        entities_df, observed_arrivals(spark, data_dir)
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed travel times between consecutive stops."""
    stop_times_df = Dataset(spark, data_dir)["stop_times"]
    return punctuality.segment_travel_times(
        observed_arrivals(spark, data_dir), stop_times_df
    )


def service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips that were operated, canceled or unobserved, per route and complete day."""
    data = Dataset(spark, data_dir)
    date_range = (period.FIRST_DAY, period.LAST_COMPLETE_DAY)
    return punctuality.service_delivery(data["rt_entities"], data, *date_range)


def _load_position_history(data: Dataset) -> DataFrame:
    return vehicle_position_history(data["rt_entities"])


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance travelled per vehicle and day."""
    return fleet.vehicle_daily_distance(
        _load_position_history(Dataset(spark, data_dir))
    )


def route_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle occupancy by route, direction and hour."""
    data = Dataset(spark, data_dir)
    return fleet.route_crowding(_load_position_history(data), data["trips"])


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct vehicle and trip counts per authority and day, with totals."""
    return fleet.approx_active_fleet(Dataset(spark, data_dir)["rt_entities"])


def learned_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict today's delays three stops ahead with a model trained on earlier days."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    observed_df = observed_arrivals(spark, data_dir)
    forecast = forecasts.forecast_delays(observed_df, data["stop_times"], period.TODAY)
    write_forecast(store, "delay_forecast", forecast, forecasts.delay_forecast_scores)
    return store["delay_forecast"]


def learned_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict crowding probability for today's vehicle reports with a model trained on earlier days."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    forecast = forecasts.forecast_crowding(
        _load_position_history(data), data, period.start_of_day(period.TODAY)
    )
    write_forecast(
        store, "crowding_forecast", forecast, forecasts.crowding_forecast_scores
    )
    return store["crowding_forecast"]


def infer_vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely scheduled trip for reports with coordinates but a missing or unknown trip ID."""
    data = Dataset(spark, data_dir)
    return trip_matching.infer_vehicle_trips(_load_position_history(data), data)
