"""Connectivity and reachability queries over the transit network."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import network
from stopwise.queries import period
from stopwise.sources.dataset import Dataset

TRAVEL_TIME = timedelta(minutes=90)


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each stop."""
    return network.stop_network_components(Dataset(spark, data_dir))


def fewest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of rides needed to reach each stop from the rail network."""
    data = Dataset(spark, data_dir)
    return network.min_rides_from_origins(data["stop_times"], network.rail_stops(data))
