"""Queries for service alerts and the entities they reference."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from stopwise.analytics.service import dated_calls
from stopwise.functions.fields import NullPolicy
from stopwise.operators import lookups
from stopwise.operators.eta import compute_current_arrivals
from stopwise.operators.keyed import union_all
from stopwise.operators.state import EntityState
from stopwise.queries import period
from stopwise.sources.dataset import Dataset

READER_LANGUAGE = "fr"


def _load_entity_state(spark: SparkSession, data_dir: str) -> EntityState:
    return EntityState(Dataset(spark, data_dir)["rt_entities"])


def lookup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts that reference each route, stop and trip."""
    return lookups.lookup_alerts(_load_entity_state(spark, data_dir))


def lookup_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles, trip updates and stop updates for all alert targets."""
    state = _load_entity_state(spark, data_dir)
    return lookups.lookup_realtime(state, lookups.extract_alert_targets(state))


def lookup_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled stop times for all alert targets."""
    keys = lookups.extract_alert_targets(_load_entity_state(spark, data_dir))
    return lookups.lookup_schedule(Dataset(spark, data_dir), keys)


def lookup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips for routes referenced by alerts and services with a calendar exception today."""
    dataset = Dataset(spark, data_dir)
    exceptions = dataset["calendar_dates"].filter(col("date") == lit(period.TODAY))
    keys = [
        lookups.extract_alert_targets(_load_entity_state(spark, data_dir)),
        lookups.explode_targets(exceptions, "service"),
    ]
    return lookups.lookup_trips(dataset["trips"], union_all(keys))


def lookup_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape points for agencies referenced by alerts."""
    selectors = _load_entity_state(spark, data_dir)["alert_informed_entities"]
    keys = lookups.explode_targets(
        selectors.withColumnRenamed("agency_selector", "agency_id"), "agency"
    )
    return lookups.lookup_shapes(Dataset(spark, data_dir)["shapes"], keys)
