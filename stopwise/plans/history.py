"""Load decoded entities into the vehicle position and stop prediction history tables.

Both tables are partitioned by day, and a run reads only the partitions its entities belong to.
Input entities may be out of order or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.operators import history
from stopwise.operators.keyed import skew_safe_lookup, upsert_by_key
from stopwise.store import Store

VEHICLE_HISTORY_TABLE = "vehicle_position_history"
PREDICTION_HISTORY_TABLE = "stop_prediction_history"


def record_vehicle_reports(store: Store, entities: DataFrame) -> None:
    """Upsert vehicle reports, keeping the last received row per vehicle and report time."""
    reports = history.extract_vehicle_reports(entities)
    with store.change() as change:
        partitions = change.parts_shared_with(VEHICLE_HISTORY_TABLE, reports)
        stored = change.read(VEHICLE_HISTORY_TABLE, partitions)
        merged = upsert_by_key(stored, reports, history.REPORT_KEY, "receipt")
        change.replace(VEHICLE_HISTORY_TABLE, merged, partitions)


def record_stop_predictions(store: Store, entities: DataFrame) -> None:
    """Append stop predictions for entity rows that are not yet in the history table."""
    join_keys = ["fetch_id", "entity_pos"]
    with store.change() as change:
        partitions = change.parts_shared_with(PREDICTION_HISTORY_TABLE, entities)
        existing_keys = (
            change.read(PREDICTION_HISTORY_TABLE, partitions)
            .filter("pos = 0")
            .select(*join_keys)
        )
        new_entities = skew_safe_lookup(entities, existing_keys, join_keys, "left_anti")
        change.append(
            PREDICTION_HISTORY_TABLE, history.stop_prediction_history(new_entities)
        )
