"""Temporary stores for queries that write tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from stopwise.plans.realtime import merge_entities
from stopwise.schemas import DECLARED_TABLES, TIMETABLE_TABLES
from stopwise.scratch import create_temp_dir
from stopwise.sources.dataset import Dataset
from stopwise.store import Store


def create_store_from_dataset(data: Dataset) -> Store:
    """Create a temporary store that references the dataset's timetable files without copying them."""
    store = Store(data.spark, create_temp_dir(data.spark))
    with store.change() as change:
        for name in TIMETABLE_TABLES:
            change.reset(name, data.path(name))
    return store


def create_store_with_state(data: Dataset, tables: Collection[str]) -> Store:
    """Create a temporary store and merge the dataset's decoded entities into the given state tables."""
    store = create_store_from_dataset(data)
    with store.change() as change:
        merge_entities(change, data["rt_entities"], tables=tables)
    return store


def select_declared_columns(
    store: Store, name: str, *provenance_cols: str
) -> DataFrame:
    """Select a stored table's declared columns plus the given provenance columns."""
    return store[name].selectExpr(*DECLARED_TABLES[name].columns, *provenance_cols)
