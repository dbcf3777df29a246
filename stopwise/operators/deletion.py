"""Delete entities and fetches while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopwise.operators.entities import select_with_lineage
from stopwise.operators.keyed import disable_broadcast, latest_per_key, skew_safe_lookup
from stopwise.schemas import ENTITY_KEY, LIVE_ETA, STATE_TABLES, TableProvider

# Maps each table to the entity table whose deletes cascade to it.
OWNER_TABLES = {
    table.name: next(
        (link.parent for link in table.links if link.parent in STATE_TABLES), table.name
    )
    for table in (*STATE_TABLES.values(), LIVE_ETA)
}


def find_deleted_entities(entities: DataFrame) -> DataFrame:
    """Return the keys of entities whose latest row is marked deleted, regardless of its payload."""
    latest = latest_per_key(
        select_with_lineage(entities, "is_deleted"), ENTITY_KEY, "receipt"
    )
    return latest.filter("is_deleted").select(*ENTITY_KEY)


def cascade_delete(
    tables: TableProvider, deleted_keys: TableProvider
) -> dict[str, DataFrame]:
    """Remove each entity table's `deleted_keys` from the state tables and the live arrivals."""
    return {
        name: skew_safe_lookup(
            tables[name], deleted_keys[owner], ENTITY_KEY, "left_anti"
        )
        for name, owner in OWNER_TABLES.items()
    }


def nullify_deleted_fetch_ids(
    entity_table: DataFrame, deleted_fetches: DataFrame
) -> DataFrame:
    """Set `last_fetch_id` to null wherever it references a deleted fetch.

    The fetches are never broadcast: a log with millions of rows can look deceptively small on disk.
    """
    deleted_ids = deleted_fetches.selectExpr(
        "fetch_id AS last_fetch_id", "true AS gone"
    ).distinct()
    return (
        skew_safe_lookup(
            disable_broadcast(entity_table), deleted_ids, ["last_fetch_id"]
        )
        .withColumn("last_fetch_id", expr("if(gone, NULL, last_fetch_id)"))
        .selectExpr(*entity_table.columns)
    )
