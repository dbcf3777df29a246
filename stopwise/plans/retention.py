"""Retention and compaction jobs that prevent unbounded growth of the realtime tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from stopwise.functions.times import timestamp_literal, utc_day
from stopwise.operators.deletion import (
    OWNER_TABLES,
    cascade_delete,
    nullify_deleted_fetch_ids,
)
from stopwise.operators.keyed import union_all
from stopwise.operators.state import ENTITY_TABLES
from stopwise.schemas import TableProvider
from stopwise.scratch import materialize
from stopwise.store import Store


def delete_entities(store: Store, entity_keys: DataFrame) -> DataFrame:
    """Delete entities of any kind by `authority` and `entity_id`, cascading to their child rows.

    Returns the original, deleted and remaining row counts per authority and table.
    """
    return _delete_and_count(
        store, dict.fromkeys(ENTITY_TABLES.values(), materialize(entity_keys))
    )


def expire_entities(store: Store, before: datetime) -> DataFrame:
    """Delete entities last seen in a feed earlier than `before`, cascading like `delete_entities`.

    Most feeds just stop listing a finished trip and never mark it as deleted. Without this job,
    each poll would rewrite and refresh every trip that has ever run.
    """
    is_stale = col("updated_at") < timestamp_literal(before)
    return _delete_and_count(
        store, {name: store[name].filter(is_stale) for name in ENTITY_TABLES.values()}
    )


def expire_fetches(store: Store, before: datetime) -> None:
    """Delete fetch log entries older than `before` and null out entity references to them.

    The entities are retained. Progress is tracked separately, so these fetches are not reprocessed.
    """
    is_expired = col("fetched_at") < timestamp_literal(before)
    with store.change() as change:

        def expire_log(log_table: str) -> DataFrame:
            partitions = {
                day for day in change.parts(log_table) if day <= utc_day(before)
            }
            candidates = change.read(log_table, partitions)
            if partitions:
                change.replace(log_table, candidates.filter(~is_expired), partitions)
            return candidates.filter(is_expired)

        expire_log("rejected_snapshots")
        deleted_fetches = expire_log("feed_fetches")
        for name in ENTITY_TABLES.values():
            change.replace(
                name, nullify_deleted_fetch_ids(change[name], deleted_fetches)
            )


def compact(store: Store) -> None:
    """Compact the small folders created by appends into one per table or partition."""
    with store.change() as change:
        for name, metadata in change.before.tables.items():
            folder_counts = Counter(metadata.folders.values())
            fragmented_partitions = {
                partition for partition, count in folder_counts.items() if count > 1
            }
            if fragmented_partitions:
                change.replace(
                    name,
                    change.read(name, fragmented_partitions).hint("rebalance"),
                    fragmented_partitions,
                )


def _delete_and_count(store: Store, keys_by_table: TableProvider) -> DataFrame:
    with store.change() as change:
        for name, remaining in cascade_delete(change.before, keys_by_table).items():
            change.replace(name, remaining)

    rows = union_all(
        version[name].selectExpr(
            "authority", f"'{name}' AS table_name", f"{is_old} AS is_old"
        )
        for name in OWNER_TABLES
        for version, is_old in ((change.before, True), (change, False))
    )
    count_before = count_if("is_old")
    count_after = count_if(~col("is_old"))
    return rows.groupBy("authority", "table_name").agg(
        count_before.alias("rows_before"),
        (count_before - count_after).alias("rows_deleted"),
        count_after.alias("rows_after"),
    )
