"""Skew-tolerant deduplication, upserts and joins by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, lit, pmod, xxhash64

from stopwise.functions.columns import ColumnOrName
from stopwise.scratch import materialize, release_checkpoint

MAX_BROADCAST_ROWS = 200_000

_MAX_LISTED_DUPLICATES = 10_000
_STORED_BYTES_PER_UPDATE_ROW = 500
_MAX_PARTITIONS = 2**31 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with their 1-based row number in `place`.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends at
    most `count` rows per partition to the final ranking task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def latest_per_key(df: DataFrame, key: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest row for each key, according to the `order_by` columns."""
    return top_n_per_key(df, key, [desc(name) for name in order_by], 1).drop("place")


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, key: Sequence[str], *order_by: str
) -> DataFrame:
    """Upsert `updates` into `existing`, keeping the latest whole row per key by `order_by`.

    A row whose `order_by` columns are missing or null is treated as the oldest.
    """
    return latest_per_key(union_all([existing, updates]), key, *order_by).selectExpr(
        *existing.columns
    )


def adaptive_upsert_by_key(
    existing: DataFrame,
    updates: DataFrame,
    count: int,
    key: Sequence[str],
    *order_by: str,
) -> DataFrame:
    """Like `upsert_by_key`, but use the `count` of update rows to reduce the shuffle.

    If the updates are small enough to broadcast and small relative to the existing table, only the
    existing rows with a matching key are shuffled.
    """
    existing_bytes = int(
        existing._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        not can_broadcast(updates, count)
        or existing_bytes < count * _STORED_BYTES_PER_UPDATE_ROW
    ):
        return upsert_by_key(existing, updates, key, *order_by)
    update_keys = broadcast(updates.select(*key))
    matched, unmatched = (
        existing.join(update_keys, list(key), how) for how in ("left_semi", "left_anti")
    )
    return upsert_by_key(matched, updates, key, *order_by).unionByName(unmatched)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate wide rows by the integer `id_column`. Rows with equal IDs must be identical.

    Duplicates are found eagerly from the ID column alone. If there are few, only their rows are
    shuffled. All rows with a null ID are kept.
    """
    duplicate_counts = (
        df.groupBy(id_column).count().filter(f"count > 1 AND {id_column} IS NOT NULL")
    )
    duplicate_ids = [
        str(row[id_column])
        for row in duplicate_counts.limit(_MAX_LISTED_DUPLICATES).collect()
    ]
    if not duplicate_ids:
        return df
    predicate = (
        f"IN ({', '.join(duplicate_ids)})"
        if len(duplicate_ids) < _MAX_LISTED_DUPLICATES
        else "IS NOT NULL"
    )
    needs_dedup = expr(f"coalesce({id_column} {predicate}, false)")
    return df.filter(~needs_dedup).union(
        df.filter(needs_dedup).dropDuplicates([id_column])
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter wide rows by joining to the narrow, materialized `keys_df`, which is counted eagerly.

    Its minimum value in the first `key` column is pushed down as a filter to skip older files.
    """
    count, min_key = keys_df.agg(F.count("*"), F.min(key[0]).cast("string")).first()
    pruned = df.filter(
        col(key[0]) >= lit(min_key).cast(keys_df.schema[key[0]].dataType)
    )
    return pruned.join(broadcast_if_small(keys_df, count), list(key))


def skew_safe_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str] | Column, how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to a lookup `table` grouped by that key.

    Adaptive query execution splits a skewed partition only if both sides of a join come straight
    from a shuffle. An aggregated table does not, as it is already partitioned by the key. The
    coalesce moves no data but hides that partitioning from the planner. Spark then measures the
    table and broadcasts it if it is small, or else can split the hot key across many tasks.
    """
    condition = on if isinstance(on, Column) else list(on)
    return df.join(table.coalesce(_MAX_PARTITIONS), condition, how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that neither side is broadcast when both grow with the data.

    Spark estimates a table's size from its size on disk, and timetables compress about 100x.
    """
    return df.hint("merge")


def can_broadcast(df: DataFrame, count: int) -> bool:
    """Return whether `count` narrow rows can be broadcast. A session may disable all broadcasts."""
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `count` is small; otherwise let Spark decide."""
    return broadcast(df) if can_broadcast(df, count) else df


def broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Use a broadcast join if the right side's row `count` is small, and `salted_join` otherwise."""
    if can_broadcast(right, count):
        return left.join(broadcast(right), list(key))
    return salted_join(left, right, key)


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], block_rows: int = 500
) -> DataFrame:
    """Inner join with salting, for keys that may be skewed on both sides.

    Such a key produces far more output rows than input rows, which Spark cannot predict from the
    input size. Its right rows are therefore hashed into blocks, and each block is joined
    separately. Keys that need multiple blocks are found eagerly, so each side is shuffled only once.
    """
    block_counts = right.groupBy(*key).agg(
        ceil(F.count("*") / block_rows).alias("_blocks")
    )
    hot_keys = materialize(block_counts.filter("_blocks > 1"))
    if not (count := hot_keys.count()):
        release_checkpoint(hot_keys)
        return skew_safe_lookup(left, right, key, "inner")
    salt = pmod(xxhash64(*right.columns), "_blocks")
    left, right = (
        side.join(broadcast_if_small(hot_keys, count), list(key), "left").fillna(
            {"_blocks": 1}
        )
        for side in (left, right)
    )
    return (
        left.withColumn("_block", expr("explode(sequence(0, _blocks - 1))"))
        .join(right.withColumn("_block", salt).drop("_blocks"), [*key, "_block"])
        .drop("_block", "_blocks")
    )
