"""Store initialization, and the quarantine and row count helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, explode, lit

from stopwise.operators.keyed import skew_safe_lookup, union_all
from stopwise.schemas import (
    AUTHORITY_BUCKETS,
    DECLARED_TABLES,
    STORE_TABLES,
    TIMETABLE_TABLES,
    TableProvider,
    authority_bucket_expr,
)
from stopwise.store import Transaction, Store, StoreVersion


def create_store(
    store: Store,
    timetable: TableProvider | None = None,
    num_buckets: int = AUTHORITY_BUCKETS,
) -> DataFrame:
    """Create or truncate all declared tables, and optionally load an initial timetable.

    The realtime tables are partitioned into `num_buckets` authority buckets, which are the units
    that a poll rewrites. Returns the resulting row count of each table.
    """
    with store.change() as change:
        for name, table in DECLARED_TABLES.items():
            is_bucketed = table.filed_by == authority_bucket_expr()
            change.reset(
                name,
                filed_by=authority_bucket_expr(num_buckets) if is_bucketed else None,
            )
        if timetable is not None:
            lineage_columns = {
                "feed_seq": lit(None),
                "store_version": lit(change.number),
            }
            for name in TIMETABLE_TABLES:
                change.append(name, timetable[name].withColumns(lineage_columns))

    version = store.current()
    flag_dfs = (
        version[name].selectExpr(f"'{name}' AS table_name", "true AS row_count")
        for name in STORE_TABLES
    )
    return count_flags_by_table(store.spark, STORE_TABLES, flag_dfs)


def append_to_quarantine(change: Transaction, name: str, rejected: DataFrame) -> None:
    """Append rows to a quarantine table, skipping those whose keys already exist."""
    change.append(name, exclude_quarantined(change, name, rejected))


def exclude_quarantined(
    version: StoreVersion, name: str, rejected: DataFrame
) -> DataFrame:
    return skew_safe_lookup(
        rejected, version[name], DECLARED_TABLES[name].key, "left_anti"
    )


def count_flags_by_table(
    spark: SparkSession, table_names: Collection[str], flag_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Count the true values of each flag column per `table_name`, including empty tables."""
    all_tables = spark.range(0, 1, 1, 1).select(
        explode(lit(list(table_names))).alias("table_name")
    )
    rows = union_all([all_tables, *flag_dfs])
    return rows.groupBy("table_name").agg(
        *(count_if(c).alias(c) for c in rows.columns[1:])
    )
