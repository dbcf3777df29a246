"""Bulk append and upsert operations that return their input row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from stopwise.operators.keyed import adaptive_upsert_by_key
from stopwise.schemas import DECLARED_TABLES
from stopwise.scratch import materialize
from stopwise.store import Transaction


def append_rows(txn: Transaction, table_name: str, df: DataFrame) -> int:
    """Append all rows to a table without deduplicating by key. Returns the input row count."""
    observation = Observation()
    versioned_df = df.withColumn("store_version", lit(txn.number))
    txn.append(
        table_name, versioned_df.observe(observation, count(lit(1)).alias("rows"))
    )
    txn.writes[table_name].result()
    return observation.get.get("rows", 0)


def upsert_rows(
    txn: Transaction, table_name: str, df: DataFrame, *order_by: str
) -> int:
    """Upsert rows into a declared table, keeping the last row per key according to `order_by`.

    Returns the input row count, including superseded and unchanged rows. If the input is empty,
    the table is not rewritten.
    """
    updates_df = materialize(df.withColumn("store_version", lit(txn.number)))
    if row_count := updates_df.count():
        txn.replace(
            table_name,
            adaptive_upsert_by_key(
                txn[table_name],
                updates_df,
                row_count,
                DECLARED_TABLES[table_name].key,
                *order_by,
            ),
        )
    return row_count
