"""Tests that store transactions commit atomically."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from stopwise import Dataset, Store
from stopwise.plans.retention import compact
from stopwise.plans.setup import create_store
from stopwise.schemas import DECLARED_TABLES
from stopwise.scratch import (
    StagingArea,
    materialize,
    materialize_all,
    release_checkpoint,
    releasing_checkpoints,
    get_checkpoint_dir,
)
from stopwise.sinks.tables import append_rows, upsert_rows
from stopwise.store import CommitConflictError
from tests.comparison import assert_same_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_recreating_store_discards_existing_data(spark, store, small_data):
    initial_result = create_store(store, Dataset(spark, small_data)).toArrow()
    with store.change() as txn:
        txn.append(
            "rt_authorities",
            spark.sql("SELECT 'a' authority, 'u' url, NULL created_at"),
        )
    assert_same_rows(create_store(store, Dataset(spark, small_data)), initial_result)
    for name, table in DECLARED_TABLES.items():
        assert dict(store[name].dtypes) == table.stored_columns


def test_readers_have_snapshot_isolation(spark, store):
    with store.change() as txn:
        txn.replace("numbers", spark.range(2))
    reader = Store(spark, store.location)
    old_version = reader.current()
    with store.change() as txn:
        txn.append("numbers", spark.range(2, 4))
        assert ids(txn["numbers"]) == [0, 1, 2, 3]
        assert ids(reader["numbers"]) == [0, 1]
    assert ids(reader["numbers"]) == [0, 1, 2, 3]
    assert ids(old_version["numbers"]) == [0, 1]


def test_failed_write_aborts_entire_transaction(spark, store):
    with pytest.raises(Exception, match="disk on fire"), store.change() as txn:
        txn.replace("good", spark.range(2))
        txn.replace("bad", spark.range(2).filter(raise_error("disk on fire").isNull()))
    assert store.current().tables == {}


def test_concurrent_transactions_abort_second_commit(spark, store):
    other_store = Store(spark, store.location)
    with pytest.raises(
        CommitConflictError
    ), store.change() as slow_txn, other_store.change() as fast_txn:
        slow_txn.append("a", spark.range(5, 6))
        slow_txn.append("b", spark.range(5, 6))
        fast_txn.append("a", spark.range(7, 8))
    assert ids(store["a"]) == [7] and store.current().tables.keys() == {"a"}


def test_bulk_writes_return_input_row_count(spark, store):
    df = spark.sql(
        """SELECT 's' service_id, DATE '2025-01-01' + int(id % 2) date, int(id) exception_type,
                  id feed_seq FROM range(5)"""
    )
    for _ in range(2):
        with store.change() as txn:
            assert upsert_rows(txn, "calendar_dates", df, "feed_seq") == 5
        assert sorted(
            row.exception_type for row in store["calendar_dates"].collect()
        ) == [3, 4]
    with store.change() as txn:
        assert append_rows(txn, "calendar_dates", df) == 5
        assert append_rows(txn, "calendar_dates", df.limit(0)) == 0
    assert store["calendar_dates"].count() == 7


def test_date_partitions_are_read_overwritten_and_compacted_independently(spark, store):
    def make_reports(*vehicle_ids: str):
        rows = [
            ("north", vehicle_id, datetime(2025, 1, int(vehicle_id[0])))
            for vehicle_id in vehicle_ids
        ]
        return spark.createDataFrame(rows, store["seen_reports"].schema)

    def read_vehicle_ids(partitions=None) -> list[str]:
        return sorted(
            row.vehicle_id
            for row in store.current().read("seen_reports", partitions).collect()
        )

    with store.change() as txn:
        txn.append("seen_reports", make_reports("1a", "2a", "3a"))
        txn.append("seen_reports", make_reports("2b", "3b"))
    assert read_vehicle_ids(
        txn.parts_shared_with("seen_reports", make_reports("2"))
    ) == ["2a", "2b"]
    with store.change() as txn:
        partitions = txn.parts_shared_with("seen_reports", make_reports("1", "2"))
        txn.replace("seen_reports", make_reports("2c"), partitions)
    compact(store)
    assert read_vehicle_ids() == ["2c", "3a", "3b"]
    assert len(store.current().contents("seen_reports").folders) == 2


def test_superseded_data_directories_are_retained(spark, store, tmp_path):
    for num_rows in (1, 2, 3):
        with store.change() as txn:
            txn.replace("state", spark.range(num_rows))
    oldest_dir, *newer_dirs = sorted((tmp_path / "store/state").iterdir())
    assert ids(spark.read.parquet(str(oldest_dir))) == [0] and len(newer_dirs) == 2


def test_only_owned_checkpoints_are_released(spark):
    def get_checkpoint_path(df) -> Path:
        checkpoint_uri = (
            df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )
        return Path(checkpoint_uri.removeprefix("file:"))

    outer_df = materialize(spark.range(1))
    with releasing_checkpoints():
        inner_df = materialize_all({"a": spark.range(2)})["a"]
        assert get_checkpoint_path(inner_df).exists()
    release_checkpoint(external_df := spark.range(3).checkpoint())
    assert [
        get_checkpoint_path(df).exists() for df in (outer_df, inner_df, external_df)
    ] == [True, False, True]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert checkpoint_dir in checkpointed_rdd.getCheckpointFile().get()
    with StagingArea(spark) as staging:
        assert checkpoint_dir in str(staging.folder) and staging.folder.exists()
    assert not staging.folder.exists() and Path(checkpoint_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
