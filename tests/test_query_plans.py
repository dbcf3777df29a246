"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from stopwise import Dataset
from stopwise.analytics import punctuality
from stopwise.operators import eta
from stopwise.operators.keyed import adaptive_upsert_by_key, upsert_by_key
from stopwise.operators.state import EntityState
from stopwise.sources.archives import list_feed_files, read_feed_files
from stopwise.sources.snapshots import decode_feed
from tests.builders import settings
from tests.comparison import assert_same_rows


def plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_read_schemas(df) -> str:
    return " ".join(re.findall(r"ReadSchema: (\S+)", plan(df)))


@pytest.fixture
def data(spark, small_data) -> Dataset:
    return Dataset(spark, small_data)


def test_live_arrivals_use_only_equi_joins_and_no_python_udfs(data, as_on_a_cluster):
    plan_text = plan(eta.compute_current_arrivals(data["rt_entities"], data))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast|SinglePartition", plan_text
    )


def test_superseded_entity_rows_are_dropped_before_single_shuffle(data):
    plan_text = plan(EntityState(data["rt_entities"])["trip_updates"])
    assert plan_text.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan_text.partition("Exchange")[2])


def test_state_table_prunes_unused_fields(data):
    read_schemas = get_read_schemas(EntityState(data["rt_entities"])["trip_updates"])
    assert "start_date" in read_schemas
    assert not re.search("stop_time_update|position|alert", read_schemas)


def test_observed_arrivals_prune_departure_fields(data):
    read_schemas = get_read_schemas(
        punctuality.observed_arrivals(data["rt_entities"], data)
    )
    assert "stop_time_update" in read_schemas
    assert not re.search("departure|uncertainty|stop_time_properties", read_schemas)


def test_stop_times_are_scanned_once_and_semi_joined_to_active_trips(data):
    plan_text = plan(
        eta.live_eta(
            eta.build_arrival_state(data["rt_entities"]), data, keep_unnamed=True
        )
    )
    assert plan_text.count("stop_times.parquet") == 1 and "LeftSemi" in plan_text


def test_small_upsert_does_not_shuffle_unmatched_target_rows(data):
    target_df = data["stop_times"].selectExpr("*", "1 AS feed_seq")
    key_cols = ["trip_id", "stop_sequence"]
    updates_df = (
        target_df.orderBy(key_cols)
        .limit(3)
        .withColumn("feed_seq", target_df.stop_sequence % 2 * 2)
    )
    merged_df = adaptive_upsert_by_key(target_df, updates_df, 3, key_cols, "feed_seq")
    _, unmatched_plan = plan(merged_df).split("\n   +- ")
    assert "LeftAnti" in unmatched_plan and "hashpartitioning" not in unmatched_plan
    assert_same_rows(
        merged_df, upsert_by_key(target_df, updates_df, key_cols, "feed_seq")
    )
