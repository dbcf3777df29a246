"""Test sketch estimates against exact counts, and models against held-out data."""

from statistics import mean

import pytest
from pyspark.sql.functions import col, expr, lit, when

from stopwise import Dataset
from stopwise.analytics import fleet, forecasts, punctuality, trip_matching
from stopwise.functions.times import timestamp_literal
from stopwise.operators.history import REPORT_KEY, vehicle_position_history
from stopwise.queries import period
from stopwise.scratch import materialize
from tests.comparison import assert_same_rows, records

parametrize_datasets = pytest.mark.parametrize("data", ["medium_data", "odd_data"])
MIDNIGHT = period.start_of_day(period.TODAY)


def test_approx_fleet_count_is_within_tolerance_at_high_cardinality(spark):
    entities = spark.range(400_000).selectExpr(
        "'north' AS authority",
        "'e' AS entity_id",
        "id AS fetch_id",
        "0 AS entity_pos",
        "timestampadd(DAY, id % 3, TIMESTAMP_NTZ '2025-01-01') AS fetched_at",
        "struct(struct(string(id % 100000) AS id) vehicle, struct('' AS trip_id) trip) vehicle",
    )
    for row in fleet.approx_active_fleet(entities).collect():
        assert (row.vehicles, row.trips) == (pytest.approx(100_000, rel=0.05), 0)


def test_forecasts_have_no_target_leakage(spark, small_data):
    data = Dataset(spark, small_data)
    history = materialize(vehicle_position_history(data["rt_entities"]))
    status = col("occupancy_status")
    is_forecast_target = (
        col("reported_at") >= timestamp_literal(MIDNIGHT)
    ) & status.between(0, 6)
    inverted_history = history.withColumn(
        "occupancy_status", when(is_forecast_target, 6 - status).otherwise(status)
    )
    assert_same_rows(
        *(
            forecasts.forecast_crowding(h, data, MIDNIGHT).drop("crowded")
            for h in (history, inverted_history)
        )
    )

    observed = materialize(punctuality.observed_arrivals(data["rt_entities"], data))
    is_today = col("service_date") >= lit(period.TODAY)
    extra_delay = when(is_today, col("stop_sequence") * 100).otherwise(0)
    delay_gain_dfs = (
        forecasts.forecast_delays(
            arrivals, data["stop_times"], period.TODAY
        ).selectExpr(
            "authority",
            "trip_id",
            "from_sequence",
            "predicted_delay - known_delay AS gain",
        )
        for arrivals in (
            observed,
            observed.withColumn("delay_seconds", col("delay_seconds") + extra_delay),
        )
    )
    assert_same_rows(*delay_gain_dfs)


@pytest.mark.parametrize("disguise", ["md5(trip_id)", "string(NULL)"])
def test_trip_matching_recovers_masked_trip_ids(spark, medium_data, disguise):
    data = Dataset(spark, medium_data)
    history = vehicle_position_history(data["rt_entities"]).filter(
        "latitude IS NOT NULL"
    )
    labelled_df = materialize(history.join(data["trips"], "trip_id", "left_semi"))
    masked_df = labelled_df.withColumns(
        {"trip_id": expr(disguise), "route_id": expr("string(NULL)")}
    )
    inferred_df = trip_matching.infer_vehicle_trips(masked_df, data)
    rows = records(
        inferred_df.join(
            labelled_df.selectExpr(*REPORT_KEY, "trip_id AS truth"), list(REPORT_KEY)
        )
    )
    assert len(rows) == labelled_df.count()
    assert mean(row["trip_id"] == row["truth"] for row in rows) > 0.9
