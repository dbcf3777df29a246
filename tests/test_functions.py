"""Test time parsing, cell casting and ETA resolution against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from stopwise.functions import eta, times
from stopwise.functions.cells import cast_cell_sql
from stopwise.functions.fields import coordinate_decimal
from stopwise.schemas import DATE, DEGREES, INT
from tests.builders import to_epoch_seconds


def assert_expression_results(
    spark, expression, cases: dict, input_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"given {input_type}")
    assert dict(df.select("given", expression).collect()) == cases


def test_service_seconds(spark):
    valid = {
        "08:00:00": 28_800,
        "8:5:0": 29_100,
        "25:15:35": 90_935,
        "100:075:0": 364_500,
    }
    malformed = [
        "",
        None,
        "8:00",
        "8:00:00\n",
        " 8:00:00",
        "-1:00:00",
        "1000:0:0",
        "٨:00:00",
    ]
    assert_expression_results(
        spark, times.service_seconds("given"), {**valid, **dict.fromkeys(malformed)}
    )


def test_service_date(spark):
    valid = {"20240229": date(2024, 2, 29), "99991231": date(9999, 12, 31)}
    invalid = [
        "20230229",
        "20241301",
        "2024-1-1",
        "2024011",
        "2024011 ",
        "00000101",
        "",
        None,
    ]
    assert_expression_results(
        spark, times.service_date("given"), {**valid, **dict.fromkeys(invalid)}
    )


def test_converts_epoch_seconds_to_local_time(spark):
    cases = {1_705_323_900: datetime(2024, 1, 15, 8, 5), -1: None, 2**62: None}
    assert_expression_results(
        spark, times.epoch_to_local("given", "America/New_York"), cases, "bigint"
    )


def test_service_day_start_is_offset_from_midnight_on_dst_transitions(spark):
    cases = {
        date(2025, 3, 29): to_epoch_seconds(datetime(2025, 3, 29)),
        date(2025, 3, 30): to_epoch_seconds(datetime(2025, 3, 29, 23)),
        date(2025, 10, 26): to_epoch_seconds(datetime(2025, 10, 26)),
    }
    assert_expression_results(
        spark, times.service_day_start("given", lit("Europe/Lisbon")), cases, "date"
    )


def test_non_iana_time_zones_fall_back_to_utc(spark):
    invalid_zones = [
        "Local Time",
        "europe/lisbon",
        "+01:00",
        "PST",
        "SystemV/EST5",
        "",
        None,
    ]
    cases = {
        "Europe/Lisbon": "Europe/Lisbon",
        "EST": "EST",
        **dict.fromkeys(invalid_zones, "UTC"),
    }
    assert_expression_results(spark, times.valid_zone_or_utc("given"), cases)


def test_coordinate_decimal_rounds_exact_float_value(spark):
    df = spark.createDataFrame(
        [(40.7357,), (0.00390625,), (1e3,), (float("inf"),)], "x float"
    )
    rounded = [row[0] for row in df.select(coordinate_decimal(col("x"))).collect()]
    assert rounded == [Decimal("40.7356987"), Decimal("0.0039063"), None, None]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            INT,
            {" +3 ": 3, "-0007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", "\t1", "1 2"],
        ),
        (
            DEGREES,
            {
                "-1.00000005": Decimal("-1.0000001"),
                "1.25e2": Decimal(125),
                "1e-999999999": Decimal(0),
            },
            ["999.99999995", "1e999999999", "NaN", "1d", "1,5", "."],
        ),
        (DATE, {" 20240115 ": date(2024, 1, 15)}, ["2024-01-15", "20240230"]),
    ],
)
def test_cell_casts_are_strict(spark, kind, good, bad):
    assert_expression_results(
        spark, expr(cast_cell_sql("given", kind)), {**good, **dict.fromkeys(bad)}
    )


@pytest.mark.parametrize(
    ("evidence", "outcome"),
    [
        (
            ("20240115", "08:00:00", 1705305900, 60, 30),
            ("2024-01-15 08:05:00", "rt_time", 60),
        ),
        (
            ("20240115", "08:00:00", None, 120, 30),
            ("2024-01-15 08:02:00", "rt_delay", 120),
        ),
        (("20240115", "08:00:00", None, 0, 30), ("2024-01-15 08:00:00", "rt_delay", 0)),
        (
            ("20240115", "08:00:00", None, None, -30),
            ("2024-01-15 07:59:30", "trip_delay", -30),
        ),
        (
            ("20240115", "25:15:35", None, None, None),
            ("2024-01-16 01:15:35", "scheduled", None),
        ),
        (
            (None, "08:00:00", 1705305900, None, None),
            ("2024-01-15 08:05:00", "rt_time", None),
        ),
        (
            ("20240115", "08:00:00", 0, 120, None),
            ("1970-01-01 00:00:00", "rt_time", 120),
        ),
        (("20240115", "08:00:00", -1, 120, None), (None, "rt_time", 120)),
        (("20240115", None, None, None, 30), (None, "trip_delay", 30)),
        (
            ("20240115", "00:00:30", None, None, -60),
            ("2024-01-14 23:59:30", "trip_delay", -60),
        ),
        (("20240230", "08:00:00", None, None, None), (None, "scheduled", None)),
        (
            ("20240331", "02:30:00", None, 0, None),
            ("2024-03-31 02:30:00", "rt_delay", 0),
        ),
    ],
)
def test_eta_uses_highest_priority_source(spark, evidence, outcome):
    df = spark.createDataFrame(
        [evidence], "day string, at string, time long, stop int, trip int"
    )
    arrival_time, stop_delay, trip_delay = map(col, ("time", "stop", "trip"))
    delay = eta.effective_delay(stop_delay, trip_delay)
    scheduled = eta.scheduled_arrival(
        times.service_date("day"), times.service_seconds("at")
    )
    predicted = eta.resolve_eta(arrival_time, delay, scheduled).cast("string")
    (row,) = df.select(
        predicted, eta.eta_source(arrival_time, stop_delay, trip_delay), delay
    ).collect()
    assert tuple(row) == outcome
