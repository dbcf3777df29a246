"""Punctuality analytics based on actual arrivals reconstructed from the prediction history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from stopwise.analytics.service import ROUTE_KEY, planned_runs, trips_with_time_zone
from stopwise.functions import codes
from stopwise.functions.columns import evaluate_once
from stopwise.functions.times import (
    MINUTE,
    epoch_micros,
    epoch_seconds,
    from_epoch,
    service_date,
    service_day_start,
    service_seconds,
    valid_epoch_or_null,
)
from stopwise.operators.entities import TRIP_UPDATE, select_entities_of_kind
from stopwise.operators.history import extract_stop_predictions
from stopwise.operators.keyed import disable_broadcast, latest_per_key, skew_safe_lookup
from stopwise.operators.ordered import (
    with_trip_aggregates,
    exact_quantiles,
    previous_value,
    count_before,
    with_running_aggregates,
    trips_fit_in_task,
)
from stopwise.schemas import TableProvider
from stopwise.scratch import materialize

RUN_KEY = ("authority", "trip_id", "service_date")
RUN_CALL_KEY = (*RUN_KEY, "stop_sequence")

# An arrival is on time from one minute early to five minutes late.
EARLY_THRESHOLD_SECONDS = -MINUTE
LATE_THRESHOLD_SECONDS = 5 * MINUTE

HORIZON_STEP_MINUTES = 5
MAX_HORIZON_MINUTES = 30

# The rank error of an approximate percentile is at most the arrival count divided by this value.
PERCENTILE_ACCURACY = 1000


def _predicted_arrivals(
    entities: DataFrame, *extra_fields: str, distinct: bool
) -> DataFrame:
    """Extract predictions, casting `stop_sequence` to the timetable's type (null on failure)."""
    fields = ("stop_sequence", "arrival_time", "arrival_delay", *extra_fields)
    predictions = extract_stop_predictions(entities, *fields, distinct=distinct)
    return predictions.withColumn(
        "stop_sequence", expr("try_cast(stop_sequence AS int)")
    )


def observed_arrivals(entities: DataFrame, timetable: TableProvider) -> DataFrame:
    """Reconstruct the actual arrival time and delay of each run at each stop.

    Feeds keep listing a stop for a while after it is passed, so the latest prediction for a call is
    taken as its actual time, unless that time was still in the future when it was fetched.
    """
    predictions = _predicted_arrivals(
        entities, "stop_schedule_relationship", distinct=False
    )
    latest_predictions = latest_per_key(
        predictions, RUN_CALL_KEY, "fetched_at", "fetch_id", "entity_pos", "pos"
    )
    is_future = valid_epoch_or_null("arrival_time") > epoch_seconds("fetched_at")
    served_calls = latest_predictions.filter(
        col("service_date").isNotNull()
        & ~col("trip_schedule_relationship").isin(*codes.TRIP_NOT_RUNNING)
        & ~col("stop_schedule_relationship").isin(
            codes.STOP_SKIPPED, codes.STOP_NO_DATA
        )
        & ~coalesce(is_future, lit(False))
    )
    scheduled_calls = timetable["stop_times"].selectExpr(
        "trip_id", "stop_sequence", "stop_id", "arrival_time AS planned"
    )
    trips = trips_with_time_zone(timetable).select(
        "trip_id", *ROUTE_KEY, "direction_id", "time_zone"
    )
    matched_calls = skew_safe_lookup(
        disable_broadcast(served_calls),
        scheduled_calls,
        ["trip_id", "stop_sequence"],
        "inner",
    )

    scheduled_time = service_day_start("service_date", "time_zone") + service_seconds(
        "planned"
    )
    observed_time = coalesce(
        valid_epoch_or_null("arrival_time"), col("scheduled") + col("arrival_delay")
    )
    return (
        skew_safe_lookup(matched_calls, trips, ["trip_id"], "inner")
        .withColumn("scheduled", evaluate_once(scheduled_time))
        .withColumn("observed", observed_time)
        .filter(col("observed") <= epoch_seconds("fetched_at"))
        .select(
            *RUN_CALL_KEY,
            *ROUTE_KEY,
            "direction_id",
            "stop_id",
            from_epoch("scheduled").alias("scheduled_at"),
            from_epoch("observed").alias("observed_at"),
            (col("observed") - col("scheduled")).alias("delay_seconds"),
        )
    )


def on_time_performance(observed: DataFrame) -> DataFrame:
    """Compute on-time performance per route and day.

    Includes subtotals per route (null date) and per agency (null route and date).
    """
    group_cols = [*ROUTE_KEY, "service_date"]
    grouping_sets = [[*group_cols[:depth], "delay_seconds"] for depth in (3, 2, 1)]
    histogram = (
        observed.filter("delay_seconds IS NOT NULL")
        .groupingSets(grouping_sets, *group_cols, "delay_seconds")
        .count()
    )
    delay = col("delay_seconds")
    arrival_count = F.sum("count")
    early_count, on_time_count, late_count = (
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (
            delay < EARLY_THRESHOLD_SECONDS,
            delay.between(EARLY_THRESHOLD_SECONDS, LATE_THRESHOLD_SECONDS),
            delay > LATE_THRESHOLD_SECONDS,
        )
    )
    return exact_quantiles(
        histogram,
        group_cols,
        "delay_seconds",
        {"p90_delay": 0.9},
        arrival_count.alias("arrivals"),
        early_count.alias("early"),
        on_time_count.alias("on_time"),
        late_count.alias("late"),
        (on_time_count / arrival_count).alias("on_time_share"),
        (F.sum(delay.cast("double") * col("count")) / arrival_count).alias(
            "mean_delay"
        ),
    )


def approx_delay_percentiles(observed: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delays per route and network-wide, using mergeable sketches."""
    percentiles = percentile_approx(
        "delay_seconds", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        observed.filter("delay_seconds IS NOT NULL")
        .groupingSets([ROUTE_KEY, []], *ROUTE_KEY)
        .agg(count("*").alias("arrivals"), percentiles.alias("at"))
        .selectExpr(
            *ROUTE_KEY, "arrivals", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def headway_bunching(observed: DataFrame) -> DataFrame:
    """Compute each arrival's observed and scheduled headway within its route, direction and stop.

    Vehicles are bunched if the observed headway is less than half the scheduled headway.
    """
    partition_cols = [
        "authority",
        *ROUTE_KEY,
        "direction_id",
        "stop_id",
        "service_date",
    ]
    arrivals = observed.filter("scheduled_at IS NOT NULL").select(
        *partition_cols,
        "trip_id",
        "stop_sequence",
        epoch_seconds("observed_at").alias("observed"),
        epoch_seconds("scheduled_at").alias("scheduled"),
    )
    return (
        with_running_aggregates(
            arrivals,
            partition_cols,
            ["observed", "trip_id", "stop_sequence"],
            ahead=previous_value(struct("trip_id", "observed", "scheduled")),
        )
        .filter("ahead IS NOT NULL")
        .selectExpr(
            *RUN_CALL_KEY,
            "route_id",
            "stop_id",
            "ahead.trip_id AS previous_trip_id",
            "observed - ahead.observed AS observed_gap",
            "scheduled - ahead.scheduled AS planned_gap",
            "2 * observed_gap < abs(planned_gap) AS bunched",
        )
    )


def prediction_accuracy(entities: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute prediction error per authority and horizon (lead time before the actual arrival)."""
    actuals = observed.select(
        *RUN_CALL_KEY,
        epoch_seconds("scheduled_at").alias("scheduled"),
        epoch_seconds("observed_at").alias("observed"),
    )
    predicted_time = coalesce(
        valid_epoch_or_null("arrival_time"), col("scheduled") + col("arrival_delay")
    )
    lead_time_micros = col("observed") * 1_000_000 - epoch_micros("fetched_at")
    horizon_bucket = expr(
        f"ahead_micros DIV {HORIZON_STEP_MINUTES * MINUTE * 1_000_000}"
    )
    horizon = least(
        horizon_bucket * HORIZON_STEP_MINUTES, lit(MAX_HORIZON_MINUTES)
    ).cast("int")
    return (
        skew_safe_lookup(
            _predicted_arrivals(entities, distinct=True), actuals, RUN_CALL_KEY, "inner"
        )
        .withColumns(
            {
                "error": predicted_time - col("observed"),
                "ahead_micros": lead_time_micros,
            }
        )
        .filter("ahead_micros > 0 AND error IS NOT NULL")
        .groupBy("authority", horizon.alias("horizon_minutes"))
        .agg(
            count("*").alias("predictions"),
            avg("error").alias("mean_error"),
            avg(F.abs("error")).alias("mean_abs_error"),
            count_if(F.abs("error") <= MINUTE).alias("within_minute"),
        )
    )


def pair_arrivals(
    observed: DataFrame, stop_times: DataFrame, calls_apart: int = 1
) -> DataFrame:
    """Self-join each run's arrivals `calls_apart` calls apart, as `start` and `end` structs."""
    call_key = ["trip_id", "stop_sequence"]
    preceding_counts = with_trip_aggregates(
        stop_times.select(*call_key),
        trips_fit_in_task(stop_times),
        number=count_before(),
    )
    call_numbers = preceding_counts.fillna({"number": 0})
    arrival_struct = struct(
        "stop_sequence", "stop_id", "scheduled_at", "observed_at", "delay_seconds"
    )
    numbered_arrivals = materialize(
        skew_safe_lookup(observed, call_numbers, call_key, "inner").select(
            *RUN_KEY,
            *ROUTE_KEY,
            "direction_id",
            "number",
            arrival_struct.alias("start"),
        )
    )
    end_arrivals = numbered_arrivals.selectExpr(
        *RUN_KEY, f"number - {calls_apart} AS number", "start AS end"
    )
    return numbered_arrivals.join(end_arrivals, [*RUN_KEY, "number"])


def segment_travel_times(observed: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute observed travel times and the mean change in delay between consecutive stops."""
    segment_key = ["from_stop_id", "to_stop_id"]
    histogram = (
        pair_arrivals(observed, stop_times)
        .selectExpr(
            "start.stop_id AS from_stop_id",
            "end.stop_id AS to_stop_id",
            "bigint(end.observed_at - start.observed_at) AS seconds",
            "double(end.delay_seconds - start.delay_seconds) AS lost",
        )
        .filter("seconds >= 0")
        .groupBy(*segment_key, "seconds")
        .agg(
            count("*").alias("count"),
            F.sum("lost").alias("lost"),
            count("lost").alias("timed"),
        )
    )
    return exact_quantiles(
        histogram,
        segment_key,
        "seconds",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
        F.sum("count").alias("passages"),
        try_divide(F.sum("lost"), F.sum("timed")).alias("mean_lost_seconds"),
    ).select(
        *segment_key, "passages", "median_seconds", "p90_seconds", "mean_lost_seconds"
    )


def service_delivery(
    entities: DataFrame, timetable: TableProvider, first: date, last: date
) -> DataFrame:
    """Count planned, operated, canceled and unreported runs per route and day."""
    join_keys = ["trip_id", "service_date"]
    relationship = coalesce("trip.schedule_relationship", lit(codes.SCHEDULED))
    trip_updates = select_entities_of_kind(entities, TRIP_UPDATE).select(
        "trip.trip_id",
        "trip.start_date",
        "receipt",
        relationship.isin(*codes.TRIP_NOT_RUNNING).alias("is_canceled"),
    )
    latest_statuses = latest_per_key(
        trip_updates, ["trip_id", "start_date"], "receipt"
    ).select(
        "trip_id",
        evaluate_once(service_date("start_date")).alias("service_date"),
        "is_canceled",
    )
    return (
        skew_safe_lookup(
            planned_runs(timetable["trips"], timetable, first, last),
            latest_statuses,
            join_keys,
        )
        .groupBy(*ROUTE_KEY, "service_date")
        .agg(
            count("*").alias("planned"),
            count_if(~col("is_canceled")).alias("operated"),
            count_if("is_canceled").alias("canceled"),
            count_if(col("is_canceled").isNull()).alias("unseen"),
        )
    )
