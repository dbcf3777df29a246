"""Reliability metrics for scheduled transfers between routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_if, expr, lag, min_by, when

from stopwise.analytics.runs import CALL
from stopwise.analytics.service import ROUTE_KEY
from stopwise.functions.times import MINUTE
from stopwise.operators.keyed import top_n_per_key, salted_join
from stopwise.operators.ordered import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_SETTING
from stopwise.scratch import materialize

_STOP_LINE_KEY = ("stop_id", *ROUTE_KEY, "direction_id")


def transfer_reliability(
    stop_times: DataFrame,
    observations: DataFrame,
    min_wait: int = 2 * MINUTE,
    max_wait: int = 30 * MINUTE,
) -> DataFrame:
    """Return planned, measured and missed transfer counts and mean wait per stop and route pair.

    Each arrival in the dated `stop_times` connects to the first departure of every other route and
    direction that leaves the same stop `min_wait` to `max_wait` seconds later. A transfer is
    measured if both sides have a delay in `observations`, and missed if the delayed departure
    precedes the delayed arrival.

    Each departure covers an interval of arrival times that ends where the next one's begins. The
    range join is bucketed by time slot to avoid joining each arrival to the stop's full timetable.
    """
    delays = (
        observations.filter("delay_seconds IS NOT NULL")
        .groupBy(*CALL)
        .agg(min_by("delay_seconds", "authority").alias("delay"))
    )
    line_counts = materialize(stop_times.groupBy(*_STOP_LINE_KEY).count())
    with_delays = materialize(
        _filter_to_shared_stops(stop_times, line_counts).join(
            delays, list(CALL), "left"
        )
    )

    def prefixed_columns(prefix: str) -> list[str]:
        return [f"{column} AS {prefix}_{column}" for column in (*ROUTE_KEY, "delay")]

    boardable = _repartition_by_line(
        with_delays.filter("boards AND departs IS NOT NULL"), line_counts
    )
    deduplicated = top_n_per_key(boardable, [*_STOP_LINE_KEY, "departs"], CALL, count=1)
    # Deduplication leaves at most one departure per line per second, which bounds the window size.
    previous_departure = lag("departs").over(
        Window.partitionBy(*_STOP_LINE_KEY).orderBy("departs")
    )
    departures = deduplicated.withColumn("before", previous_departure).selectExpr(
        "stop_id",
        *prefixed_columns("to"),
        "departs",
        f"least(departs - before + {min_wait} - 1, {max_wait}) AS reach",
    )
    first_slot, last_slot = (
        f"floor((departs - {offset}) / {max_wait})" for offset in ("reach", min_wait)
    )
    slots = expr(f"explode(sequence({first_slot}, {last_slot}))")
    departure_slots = materialize(departures.withColumn("slot", slots))
    arrivals = with_delays.filter("alights AND arrives IS NOT NULL").selectExpr(
        "stop_id",
        *prefixed_columns("from"),
        "arrives",
        f"floor(arrives / {max_wait}) AS slot",
    )

    wait = expr("departs + to_delay - arrives - from_delay")
    return (
        salted_join(arrivals, departure_slots, ["stop_id", "slot"])
        .filter(f"departs - arrives BETWEEN {min_wait} AND reach")
        .filter("from_agency_id <> to_agency_id OR from_route_id <> to_route_id")
        .groupBy(
            "stop_id",
            *(f"{side}_{column}" for side in ("from", "to") for column in ROUTE_KEY),
        )
        .agg(
            count("*").alias("planned"),
            count(wait).alias("measured"),
            count_if(wait < 0).alias("missed"),
            avg(when(wait >= 0, wait)).alias("mean_wait_seconds"),
        )
    )


def _filter_to_shared_stops(stop_times: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Filter to stops served by multiple routes, since only those can have transfers.

    Spark pushes an `IN` filter down to the stop times before they are expanded by service date. It
    would not push down a semi-join, or a subquery that returns the same column being filtered.
    """
    route_counts = (
        line_counts.select("stop_id", *ROUTE_KEY).distinct().groupBy("stop_id").count()
    )
    shared_stops = materialize(
        route_counts.filter("count > 1").selectExpr("stop_id AS shared_stop_id")
    )
    return stop_times.filter(col("stop_id").isin(shared_stops))


def _repartition_by_line(stop_times: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Repartition so per-line windows share one shuffle, unless a line is too large for a task."""
    limit = int(
        stop_times.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    return (
        stop_times.repartition(*_STOP_LINE_KEY)
        if line_counts.filter(col("count") > limit).isEmpty()
        else stop_times
    )
