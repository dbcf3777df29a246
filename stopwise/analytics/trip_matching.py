"""Trip inference for vehicle reports with a missing or unknown trip ID.

Each position is projected onto nearby shapes to compute its delay against every run that follows
one of those shapes at about that time. A vehicle that is operating a run keeps pace with it, so its
delay changes little between consecutive reports. Such reports are grouped into a stretch and scored
together, as are reports that share an unknown trip ID. Each report is assigned the run of the
highest-scoring stretch containing it. Candidates are generated by equi-joins on spatial grid cells
(cubes) and time slots.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from stopwise.analytics.geometry import (
    SEGMENT_ENDS,
    SHAPE,
    path_segments,
    project_on_segment,
)
from stopwise.analytics.runs import RUN
from stopwise.analytics.service import service_days, trips_with_time_zone
from stopwise.functions.geo import distance_m
from stopwise.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    service_day_start,
    service_seconds,
)
from stopwise.operators.cubes import CUBE, cube_of, in_near_cubes
from stopwise.operators.history import REPORT_KEY, VEHICLE_KEY
from stopwise.operators.keyed import (
    top_n_per_key,
    skew_safe_lookup,
    salted_join,
    union_all,
)
from stopwise.operators.ordered import (
    with_trip_aggregates,
    next_value,
    groups_are_small,
    previous_value,
    with_running_aggregates,
    sum_before,
    trips_fit_in_task,
)
from stopwise.schemas import TableProvider
from stopwise.scratch import materialize, materialize_all


@dataclass(frozen=True)
class SearchTolerance:
    """Maximum distance from the shape, earliness and lateness for one search pass.

    `fit` is the evidence score of a perfectly matching position. It should be lower for wider
    searches, which produce more chance matches.
    """

    metres: float
    early_seconds: int
    late_seconds: int
    fit: float


# Each pass processes only the reports that the previous pass left unmatched.
SEARCH_TOLERANCES = (
    SearchTolerance(150, 10 * MINUTE, 40 * MINUTE, fit=5),
    SearchTolerance(600, HOUR, 6 * HOUR, fit=3.5),
)

# Evidence is in log odds against the alternative hypothesis that the trip is unscheduled. A
# position is penalized by 1 for each third of the distance tolerance it is off the shape, and for
# each TYPICAL_DRIFT_SECONDS by which its delay differs from the previous report's.
TYPICAL_DRIFT_SECONDS = 120
# Each stretch is penalized by this weight times the mean of ln(1 + delay / typical delay).
DELAY_PENALTY_WEIGHT = 4.0
TYPICAL_EARLY_SECONDS = 60
TYPICAL_LATE_SECONDS = 300
# Score adjustments, in order: the reported route matches the run's; the vehicle's previous or next
# report has the run's trip ID; the run is reported only by other vehicles.
SAME_ROUTE_WEIGHT = 1.0
ADJACENT_REPORT_WEIGHT = 4.0
CLAIMED_RUN_WEIGHT = -2.5

TRACK_GAP_SECONDS = 15 * MINUTE

_TRACK_KEY = (*VEHICLE_KEY, "track")
_SAMPLES_PER_RADIUS = 0.4


def infer_vehicle_trips(
    history: DataFrame,
    timetable: TableProvider,
    tolerances: Sequence[SearchTolerance] = SEARCH_TOLERANCES,
) -> DataFrame:
    """Infer the most likely run for each report that lacks one.

    Returns one row per report that has a position but no scheduled trip. `confidence` is the run's
    probability relative to all other runs and to an unscheduled trip. Trip, date and confidence are
    null if an unscheduled trip is more likely than any run within the widest of the `tolerances`.
    Offset and delay are null if the report's track matches the run but its own position does not.
    """
    trips, shapes = _fill_missing_shapes(timetable)
    inputs = materialize_all(
        {
            "reports": _split_into_tracks(history, timetable["trips"]),
            "segments": _measure_segments(shapes),
            "legs": _build_legs(timetable["stop_times"]),
        }
    )
    trip_spans = inputs["legs"].select("trip_id", "starts", "ends", "bins").distinct()
    trips_with_spans = trips.join(trip_spans, "trip_id")
    unmatched = inputs["reports"].filter("NOT is_known")
    runs = materialize(
        _find_candidate_runs(unmatched, trips_with_spans, timetable, tolerances)
    )

    matches = []
    for tolerance in tolerances:
        projected = _project_onto_shapes(unmatched, inputs["segments"], tolerance)
        scored = _penalize_claimed_runs(
            _score_candidate_runs(projected, runs, inputs["legs"], tolerance),
            inputs["reports"],
        )
        matches.append(materialize(_select_best_runs(materialize(scored), unmatched)))
        unmatched = materialize(
            unmatched.join(matches[-1], list(REPORT_KEY), "left_anti")
        )
        if unmatched.isEmpty():
            break
    return union_all([*matches, unmatched]).select(
        *REPORT_KEY, "reported_trip_id", *RUN, "offset_m", "delay_seconds", "confidence"
    )


def _split_into_tracks(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Sessionize reports that have a position into tracks, split at time gaps and trip changes."""
    known_trips = trips.selectExpr("trip_id", "true AS is_known")
    reports = materialize(
        skew_safe_lookup(
            history.filter("latitude IS NOT NULL"), known_trips, ["trip_id"]
        ).select(
            *REPORT_KEY,
            epoch_seconds("reported_at").alias("second"),
            expr("double(latitude) AS latitude"),
            expr("double(longitude) AS longitude"),
            expr("coalesce(is_known, false) AS is_known"),
            *(col(name).alias(f"reported_{name}") for name in (*RUN, "route_id")),
        )
    )
    small_groups = groups_are_small(reports, VEHICLE_KEY)
    trip_report = struct("second", "reported_trip_id")
    neighbours = {"last": previous_value(trip_report), "next": next_value(trip_report)}
    with_neighbours = with_running_aggregates(
        reports, VEHICLE_KEY, ["second"], small_groups, **neighbours
    ).selectExpr(
        *reports.columns,
        f"second - last.second <= {TRACK_GAP_SECONDS} AS follows",
        "if(follows, last.reported_trip_id, NULL) AS named_before",
        f"if(next.second - second <= {TRACK_GAP_SECONDS}, next.reported_trip_id, NULL) named_after",
        "if(follows AND reported_trip_id <=> named_before, NULL, second) AS opens",
    )
    with_tracks = with_running_aggregates(
        with_neighbours,
        VEHICLE_KEY,
        ["second"],
        small_groups,
        track=previous_value("opens"),
    )
    return with_tracks.withColumn("track", coalesce("opens", "track")).drop(
        "follows", "opens"
    )


def _fill_missing_shapes(timetable: TableProvider) -> tuple[DataFrame, DataFrame]:
    """Return trips and shapes, deriving a shape from the stops of each trip that has none."""
    existing_shapes = (
        timetable["shapes"].selectExpr(*SHAPE, "true AS is_drawn").distinct()
    )
    trips = materialize(
        skew_safe_lookup(
            trips_with_time_zone(timetable), existing_shapes, SHAPE
        ).withColumn("shape_id", expr("if(is_drawn, shape_id, 'stops of ' || trip_id)"))
    )
    stop_times = skew_safe_lookup(
        timetable["stop_times"], trips.filter("is_drawn IS NULL"), ["trip_id"], "inner"
    )
    points = skew_safe_lookup(
        stop_times, timetable["stops"].drop("agency_id"), ["stop_id"], "inner"
    ).selectExpr(
        *SHAPE,
        "stop_lat shape_pt_lat",
        "stop_lon shape_pt_lon",
        "stop_sequence shape_pt_sequence",
    )
    return trips, materialize(union_all([timetable["shapes"], points]))


def _measure_segments(shapes: DataFrame) -> DataFrame:
    """Return non-zero-length segments with the metres before each (`done`) and shape `length`."""
    segments = path_segments(shapes).select(
        *SHAPE, "number", *SEGMENT_ENDS, distance_m(*SEGMENT_ENDS).alias("metres")
    )
    segments = segments.filter("metres > 0")
    lengths = segments.groupBy(*SHAPE).agg(F.sum("metres").alias("length"))
    small_groups = groups_are_small(shapes, SHAPE)
    cumulative = with_running_aggregates(
        segments, SHAPE, ["number"], small_groups, done=sum_before("metres")
    )
    return skew_safe_lookup(cumulative.fillna({"done": 0}), lengths, SHAPE, "inner")


def _build_legs(stop_times: DataFrame) -> DataFrame:
    """Build the legs between consecutive stops, with their start and end path fractions and times.

    Stops are positioned by `shape_dist_traveled`, falling back to their scheduled times. A trip's
    path is divided into as many `bins` as it has timed stops, and each leg is exploded into one row
    per bin it overlaps.
    """
    arrival_seconds, departure_seconds = map(
        service_seconds, ("arrival_time", "departure_time")
    )
    timed_stops = stop_times.select(
        "trip_id",
        "stop_sequence",
        col("shape_dist_traveled").cast("double").alias("metres"),
        coalesce(arrival_seconds, departure_seconds).alias("to_second"),
        coalesce(departure_seconds, arrival_seconds).alias("leaves"),
    ).filter("to_second IS NOT NULL")
    trip_extents = timed_stops.groupBy("trip_id").agg(
        F.min("to_second").alias("starts"),
        F.max("to_second").alias("ends"),
        count("*").alias("bins"),
        expr(
            "if(count(metres) = count(*) AND min(metres) >= 0, max(metres), 0) AS length"
        ),
    )
    fraction_sql = "coalesce(try_divide(metres, length), try_divide(to_second - starts, ends - starts))"
    with_fractions = skew_safe_lookup(
        timed_stops, trip_extents, ["trip_id"], "inner"
    ).withColumn("to_share", expr(fraction_sql))
    fits_in_task = trips_fit_in_task(stop_times)
    return (
        with_trip_aggregates(
            with_fractions,
            fits_in_task,
            from_share=previous_value("to_share"),
            from_second=previous_value("leaves"),
        )
        .withColumn("from_second", coalesce("from_second", "to_second"))
        .fillna({"from_share": 0})
        .filter("from_share <= to_share")
        .selectExpr(
            "*",
            "explode(sequence(int(from_share * bins), int(to_share * bins))) AS bin",
        )
        .drop("stop_sequence", "metres", "leaves", "length")
    )


def _find_candidate_runs(
    reports: DataFrame,
    trips: DataFrame,
    timetable: TableProvider,
    tolerances: Sequence[SearchTolerance],
) -> DataFrame:
    """Expand trips into runs for every service date on which they could overlap a report."""
    report_days = materialize(reports.selectExpr("date(reported_at) AS day").distinct())
    first_day, last_day = report_days.agg(F.min("day"), F.max("day")).first()
    max_end_seconds = (trips.agg(F.max("ends")).first()[0] or 0) + max(
        t.late_seconds for t in tolerances
    )
    lookback_days = max_end_seconds // DAY + 2
    lookahead_days = max(t.early_seconds for t in tolerances) // DAY + 1
    date_range = (
        (first_day - timedelta(lookback_days), last_day + timedelta(lookahead_days))
        if first_day
        else ()
    )
    candidate_dates = report_days.selectExpr(
        "day", f"explode(sequence(-{lookback_days}, {lookahead_days})) AS shift"
    )
    candidate_dates = candidate_dates.selectExpr("day + shift AS service_date")
    services = skew_safe_lookup(
        service_days(timetable, *date_range),
        candidate_dates,
        ["service_date"],
        "left_semi",
    )
    day_start = service_day_start("service_date", "time_zone")
    return skew_safe_lookup(trips, services, ["service_id"], "inner").select(
        *RUN, *SHAPE, "route_id", "starts", "ends", "bins", day_start.alias("day_start")
    )


def _project_onto_shapes(
    reports: DataFrame, segments: DataFrame, tolerance: SearchTolerance
) -> DataFrame:
    """Project reports onto nearby shapes, adding `offset_m` and the path fraction (`share`)."""
    spacing = tolerance.metres / _SAMPLES_PER_RADIUS
    radius = math.hypot(tolerance.metres, spacing / 2)
    num_intervals = ceil(col("metres") / spacing)

    def cube_at_sample(index: Column) -> Column:
        endpoints = (
            (col(f"from_{axis}"), col(f"to_{axis}")) for axis in ("lat", "lon")
        )
        return cube_of(
            *(
                start + (end - start) * index / num_intervals
                for start, end in endpoints
            ),
            radius,
        )

    cubes = array_distinct(transform(sequence(lit(0), num_intervals), cube_at_sample))
    segment_cubes = segments.select("*", inline(cubes))
    report_cubes = in_near_cubes(reports, "latitude", "longitude", radius)
    projected = project_on_segment(salted_join(report_cubes, segment_cubes, CUBE))

    # Keep every local minimum of the distance to the shape. A loop that passes twice yields two.
    path_window = Window.partitionBy(*REPORT_KEY, *SHAPE).orderBy("number")
    next_is_closer, previous_is_closer = (
        (col("along") == end)
        & (lag("number", step).over(path_window) == col("number") - step)
        & (lag("offset_m", step).over(path_window) < col("offset_m"))
        for end, step in ((1, -1), (0, 1))
    )
    return (
        projected.filter(col("offset_m") <= tolerance.metres)
        .withColumn(
            "passes", ~coalesce(next_is_closer | previous_is_closer, lit(False))
        )
        .filter("passes")
        .selectExpr(
            *reports.columns,
            *SHAPE,
            "offset_m",
            "(done + along * metres) / length share",
        )
    )


def _score_candidate_runs(
    projected: DataFrame, runs: DataFrame, legs: DataFrame, tolerance: SearchTolerance
) -> DataFrame:
    """Join each report to the runs within tolerance and compute an `evidence` score per pair."""
    slot_seconds = tolerance.early_seconds + tolerance.late_seconds
    slots = expr(
        f"""explode(sequence(floor((day_start + starts - {tolerance.early_seconds}) / {slot_seconds}),
                             floor((day_start + ends + {tolerance.late_seconds}) / {slot_seconds})))"""
    )
    candidates = salted_join(
        projected.withColumn("slot", floor(col("second") / slot_seconds)),
        runs.withColumn("slot", slots),
        [*SHAPE, "slot"],
    )
    binned = candidates.withColumn("share", least("share", lit(1.0))).withColumn(
        "bin", expr("int(share * bins)")
    )
    with_legs = skew_safe_lookup(
        binned, legs.drop("starts", "ends", "bins"), ["trip_id", "bin"], "inner"
    )
    leg_fraction_sql = (
        "coalesce(try_divide(share - from_share, to_share - from_share), 1)"
    )
    scored = with_legs.filter("share BETWEEN from_share AND to_share").selectExpr(
        *REPORT_KEY,
        "second",
        "track",
        "reported_trip_id",
        *RUN,
        "offset_m",
        f"""bigint(second - day_start - from_second - {leg_fraction_sql} * (to_second - from_second))
            AS delay_seconds""",
        f"""{tolerance.fit} - 3 * offset_m / {tolerance.metres}
            + if(route_id = reported_route_id, {SAME_ROUTE_WEIGHT}, 0)
            + if(trip_id = named_before, {ADJACENT_REPORT_WEIGHT}, 0)
            + if(trip_id = named_after, {ADJACENT_REPORT_WEIGHT}, 0) AS evidence""",
    )
    scored = scored.filter(
        col("delay_seconds").between(-tolerance.early_seconds, tolerance.late_seconds)
    )
    sort_keys = [
        expr(f"{_delay_penalty_sql('delay_seconds')} - evidence"),
        "delay_seconds",
    ]
    return top_n_per_key(scored, [*REPORT_KEY, *RUN], sort_keys, count=1).drop("place")


def _delay_penalty_sql(delay: str) -> str:
    typical_delay = f"if({delay} < 0, -{TYPICAL_EARLY_SECONDS}, {TYPICAL_LATE_SECONDS})"
    return f"{DELAY_PENALTY_WEIGHT} * log1p({delay} / {typical_delay})"


def _penalize_claimed_runs(scored: DataFrame, reports: DataFrame) -> DataFrame:
    """Lower the evidence score of runs that are reported only by other vehicles."""
    reported_runs = reports.filter("is_known").selectExpr(
        *VEHICLE_KEY, *(f"reported_{n} {n}" for n in RUN)
    )
    vehicle_claims = reported_runs.distinct().withColumn("own", lit(True))
    claimed_runs = (
        vehicle_claims.select(*RUN).distinct().withColumn("claimed", lit(True))
    )
    evidence = expr(f"evidence + if(claimed AND own IS NULL, {CLAIMED_RUN_WEIGHT}, 0)")
    flagged = skew_safe_lookup(
        skew_safe_lookup(scored, claimed_runs, RUN),
        vehicle_claims,
        [*VEHICLE_KEY, *RUN],
    )
    return flagged.withColumn("evidence", evidence).drop("claimed", "own")


def _select_best_runs(scored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each report's best run and confidence, if it outscores an unscheduled trip.

    A run lasts hours at most, which bounds the size of the window partitions over its reports.
    """
    run_window = Window.partitionBy(*_TRACK_KEY, *RUN).orderBy("second")
    drift = F.abs(col("delay_seconds") - lag("delay_seconds").over(run_window))
    elapsed = col("second") - lag("second").over(run_window)
    continues_stretch = (elapsed <= TRACK_GAP_SECONDS) & (drift <= MINUTE + elapsed / 2)
    stretch_key = [*_TRACK_KEY, *RUN, "stretch"]
    with_stretches = (
        scored.withColumn("drift", when(continues_stretch, drift))
        .withColumn(
            "stretch", expr("max(if(drift IS NULL, second, NULL))").over(run_window)
        )
        .withColumn("stretch", expr("if(reported_trip_id IS NULL, stretch, track)"))
    )
    report_score_sql = (
        f"greatest(evidence - coalesce(drift, 0) / {TYPICAL_DRIFT_SECONDS}, 0)"
    )
    stretch_window = Window.partitionBy(*stretch_key)
    delay_penalty = avg(expr(_delay_penalty_sql("delay_seconds")))
    support = expr(f"sum({report_score_sql})").over(
        stretch_window
    ) - delay_penalty.over(stretch_window)

    # Tracks with a reported trip ID are matched as a whole; other reports are matched individually.
    match_key = [*VEHICLE_KEY, "decided_at"]
    decided_at = expr("if(reported_trip_id IS NULL, second, track)")
    match_window = Window.partitionBy(*match_key)
    with_odds = (
        with_stretches.select(
            *VEHICLE_KEY, decided_at.alias("decided_at"), *RUN, support.alias("support")
        )
        .distinct()
        .withColumn("best", F.max("support").over(match_window))
        .filter("best > 0")
        .withColumn(
            "odds",
            expr("sum(exp(support - best))").over(match_window) + expr("exp(-best)"),
        )
    )
    best_runs = top_n_per_key(with_odds, match_key, [desc("support"), *RUN], count=1)
    best_runs = best_runs.selectExpr(*match_key, *RUN, "1 / odds AS confidence")
    return skew_safe_lookup(
        reports.withColumn("decided_at", decided_at), best_runs, match_key, "inner"
    ).join(
        scored.select(*REPORT_KEY, *RUN, "offset_m", "delay_seconds"),
        [*REPORT_KEY, *RUN],
        "left",
    )
