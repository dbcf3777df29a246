"""Process a backlog of polls in one query plan, with the same result as applying them in sequence.

`turn` is the 1-based sequence number of a poll within its authority. Each (authority, turn) pair is
treated as a separate authority, so the regular operators compute arrivals for all turns in
parallel. A window over each arrival's turns then replays the merge and prune steps between them.

`polls` has one row per authority and `turn`, with the poll's timestamp in `as_of`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, last, lead, lit, struct, when

from stopwise.functions import codes
from stopwise.functions.eta import is_past
from stopwise.functions.fields import NullPolicy
from stopwise.operators.entities import TRIP_UPDATE, drop_departures
from stopwise.operators.eta import INSERT_ONLY_COLUMNS, SLOT_EXPR, prune_live_eta
from stopwise.operators.keyed import (
    disable_broadcast,
    latest_per_key,
    skew_safe_lookup,
    union_all,
)
from stopwise.operators.state import STATE_TABLE_RULES, PolledEntityState
from stopwise.schemas import ENTITY_KEY, LIVE_ETA, TableProvider
from stopwise.scratch import materialize

# Timestamps of the current turn and the previous turn, respectively.
CLOCK_COLUMNS = ("refreshed_at", "pruned_at")

_VERSION_ORDER = ("poll_at", "receipt")
_STOP_UPDATES_TABLE = "stop_time_updates"


def nest_turn_in_authority(df: DataFrame) -> DataFrame:
    """Replace `authority` with a (name, turn) struct, so each turn acts as a separate authority."""
    return df.withColumn("authority", expr("struct(authority AS name, turn)"))


def unnest_turn_from_authority(df: DataFrame) -> DataFrame:
    """Restore the `authority` and `turn` columns nested by `nest_turn_in_authority`."""
    return df.withColumns(
        {"turn": col("authority.turn"), "authority": col("authority.name")}
    )


def build_state_by_turn(
    stored: TableProvider, entities: DataFrame, polls: DataFrame, policy: NullPolicy
) -> dict[str, DataFrame]:
    """Build the ETA input tables as of each turn, with the turn nested in `authority`.

    `entities` must include the `turn` and `poll_at` of their source poll. A trip update that is
    unchanged across several turns yields the same times in each, so it is emitted only for the
    first and last of them. Stop updates and vehicles are emitted only for the same turns as their
    trip updates. The output therefore does not grow with idle turns.
    """
    incoming = PolledEntityState(nest_turn_in_authority(entities), policy)
    table_name = "trip_updates"
    last_turns = polls.groupBy("authority").agg(F.max("turn").alias("last_turn"))
    validity_ranges = _compute_validity_ranges(
        _union_versions(stored[table_name], incoming[table_name])
    )
    boundary_turns = expr(
        "explode(array_distinct(array(since, coalesce(until, last_turn))))"
    )
    boundary_updates = skew_safe_lookup(
        validity_ranges, last_turns, ["authority"], "inner"
    ).withColumn("turn", boundary_turns)
    trip_updates = materialize(
        nest_turn_in_authority(boundary_updates).selectExpr(*stored[table_name].columns)
    )
    return build_state_for_updates(stored, entities, trip_updates, policy)


def build_state_for_updates(
    stored: TableProvider,
    entities: DataFrame,
    trip_updates: DataFrame,
    policy: NullPolicy,
) -> dict[str, DataFrame]:
    """Return `trip_updates` from `build_state_by_turn` with their turns' stop updates and vehicles.

    Stop updates omit departures, and are flagged `superseded` if they do not affect the result.
    """
    incoming = PolledEntityState(
        nest_turn_in_authority(_drop_departure_fields(entities)), policy
    )
    unnested_updates = unnest_turn_from_authority(trip_updates)
    stop_updates = _get_stop_updates_by_turn(stored, incoming, unnested_updates)
    vehicles = _get_vehicles_by_turn(stored, incoming, unnested_updates)
    return {
        "trip_updates": trip_updates,
        "stop_time_updates": stop_updates,
        "vehicle_positions": vehicles,
    }


def _drop_departure_fields(entities: DataFrame) -> DataFrame:
    stops_field = "stop_time_update"
    trip_update = col(TRIP_UPDATE)
    pruned_df = drop_departures(
        entities.withColumn(stops_field, trip_update[stops_field])
    )
    return pruned_df.withColumn(
        TRIP_UPDATE, trip_update.withField(stops_field, col(stops_field))
    ).drop(stops_field)


def _union_versions(
    stored: DataFrame, incoming: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Union stored rows (as turn 0), incoming rows that are not older than them, and `extra_dfs`."""
    versions = union_all(
        [unnest_turn_from_authority(incoming), stored.withColumn("turn", lit(0))]
    )
    combined = union_all(
        [versions.withColumn("age", struct(*_VERSION_ORDER)), *extra_dfs]
    )
    stored_version = expr("max(if(turn = 0, age, NULL))").over(
        Window.partitionBy(*ENTITY_KEY)
    )
    valid_df = combined.withColumn("outdated", col("age") < stored_version).filter(
        "outdated IS NOT TRUE"
    )
    return valid_df.drop(*_VERSION_ORDER).select("*", "age.*")


def _compute_validity_ranges(versions: DataFrame) -> DataFrame:
    """Return each effective version with its turn range, `since` to `until` (null for the latest)."""
    latest_first_window = Window.partitionBy(*ENTITY_KEY).orderBy(desc("turn"))
    next_version_turn = F.min("turn").over(
        latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    ranges = versions.withColumns(
        {"since": expr("greatest(turn, 1)"), "until": next_version_turn - 1}
    )
    return ranges.filter("until IS NULL OR since <= until").drop("turn")


def _get_vehicles_by_turn(
    stored: TableProvider, incoming: TableProvider, trip_updates: DataFrame
) -> DataFrame:
    """Return the vehicle positions matching the trip and turn of each trip update."""
    table_name = "vehicle_positions"
    trip_key = ["authority", "trip_id"]
    # Equi-join single-turn versions on their turn; only the remaining ones need a range match.
    trip_turns = trip_updates.select(*trip_key, "turn").distinct()
    lookup_keys = trip_turns.withColumn("sole", expr("explode(array(turn, 0))"))
    validity_ranges = _compute_validity_ranges(
        _union_versions(stored[table_name], incoming[table_name])
    )
    versions = validity_ranges.withColumn("sole", expr("if(since = until, since, 0)"))
    matched = skew_safe_lookup(
        disable_broadcast(versions), lookup_keys, [*trip_key, "sole"], "inner"
    )
    current = matched.filter("turn BETWEEN since AND coalesce(until, turn)")
    return nest_turn_in_authority(current).selectExpr(*stored[table_name].columns)


def _get_stop_updates_by_turn(
    stored: TableProvider, incoming: PolledEntityState, trip_updates: DataFrame
) -> DataFrame:
    """Return the stop updates in effect in each trip update's turn, with a `superseded` flag.

    Earlier predictions of an arrival only determine its insert-only columns. If these never change
    for the entity, the last prediction supersedes the others. This only applies to updates with a
    `stop_id`, since the rest may fail to resolve to a stop and need to be quarantined.
    """
    stored_stops = stored[_STOP_UPDATES_TABLE].withColumn("turn", lit(0))
    effective_lists = _get_effective_stop_lists(stored, incoming, trip_updates)
    # Join each source separately so the incoming stop updates keep their existing partitioning.
    stop_updates = union_all(
        skew_safe_lookup(disable_broadcast(df), effective_lists, ENTITY_KEY, "inner")
        for df in (incoming[_STOP_UPDATES_TABLE], nest_turn_in_authority(stored_stops))
    )
    stop_updates = unnest_turn_from_authority(stop_updates).withColumn(
        "turn", col("holds_in")
    )
    # Stop updates compress much better when partitioned by entity than when spread by slot.
    stop_updates = stop_updates.repartition(*ENTITY_KEY).selectExpr("*", SLOT_EXPR)

    is_served = ~col("schedule_relationship").eqNullSafe(codes.STOP_SKIPPED)
    prediction_turn = when(
        col("runs") & is_served & col("stop_id").isNotNull(), col("turn")
    )
    has_later_prediction = prediction_turn < F.max(prediction_turn).over(
        Window.partitionBy(*ENTITY_KEY, "slot")
    )
    flagged = stop_updates.withColumn(
        "superseded", (col("steady") & has_later_prediction).eqNullSafe(True)
    )
    return nest_turn_in_authority(flagged).selectExpr(
        *stored[_STOP_UPDATES_TABLE].columns, "superseded"
    )


def _get_effective_stop_lists(
    stored: TableProvider, incoming: PolledEntityState, trip_updates: DataFrame
) -> DataFrame:
    """Return the key of each trip update's stop list, nesting the turn that set it in `authority`.

    `holds_in` is the update's own turn, and `runs` is whether its trip is active in that turn.
    `steady` is true if all of an entity's updates and stored arrivals have the same values in the
    insert-only columns.
    """
    incoming_lists = (
        STATE_TABLE_RULES[_STOP_UPDATES_TABLE]
        .counting_rows(incoming.entities, "poll_at")
        .select(*ENTITY_KEY, *_VERSION_ORDER)
    )
    stored_lists = (
        stored[_STOP_UPDATES_TABLE].select(*ENTITY_KEY, *_VERSION_ORDER).distinct()
    )
    insert_only_values = struct(*INSERT_ONLY_COLUMNS).alias("pinned")
    is_running = ~col("schedule_relationship").isin(*codes.TRIP_NOT_RUNNING)
    trips = trip_updates.select(
        *ENTITY_KEY, "turn", insert_only_values, is_running.alias("runs")
    )
    arrivals = (
        stored[LIVE_ETA.name]
        .select(*ENTITY_KEY, lit(0).alias("turn"), insert_only_values)
        .distinct()
    )

    running_window = Window.partitionBy(*ENTITY_KEY).orderBy("turn")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved = _union_versions(
        stored_lists,
        latest_per_key(incoming_lists, ENTITY_KEY, *_VERSION_ORDER),
        trips,
        arrivals,
    ).select(
        *ENTITY_KEY,
        "runs",
        col("turn").alias("holds_in"),
        expr("max(if(age IS NULL, NULL, turn))").over(running_window).alias("turn"),
        (F.min("pinned").over(full_window) == F.max("pinned").over(full_window)).alias(
            "steady"
        ),
    )
    return nest_turn_in_authority(
        resolved.filter("runs IS NOT NULL AND turn IS NOT NULL")
    ).drop("turn")


def select_prediction_inputs(
    state: TableProvider, polls: DataFrame
) -> dict[str, DataFrame]:
    """Select the `build_state_by_turn` rows that `merge_etas_across_turns` needs predictions for.

    `CLOCK_COLUMNS` are joined here, while there is still one row per trip rather than per stop.
    """
    previous_as_of = lag("as_of").over(Window.partitionBy("authority").orderBy("turn"))
    poll_times = polls.select(
        "authority",
        "turn",
        col("as_of").alias("refreshed_at"),
        previous_as_of.alias("pruned_at"),
    )
    return {
        "trip_updates": skew_safe_lookup(
            state["trip_updates"],
            nest_turn_in_authority(poll_times).drop("turn"),
            ["authority"],
        ),
        "stop_time_updates": state["stop_time_updates"].filter("NOT superseded"),
    }


def merge_etas_across_turns(
    stored: DataFrame, incoming: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the live arrivals after upserting `incoming` rows and pruning, for each turn in order.

    An arrival takes its values from its last turn, and its insert-only columns from the turn that
    last inserted it: either its first turn or one that reinserted it after it was pruned.
    `incoming` must include `CLOCK_COLUMNS`.
    """
    versions = union_all(
        [unnest_turn_from_authority(incoming), stored.withColumn("turn", lit(0))]
    )

    turn_window = Window.partitionBy(*ENTITY_KEY, "slot").orderBy("turn")
    was_pruned = is_past(lag("eta").over(turn_window), col("pruned_at"))
    is_insert = lag("turn").over(turn_window).isNull() | was_pruned
    merged = (
        versions.selectExpr("*", SLOT_EXPR)
        .withColumns(
            {
                "pinned": when(is_insert, struct(*INSERT_ONLY_COLUMNS)),
                "is_last": lead("turn").over(turn_window).isNull(),
            }
        )
        .withColumn("pinned", last("pinned", ignorenulls=True).over(turn_window))
        .filter("is_last")
        .selectExpr(
            *(f"pinned.{c}" if c in INSERT_ONLY_COLUMNS else c for c in stored.columns)
        )
    )
    return prune_live_eta(
        merged, polls.groupBy("authority").agg(F.max("as_of").alias("as_of"))
    )
