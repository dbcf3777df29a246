"""The realtime job: decode snapshots, merge the entity state and refresh the live arrivals.

Every entry point commits its progress together with its tables and skips already processed input,
so an interrupted run resumes where it stopped. Progress is tracked separately from the audit logs,
which may be written in advance or expired at any time.

The state and arrival tables are partitioned into authority buckets. A run reads and rewrites only
the buckets of the polled authorities, and only the tables for which they sent entities.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import wait
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    convert_timezone,
    greatest,
    lit,
    row_number,
    struct,
)

from stopwise.functions.fields import NullPolicy
from stopwise.functions.times import timestamp_literal
from stopwise.operators import backlog, eta, fetches
from stopwise.operators.keyed import (
    top_n_per_key,
    disable_broadcast,
    skew_safe_lookup,
    filter_by_keys,
    union_all,
)
from stopwise.operators.state import (
    STATE_TABLE_RULES,
    EntityState,
    PolledEntityState,
    get_version_source_table,
    upsert_entities,
)
from stopwise.plans.arrivals import UNNAMED_TABLE
from stopwise.plans.setup import exclude_quarantined, append_to_quarantine
from stopwise.schemas import (
    ENTITY_KEY,
    LIVE_ETA,
    QUARANTINE_TABLES,
    STATE_TABLES,
    TableProvider,
)
from stopwise.scratch import StagingArea, materialize, releasing_checkpoints
from stopwise.session import submit_in_background, run_concurrently
from stopwise.sources.snapshots import (
    SNAPSHOT_KEY,
    decode_feed,
    first_row_per_snapshot,
    explode_entities,
)
from stopwise.store import Transaction, PartitionValues, Store, StoreVersion

# Maps each table that a run modifies to its affected buckets.
AffectedPartitions = Mapping[str, PartitionValues]

_PROGRESS_TABLE = "applied_snapshots"
_SNAPSHOT_LOG_TABLES = ("feed_fetches", "rejected_snapshots")
_POLL_SNAPSHOT_KEY = ("poll_at", *SNAPSHOT_KEY)
_MAX_POLLS_IN_FLIGHT = 4


@dataclass(frozen=True)
class _PollBatch:
    """One poll's decoded snapshots, flattened tables, as-of times and affected partitions."""

    decoded: DataFrame
    tables: TableProvider
    clocks: DataFrame
    touched: AffectedPartitions


def run_poll(
    store: Store,
    snapshots: DataFrame,
    poll_at: datetime,
    policy: NullPolicy = NullPolicy.PARITY,
    zone: str = "UTC",
    authorities: DataFrame | None = None,
) -> None:
    """Apply the single poll that started at `poll_at` on top of the stored state.

    Each `authority` in `authorities` is also treated as polled: its arrivals are refreshed and
    pruned even without a snapshot, so past arrivals are still removed from boards during an outage.
    """
    poll_time = timestamp_literal(poll_at)
    empty_polls = (
        None
        if authorities is None
        else authorities.select("authority", poll_time.alias("poll_at"))
    )
    run_polls(
        store, snapshots.filter(col("poll_at") == poll_time), policy, zone, empty_polls
    )


def run_polls(
    store: Store,
    snapshots: DataFrame,
    policy: NullPolicy = NullPolicy.PARITY,
    zone: str = "UTC",
    empty_polls: DataFrame | None = None,
) -> None:
    """Apply the polls in `snapshots` in chronological order, with one commit per poll.

    Each poll upserts its snapshots into the entity state, overwriting data from earlier polls. It
    then refreshes and prunes the live arrivals of each polled authority as of `poll_at`, even if
    all of that authority's fetches failed. `zone` is the timetable's time zone, and `empty_polls`
    may list additional (`authority`, `poll_at`) pairs that returned no data. A late-arriving poll
    applies only data that has not been superseded and never moves the as-of time backwards.

    The nth polls of all authorities are batched together as one `turn`, so the number of commits
    does not grow with the number of authorities. Writes are pipelined: a poll starts on each table
    as soon as the previous poll has written it, but commits stay in order.
    """
    pending: deque[Transaction] = deque()

    def commit_oldest() -> None:
        pending[0].commit()
        pending.popleft()
        if pending:
            pending[0].before = store.current()

    with StagingArea(store.spark) as staging, releasing_checkpoints():
        base_version = store.current()
        try:
            for poll in _stage_polls(
                base_version, snapshots, empty_polls, staging, policy, zone
            ):
                pending.append(
                    change := Transaction(pending[-1] if pending else base_version)
                )
                if change.before is base_version:
                    register_authorities(change, poll.decoded)
                _start_poll_writes(change, poll, zone)
                if len(pending) == _MAX_POLLS_IN_FLIGHT:
                    commit_oldest()
            while pending:
                commit_oldest()
        finally:
            wait([write for change in pending for write in change.writes.values()])


def catch_up(
    store: Store,
    snapshots: DataFrame,
    policy: NullPolicy = NullPolicy.PARITY,
    zone: str = "UTC",
) -> None:
    """Produce the same tables as `run_polls`, but write them only once for the whole backlog."""
    with StagingArea(
        store.spark
    ) as staging, releasing_checkpoints(), store.change() as change:
        pending_snapshots = _find_pending_snapshots(change, snapshots, refreshing=True)
        entities = staging.keep(explode_entities(decode_feed(pending_snapshots)))
        if not (touched := _find_affected_partitions(change, entities, lit(1))[1]):
            return
        decoded = first_row_per_snapshot(entities)
        state = PolledEntityState(entities, policy)
        tasks = (
            partial(
                _refresh_etas_across_turns,
                change,
                state,
                _get_authority_clocks(decoded, zone),
                touched,
                zone,
            ),
            partial(_merge_state, change, state, touched, by_poll=True),
            partial(register_authorities, change, decoded),
            partial(_record_progress, change, decoded, refreshed=True),
        )
        run_concurrently(store.spark, tasks)


def ingest_snapshots(
    store: Store, snapshots: DataFrame, policy: NullPolicy = NullPolicy.PARITY
) -> StoreVersion:
    """Upsert snapshots into the entity state in receipt order, without refreshing arrivals.

    Old and new snapshots may be mixed in any order, and can still be applied as polls afterwards.
    Returns the committed version.
    """
    with StagingArea(store.spark) as staging, store.change() as change:
        pending_snapshots = _find_pending_snapshots(change, snapshots, refreshing=False)
        entities = staging.keep(explode_entities(decode_feed(pending_snapshots)))
        if touched := _find_affected_partitions(change, entities, lit(1))[1]:
            _merge_state(
                change,
                PolledEntityState(entities, policy, False),
                touched,
                by_poll=False,
            )
            register_authorities(change, decoded := first_row_per_snapshot(entities))
            _record_progress(change, decoded, refreshed=False)
    return change


def record_fetches(store: Store, snapshots: DataFrame) -> None:
    """Log snapshots without merging their entities. They can still be ingested or polled."""
    with store.change() as change:
        if any(map(change.has_files, _SNAPSHOT_LOG_TABLES)):
            fetch_keys = snapshots.select(*_POLL_SNAPSHOT_KEY, "fetched_at")
            unlogged = _with_logged_flag(
                change, fetch_keys.distinct(), fetch_keys
            ).filter("NOT is_logged")
            snapshots = filter_by_keys(
                snapshots,
                materialize(unlogged.select(*_POLL_SNAPSHOT_KEY)),
                _POLL_SNAPSHOT_KEY,
            )
        _log_snapshots(change, materialize(decode_feed(snapshots, with_entities=False)))


def merge_entities(
    change: Transaction,
    entities: DataFrame,
    policy: NullPolicy = NullPolicy.PARITY,
    tables: Collection[str] = tuple(STATE_TABLES),
) -> None:
    """Upsert decoded entities that are not tied to a poll into state tables, in receipt order."""
    if any(map(change.before.has_files, STATE_TABLES)):
        state = PolledEntityState(
            entities.withColumn("poll_at", timestamp_literal(None)),
            policy,
            by_poll=False,
        )
        touched = _find_affected_partitions(change.before, entities, lit(1))[1]
        _merge_state(
            change,
            state,
            {n: touched[n] for n in tables if n in touched},
            by_poll=False,
        )
        return

    def build_initial_table(name: str) -> DataFrame:
        rows = _with_store_version(change, EntityState(entities, policy), name)
        return rows.withColumn("poll_at", timestamp_literal(None))

    for name in tables:
        change.replace(name, partial(build_initial_table, name))


def register_authorities(change: Transaction, snapshots: DataFrame) -> None:
    """Add any unregistered authorities in `snapshots` to the registry."""
    registered = change["rt_authorities"]
    new_authorities = fetches.find_new_authorities(
        snapshots.filter("fetch_id IS NOT NULL"), registered
    )
    change.replace("rt_authorities", registered.unionByName(new_authorities))


def _log_snapshots(change: Transaction, decoded: DataFrame) -> None:
    """Log successfully decoded snapshots and quarantine the failed ones."""
    change.append("feed_fetches", partial(fetches.fetch_log, decoded))
    change.append("rejected_snapshots", partial(fetches.failed_snapshots, decoded))


def _record_progress(change: Transaction, decoded: DataFrame, refreshed: bool) -> None:
    _log_snapshots(change, decoded.filter("NOT is_logged"))
    change.append(_PROGRESS_TABLE, decoded.withColumn("refreshed", lit(refreshed)))


def _with_store_version(
    change: Transaction, fresh: TableProvider, name: str
) -> DataFrame:
    return fresh[name].withColumn("store_version", lit(change.number))


def _merge_state(
    change: Transaction,
    fresh: TableProvider,
    touched: AffectedPartitions,
    by_poll: bool,
) -> None:
    def merge_table(name: str) -> DataFrame:
        required_tables = {name, get_version_source_table(name)}
        stored = {
            table: change.before.read(table, touched[name]) for table in required_tables
        }
        incoming = {
            table: _with_store_version(change, fresh, table)
            for table in required_tables
        }
        return upsert_entities(stored, incoming, name, by_poll)

    for name in touched.keys() & STATE_TABLES:
        change.replace(name, partial(merge_table, name), touched[name])


def _stage_polls(
    version: StoreVersion,
    snapshots: DataFrame,
    empty_polls: DataFrame | None,
    staging: StagingArea,
    policy: NullPolicy,
    zone: str,
) -> Iterator[_PollBatch]:
    """Yield pending polls in order. Decoding and flattening are stateless, so they run in bulk."""
    turn = col("turn")
    rows = explode_entities(
        decode_feed(_find_pending_snapshots(version, snapshots, True, empty_polls))
    )
    entities_by_turn = staging.split(rows, turn)
    if not entities_by_turn.values:
        return
    all_entities = entities_by_turn.whole()
    state = PolledEntityState(backlog.nest_turn_in_authority(all_entities), policy)
    tasks = [
        partial(_find_affected_partitions, version, all_entities, turn),
        partial(
            staging.split,
            _get_authority_clocks(first_row_per_snapshot(all_entities), zone),
            turn,
        ),
        *(
            lambda name=name: staging.split(
                backlog.unnest_turn_from_authority(state[name]), turn
            )
            for name in STATE_TABLES
        ),
    ]
    touched, clocks, *flattened = run_concurrently(version.store.spark, tasks)

    for turn_id in sorted(entities_by_turn.values, key=int):
        tables = {
            name: partitions[turn_id].drop("turn")
            for name, partitions in zip(STATE_TABLES, flattened)
        }
        decoded = first_row_per_snapshot(entities_by_turn[turn_id])
        yield _PollBatch(decoded, tables, clocks[turn_id], touched[int(turn_id)])


def _start_poll_writes(change: Transaction, poll: _PollBatch, zone: str) -> None:
    """Start one poll's writes. Arrivals of authorities absent from `poll.clocks` are unchanged."""
    partitions = poll.touched[LIVE_ETA.name]

    def compute_etas() -> DataFrame:
        state = {name: change.read(name, partitions) for name in eta.ETA_INPUT_TABLES}
        state["trip_updates"] = eta.filter_authority(state["trip_updates"], poll.clocks)
        return materialize(eta.live_eta(state, change, zone, keep_unnamed=True))

    def refresh_arrivals() -> DataFrame:
        refresh_times = poll.clocks.selectExpr("authority", "as_of AS refreshed_at")
        incoming = skew_safe_lookup(
            eta.filter_resolved_stops(etas_future.result()),
            refresh_times,
            ["authority"],
        )
        merged = eta.merge_live_eta(
            change.before.read(LIVE_ETA.name, partitions), incoming
        )
        return eta.prune_live_eta(merged, poll.clocks)

    def find_new_unresolved_stops() -> DataFrame:
        return exclude_quarantined(
            change.before,
            UNNAMED_TABLE,
            eta.filter_unresolved_stops(etas_future.result()),
        )

    _merge_state(change, poll.tables, poll.touched, by_poll=True)
    _record_progress(change, poll.decoded, refreshed=True)
    etas_future = submit_in_background(change.store.spark, compute_etas)
    change.replace(LIVE_ETA.name, refresh_arrivals, partitions)
    change.append(UNNAMED_TABLE, find_new_unresolved_stops)


def _refresh_etas_across_turns(
    change: Transaction,
    fresh: PolledEntityState,
    polls: DataFrame,
    touched: AffectedPartitions,
    zone: str,
) -> None:
    """Write the net result of refreshing ETAs after each poll, starting from the stored state.

    Most predictions are replaced or pruned by a later poll, so only the remaining ones are enriched.
    """
    base_version = change.before
    polls = materialize(polls)
    partitions = touched[LIVE_ETA.name]
    stored = {
        name: base_version.read(name, partitions)
        for name in (*eta.ETA_INPUT_TABLES, LIVE_ETA.name)
    }
    state = backlog.build_state_by_turn(stored, fresh.entities, polls, fresh.policy)
    prediction_inputs = backlog.select_prediction_inputs(state, polls)
    base_etas = materialize(
        eta.compute_base_etas(
            prediction_inputs, base_version, zone, *backlog.CLOCK_COLUMNS
        )
    )

    stored_etas = stored[LIVE_ETA.name].withColumn("turn", lit(0))
    merged = materialize(
        backlog.merge_etas_across_turns(
            stored_etas, eta.filter_resolved_stops(base_etas), polls
        )
    )
    refreshed = backlog.nest_turn_in_authority(merged.filter("turn > 0"))
    updates = materialize(
        state["trip_updates"].join(
            disable_broadcast(refreshed), list(ENTITY_KEY), "left_semi"
        )
    )
    enrichment_state = backlog.build_state_for_updates(
        stored, fresh.entities, updates, fresh.policy
    )
    enriched = backlog.unnest_turn_from_authority(
        eta.enrich_etas(refreshed, enrichment_state, base_version, "refreshed_at")
    )
    change.replace(
        LIVE_ETA.name, merged.filter("turn = 0").unionByName(enriched), partitions
    )
    unresolved = backlog.unnest_turn_from_authority(
        eta.filter_unresolved_stops(base_etas)
    )
    first_seen = top_n_per_key(
        unresolved, QUARANTINE_TABLES[UNNAMED_TABLE].key, ["turn"], count=1
    )
    append_to_quarantine(change, UNNAMED_TABLE, first_seen)


def _find_affected_partitions(
    version: StoreVersion, entities: DataFrame, turn: Column
) -> Mapping[int, AffectedPartitions]:
    """Return the affected partitions per turn. A turn without rows maps to an empty dict."""
    update_flags = (
        bool_or(rule.counts()).alias(name) for name, rule in STATE_TABLE_RULES.items()
    )
    grouped = entities.groupBy(
        turn.alias("turn"), version.part(LIVE_ETA.name).alias("bucket")
    )
    touched: dict[int, dict] = defaultdict(dict)
    for row in grouped.agg(*update_flags).collect():
        for name in (LIVE_ETA.name, *(name for name in STATE_TABLE_RULES if row[name])):
            touched[row.turn].setdefault(name, set()).add(row.bucket)
    return touched


def _find_pending_snapshots(
    version: StoreVersion,
    snapshots: DataFrame,
    refreshing: bool,
    empty_polls: DataFrame | None = None,
) -> DataFrame:
    """Return the unprocessed snapshots, with `is_logged`, `clock` and `turn` columns added.

    `clock` is the as-of time: the poll's own timestamp, or that of a later poll that was already
    applied. `turn` numbers each authority's distinct `clock` values from 1. Each row of
    `empty_polls` becomes a snapshot without a fetch, so there is nothing to log for it.
    """
    poll_keys = snapshots.select(*_POLL_SNAPSHOT_KEY, "fetched_at")
    poll_keys = (
        poll_keys if empty_polls is None else union_all([poll_keys, empty_polls])
    )
    pending = poll_keys.distinct().withColumn("clock", col("poll_at"))
    if version.has_files(_PROGRESS_TABLE):
        (min_day,) = poll_keys.agg(F.min(version.part(_PROGRESS_TABLE))).first()
        partitions = {
            day for day in version.parts(_PROGRESS_TABLE) if min_day and day >= min_day
        }
        applied = version.read(_PROGRESS_TABLE, partitions).filter(
            "refreshed" if refreshing else "true"
        )
        join_key = struct(*_POLL_SNAPSHOT_KEY)
        pending = skew_safe_lookup(
            pending,
            applied.select(join_key.alias("done")),
            join_key == col("done"),
            "left_anti",
        )
        latest_polls = applied.groupBy("authority").agg(
            F.max("poll_at").alias("latest")
        )
        pending = skew_safe_lookup(pending, latest_polls, ["authority"]).withColumn(
            "clock", greatest("clock", "latest")
        )

    turn = row_number().over(Window.partitionBy("authority").orderBy("clock"))
    turns = pending.select("authority", "clock").distinct().withColumn("turn", turn)
    pending = materialize(
        _with_logged_flag(
            version, skew_safe_lookup(pending, turns, ["authority", "clock"]), poll_keys
        )
    )
    pending_snapshots = filter_by_keys(
        snapshots, pending.drop("fetched_at"), _POLL_SNAPSHOT_KEY
    )
    if empty_polls is None:
        return pending_snapshots
    return union_all(
        [
            pending_snapshots,
            pending.filter("fetch_id IS NULL").withColumn("is_logged", lit(True)),
        ]
    )


def _with_logged_flag(
    version: StoreVersion, rows: DataFrame, partition_source: DataFrame
) -> DataFrame:
    """Add an `is_logged` column, reading only log partitions for the days in `partition_source`."""
    if not any(map(version.has_files, _SNAPSHOT_LOG_TABLES)):
        return rows.withColumn("is_logged", lit(False))
    logs = (
        version.read(name, version.parts_shared_with(name, partition_source))
        for name in _SNAPSHOT_LOG_TABLES
    )
    logged = union_all(logs).selectExpr(*SNAPSHOT_KEY, "true AS is_logged")
    return skew_safe_lookup(rows, logged, SNAPSHOT_KEY).fillna({"is_logged": False})


def _get_authority_clocks(decoded: DataFrame, zone: str) -> DataFrame:
    as_of = convert_timezone(lit("UTC"), lit(zone), "clock").alias("as_of")
    return decoded.select("authority", "turn", as_of).distinct()
