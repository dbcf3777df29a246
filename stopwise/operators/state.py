"""Compute the latest state of vehicles, trip updates and alerts, and upsert new entities into it.

The last received row for an entity takes precedence, even if its feed timestamp is older. It
overwrites every column and child list, except that an empty list of carriages or stop updates
leaves the previous list in place. Entities are never removed from the state automatically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    desc,
    lit,
    size,
    struct,
)

from stopwise.functions.fields import NullPolicy
from stopwise.operators import entities as flat
from stopwise.operators.entities import (
    ALERT,
    TRIP_UPDATE,
    VEHICLE,
    is_kind,
    select_entities_of_kind,
)
from stopwise.operators.keyed import latest_per_key, union_all
from stopwise.schemas import ENTITY_KEY, STATE_TABLES, TableProvider


@dataclass(frozen=True)
class StateTableRule:
    """Rule for deriving a state table from entity rows. Skips rows whose `needs` list is empty."""

    kind: str
    flatten: Callable[[DataFrame, NullPolicy], DataFrame]
    needs: str | None = None

    def counts(self) -> Column:
        """Return a predicate that is true for entity rows that update the table."""
        has_required_list = (
            size(f"{self.kind}.{self.needs}") > 0 if self.needs else True
        )
        return is_kind(self.kind) & has_required_list

    def counting_rows(self, entities: DataFrame, *extra_columns: str) -> DataFrame:
        rows = select_entities_of_kind(entities, self.kind, *extra_columns)
        return rows.filter(f"size({self.needs}) > 0") if self.needs else rows


ENTITY_TABLES = {
    VEHICLE: "vehicle_positions",
    TRIP_UPDATE: "trip_updates",
    ALERT: "alerts",
}

# Reference each list through one nested field so that checking its size does not read the others.
STATE_TABLE_RULES = {
    "vehicle_positions": StateTableRule(VEHICLE, flat.flatten_vehicle_positions),
    "vehicle_carriage_details": StateTableRule(
        VEHICLE, flat.explode_carriages, "multi_carriage_details.id"
    ),
    "trip_updates": StateTableRule(TRIP_UPDATE, flat.flatten_trip_updates),
    "stop_time_updates": StateTableRule(
        TRIP_UPDATE, flat.explode_stop_time_updates, "stop_time_update.stop_id"
    ),
    "alerts": StateTableRule(ALERT, flat.flatten_alerts),
    "alert_active_periods": StateTableRule(
        ALERT, lambda rows, _: flat.explode_active_periods(rows)
    ),
    "alert_informed_entities": StateTableRule(ALERT, flat.explode_informed_entities),
    "alert_translations": StateTableRule(
        ALERT, lambda rows, _: flat.explode_translations(rows)
    ),
}


@dataclass(frozen=True)
class EntityState:
    """Latest state derived from entity history, indexed by table name: `state["trip_updates"]`.

    With `departures=False`, stop updates include only arrivals, which halves the data read.
    """

    entities: DataFrame
    policy: NullPolicy = NullPolicy.PARITY
    departures: bool = True

    def __getitem__(self, name: str) -> DataFrame:
        rule = STATE_TABLE_RULES[name]
        rows = latest_per_key(rule.counting_rows(self.entities), ENTITY_KEY, "receipt")
        if name == "stop_time_updates" and not self.departures:
            rows = flat.drop_departures(rows)
        return rule.flatten(rows, self.policy).selectExpr(
            *STATE_TABLES[name].columns, "receipt"
        )


@dataclass(frozen=True)
class PolledEntityState:
    """Variant of `EntityState` that preserves the `poll_at` column of its input rows.

    With `by_poll`, the latest poll takes precedence regardless of receipt order.
    """

    entities: DataFrame
    policy: NullPolicy = NullPolicy.PARITY
    by_poll: bool = True

    def __getitem__(self, name: str) -> DataFrame:
        rule = STATE_TABLE_RULES[name]
        rows = rule.counting_rows(self.entities, "poll_at")
        latest = latest_per_key(rows, ENTITY_KEY, *_get_version_order(self.by_poll))
        # Nest `poll_at` in `receipt`, the only metadata column the flatten functions pass through.
        with_nested_poll = latest.withColumn("receipt", struct("receipt.*", "poll_at"))
        return rule.flatten(with_nested_poll, self.policy).selectExpr(
            *STATE_TABLES[name].columns,
            "struct(receipt.fetched_at, receipt.fetch_id, receipt.entity_pos) AS receipt",
            "receipt.poll_at",
        )


def _get_version_order(by_poll: bool) -> tuple[str, ...]:
    return ("poll_at", "receipt") if by_poll else ("receipt",)


def get_version_source_table(name: str) -> str:
    """Return the table that records when an entity's rows in table `name` were last updated.

    This is the table itself, except for alert child tables, which use the parent table because an
    empty list is a valid update but produces no rows.
    """
    rule = STATE_TABLE_RULES[name]
    return name if rule.needs else ENTITY_TABLES[rule.kind]


def upsert_entities(
    stored: TableProvider, incoming: TableProvider, name: str, by_poll: bool
) -> DataFrame:
    """Upsert the `incoming` state into a stored state table and return the result.

    Keeps each entity's rows with the latest receipt, or from the latest poll if `by_poll` is set.
    Incoming rows win ties. The merge is idempotent and independent of input order.
    """
    # The parent alert row is ranked as a placeholder for an empty list, then dropped for null keys.
    parent_tables = (
        []
        if get_version_source_table(name) == name
        else [get_version_source_table(name)]
    )
    rows = union_all(
        table.withColumn("is_fresh", lit(state is incoming))
        for state in (stored, incoming)
        for table in (
            state[name],
            *(
                state[n].select(*ENTITY_KEY, *_get_version_order(True))
                for n in parent_tables
            ),
        )
    )
    newest_first = map(desc, (*_get_version_order(by_poll), "is_fresh"))
    rank = F.rank().over(Window.partitionBy(*ENTITY_KEY).orderBy(*newest_first))
    latest = rows.withColumn("rank", rank).filter("rank = 1")
    return latest.dropna(subset=list(STATE_TABLES[name].key)).selectExpr(
        *STATE_TABLES[name].stored_columns
    )


def summarize_state(stored: TableProvider, version: int) -> DataFrame:
    """Count rows, distinct entities and rows written by `version` per authority and state table."""
    rows = union_all(
        stored[name].selectExpr(*ENTITY_KEY, f"'{name}' AS table_name", "store_version")
        for name in STATE_TABLES
    )
    return rows.groupBy("authority", "table_name").agg(
        count("*").alias("row_count"),
        countDistinct("entity_id").alias("entities"),
        count_if(col("store_version") == version).alias("rows_written"),
    )
