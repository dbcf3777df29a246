"""The schedule job: merge GTFS deliveries into the timetable tables of a store."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stopwise.operators import deliveries
from stopwise.operators.keyed import (
    skew_safe_lookup,
    adaptive_upsert_by_key,
    filter_by_keys,
)
from stopwise.operators.records import (
    filter_valid_records,
    validate_records,
    rejected_records,
    build_typed_records,
)
from stopwise.plans.setup import count_flags_by_table, append_to_quarantine
from stopwise.schemas import TIMETABLE_TABLES
from stopwise.scratch import StagingArea, materialize, materialize_all
from stopwise.session import run_concurrently
from stopwise.sources.archives import (
    TIMETABLE_FILES,
    select_file_listings,
    parse_csv_records,
    unpack_archives,
)
from stopwise.store import Transaction, Store, StoreVersion


@dataclass(frozen=True)
class LoadResult:
    """The store versions before and after a completed load, and its validated records by table."""

    before: StoreVersion
    after: StoreVersion
    checked: Mapping[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return the read, rejected, inserted, replaced and total row counts per loaded table."""
        flag_dfs = []
        for name, records in self.checked.items():
            table_name_expr = f"'{name}' AS table_name"
            written_expr = f"store_version = {self.after.number} AS written"
            flag_dfs += [
                self.before[name].selectExpr(table_name_expr, "true AS stored"),
                self.after[name].selectExpr(
                    table_name_expr, "true AS rows_total", written_expr
                ),
                records.selectExpr(
                    table_name_expr,
                    "true AS rows_read",
                    "faults IS NOT NULL AS rows_rejected",
                ),
            ]
        return count_flags_by_table(
            self.after.store.spark, self.checked, flag_dfs
        ).selectExpr(
            "table_name",
            "rows_read",
            "rows_rejected",
            "rows_total - stored AS rows_inserted",
            "written - (rows_total - stored) AS rows_replaced",
            "rows_total",
        )


def load_schedule(
    store: Store, archives: DataFrame, reload_shapes: bool = False
) -> LoadResult:
    """Unpack zipped deliveries, upsert valid records by key and quarantine invalid ones.

    The eight tables, the quarantine and the audit log are committed together with the list of
    loaded archives, which later runs skip. The job is therefore safe to retry after any failure.

    Rows missing from a delivery are retained. With `reload_shapes`, however, all stored shapes are
    replaced for any agency that delivers shapes.
    """
    with StagingArea(store.spark) as staging, store.change() as change:
        new_archives = _filter_new_archives(change, "loaded_archives", archives)
        unpacked = staging.keep(unpack_archives(new_archives, TIMETABLE_FILES))
        change.append("loaded_archives", select_file_listings(unpacked))
        _append_fetch_log(change, unpacked)
        validated = validate_records(parse_csv_records(unpacked), change.before)
        _merge_validated_records(change, validated, reload_shapes)
    return LoadResult(change.before, change, validated)


def load_records(
    store: Store,
    records: DataFrame,
    tables: Collection[str] = tuple(TIMETABLE_TABLES),
    reload_shapes: bool = False,
) -> LoadResult:
    """Upsert already unpacked records into `tables`, using the same rules as `load_schedule`."""
    with store.change() as change:
        validated = validate_records(records, change.before, tables)
        _merge_validated_records(change, validated, reload_shapes)
    return LoadResult(change.before, change, validated)


def quarantine_type_errors(store: Store, records: DataFrame) -> dict[str, DataFrame]:
    """Quarantine records that fail type validation and return the valid records by table.

    Nothing is merged, and foreign keys are not checked.
    """
    with StagingArea(store.spark) as staging:
        typed_records = materialize_all(
            build_typed_records(records, TIMETABLE_TABLES, staging)
        )
    with store.change() as change:
        append_to_quarantine(
            change, "rejected_records", rejected_records(typed_records)
        )
    return {name: filter_valid_records(rows) for name, rows in typed_records.items()}


def quarantine_records(
    store: Store, records: DataFrame, tables: Collection[str]
) -> None:
    """Quarantine the records that a load of `tables` would reject, without merging anything."""
    with store.change() as change:
        validated = validate_records(records, change.before, tables)
        append_to_quarantine(change, "rejected_records", rejected_records(validated))


def log_archives(store: Store, archives: DataFrame) -> None:
    """Add archives to the audit log without loading them. They can still be loaded afterwards."""
    with store.change() as change:
        unpacked = unpack_archives(
            _filter_new_archives(change, "gtfs_fetches", archives), TIMETABLE_FILES
        )
        _append_fetch_log(change, materialize(unpacked.drop("header", "text")))


def _filter_new_archives(
    version: StoreVersion, table: str, archives: DataFrame
) -> DataFrame:
    if not version.has_files(table):
        return archives
    new_keys = archives.select("feed_seq").subtract(version[table].select("feed_seq"))
    return filter_by_keys(archives, materialize(new_keys), ["feed_seq"])


def _append_fetch_log(change: Transaction, unpacked: DataFrame) -> None:
    entries = deliveries.build_schedule_fetch_log(unpacked)
    change.append(
        "gtfs_fetches", entries.join(change["gtfs_fetches"], "feed_seq", "left_anti")
    )


def _merge_validated_records(
    change: Transaction, validated: Mapping[str, DataFrame], reload_shapes: bool
) -> None:
    def merge_table(name: str) -> None:
        stored = change[name]
        valid_records = filter_valid_records(validated[name])
        if not (record_count := valid_records.count()):
            return
        if reload_shapes and name == "shapes":
            reloaded_agencies = valid_records.select("agency_id").distinct()
            stored = skew_safe_lookup(
                stored, reloaded_agencies, ["agency_id"], "left_anti"
            )
        incoming = valid_records.withColumn("store_version", lit(change.number))
        key_columns = TIMETABLE_TABLES[name].key
        change.replace(
            name,
            adaptive_upsert_by_key(
                stored, incoming, record_count, key_columns, "feed_seq", "row_pos"
            ),
        )

    def quarantine_rejected() -> None:
        append_to_quarantine(change, "rejected_records", rejected_records(validated))

    run_concurrently(
        change.store.spark,
        [quarantine_rejected, *(partial(merge_table, name) for name in validated)],
    )
