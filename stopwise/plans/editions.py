"""Jobs that record timetable history, delete expired services and export the timetable."""

from __future__ import annotations

from datetime import date
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from stopwise.files import Location
from stopwise.operators import editions
from stopwise.operators.keyed import skew_safe_lookup, union_all
from stopwise.operators.records import (
    filter_valid_records,
    validate_records,
    rejected_records,
)
from stopwise.plans.setup import append_to_quarantine
from stopwise.schemas import TIMETABLE_TABLES
from stopwise.sinks.archives import write_archives
from stopwise.sources.archives import TIMETABLE_FILES, stream_feed_files
from stopwise.store import Store, StoreVersion


def record_timetable_history(store: Store, records: DataFrame) -> StoreVersion:
    """Write `<table>_versions` for each timetable table and quarantine invalid records.

    The history starts from the stored timetable, which is not modified, and applies all unpacked
    deliveries in `records`. Any existing history is overwritten. Returns the committed version.
    """
    with store.change() as change:
        validated = validate_records(records, change.before)

        def build_versions(name: str) -> DataFrame:
            table_records = records.filter(col("file_name") == f"{name}.txt")
            fetch_times = table_records.select(
                "feed_seq", "row_pos", "fetched_at"
            ).distinct()
            valid_records = skew_safe_lookup(
                filter_valid_records(validated[name]),
                fetch_times,
                ["feed_seq", "row_pos"],
            )
            return editions.build_row_versions(
                change.before[name], valid_records, TIMETABLE_TABLES[name]
            )

        for name in TIMETABLE_TABLES:
            change.replace(f"{name}_versions", partial(build_versions, name))
        append_to_quarantine(change, "rejected_records", rejected_records(validated))
    return change


def read_timetable_as_of(history: StoreVersion, feed_seq: int) -> dict[str, DataFrame]:
    """Return the eight timetable tables as of delivery `feed_seq`, inclusive."""
    return {
        name: editions.get_rows_as_of(history[f"{name}_versions"], table, feed_seq)
        for name, table in TIMETABLE_TABLES.items()
    }


def list_timetable_versions(history: StoreVersion) -> DataFrame:
    """Return the validity interval and changed columns of each timetable row version."""
    return union_all(
        editions.build_version_log(history[f"{name}_versions"], table)
        for name, table in TIMETABLE_TABLES.items()
    )


def retire_timetable(store: Store, since: date) -> DataFrame:
    """Delete services that do not run on or after `since`, along with rows used only by them.

    Loads never delete, so without this job the timetable keeps every trip that has ever run.
    Returns the number of deleted rows per table and id.
    """
    reports = []
    with store.change() as change:
        for name, retired_keys in editions.find_retired_keys(
            change.before, since
        ).items():
            rows, key_columns = change.before[name], editions.RETIREMENT_KEYS[name]
            change.replace(
                name, skew_safe_lookup(rows, retired_keys, key_columns, "left_anti")
            )
            deleted_counts = (
                skew_safe_lookup(rows, retired_keys, key_columns, "left_semi")
                .groupBy(*key_columns)
                .count()
            )
            reports.append(
                deleted_counts.selectExpr(
                    f"'{name}' table_name", f"{key_columns[0]} removed_id", "*"
                )
            )
    return union_all(reports).selectExpr(
        "table_name", "removed_id", "agency_id", "count AS rows_deleted"
    )


def export_schedule_feeds(store: Store, folder: str | PathLike | Location) -> DataFrame:
    """Export one self-contained zip archive per agency to a new folder.

    Reads the archives back and returns the record and non-empty cell counts per agency and file.
    """
    target = Location(store.spark, folder)
    written = write_archives(
        editions.split_timetable_by_agency(store.current()), target
    )

    archives = written.selectExpr(
        "xxhash64(feed) AS feed_seq", "feed AS agency_id", "archive_name"
    )
    files = archives.withColumn("file_name", explode(lit(list(TIMETABLE_FILES))))
    counts = (
        stream_feed_files(files, str(target))
        .groupBy("agency_id", "file_name")
        .agg(
            expr("count(*) records"),
            expr("sum(size(array_remove(cells, ''))) filled_cells"),
        )
    )
    return (
        files.join(counts, ["agency_id", "file_name"], "left")
        .fillna(0)
        .select("agency_id", "file_name", "records", "filled_cells")
    )
