"""Queries that load and audit GTFS schedule feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, to_json

from stopwise.analytics.service import trip_summary
from stopwise.operators import deliveries, records
from stopwise.operators.keyed import union_all
from stopwise.plans import editions, schedule, setup
from stopwise.queries import period
from stopwise.queries.stores import select_declared_columns, create_store_from_dataset
from stopwise.schemas import TIMETABLE_TABLES
from stopwise.scratch import create_temp_dir
from stopwise.session import run_concurrently
from stopwise.sinks.tables import append_rows, upsert_rows
from stopwise.sources import archives
from stopwise.sources.dataset import Dataset
from stopwise.store import Store
from stopwise.streaming.batches import replay_in_batches
from stopwise.streaming.feeds import follow_archives


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, copy the timetable into it and return row counts for its twenty tables."""
    return setup.create_store(
        Store(spark, create_temp_dir(spark)), Dataset(spark, data_dir)
    )


def schedule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all feed archives into the timetable and return a load summary per table."""
    data = Dataset(spark, data_dir)
    return schedule.load_schedule(
        create_store_from_dataset(data), data["schedule_archives"]
    ).summary()


def schedule_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed archives as a stream, with restarts, and summarise each resulting trip."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    replay_in_batches(
        data["schedule_archives"], col("feed_seq"), partial(follow_archives, store)
    )
    return trip_summary(store.current())


def list_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the text files in each archive."""
    return archives.list_feed_files(Dataset(spark, data_dir)["schedule_archives"])


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV records from all archives, keeping values as strings."""
    return archives.read_feed_files(Dataset(spark, data_dir)["schedule_archives"]).drop(
        "agency_id"
    )


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each file of the extracted feeds."""
    record_keys_df = Dataset(spark, data_dir)["feed_records"].select(
        "feed_seq", "file_name", "row_pos"
    )
    return deliveries.count_records_per_file(record_keys_df.distinct())


def schedule_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive audit log and return it with per-file record counts as JSON."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    schedule.log_archives(store, data["schedule_archives"])
    fetch_log_df = store["gtfs_fetches"].withColumnRenamed("file", "archive_name")
    return fetch_log_df.withColumn("row_counts", to_json("row_counts"))


def primary_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archive's first agency matches the one configured for its feed."""
    return deliveries.get_primary_agency(Dataset(spark, data_dir)["schedule_archives"])


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder each feed record's values to match the schema of its target table."""
    return records.align_columns(Dataset(spark, data_dir)["feed_records"])


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed records with a missing required value or a type error."""
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    schedule.quarantine_type_errors(store, data["feed_records"])
    return store["rejected_records"].drop("parent_table")


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed records that reference a missing agency, route, trip or stop."""
    data = Dataset(spark, data_dir)
    child_tables = [name for name, table in TIMETABLE_TABLES.items() if table.links]
    store = create_store_from_dataset(data)
    schedule.quarantine_records(store, data["feed_records"], child_tables)
    return (
        store["rejected_records"]
        .filter(col("reason") == records.ORPHAN)
        .selectExpr(
            "feed_seq",
            "table_name",
            "row_pos",
            "parent_table",
            "raw_value AS missing_id",
        )
    )


def feed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts and updates that each extracted feed would apply to the timetable."""
    data = Dataset(spark, data_dir)
    return deliveries.build_feed_change_report(
        records.validate_records(data["feed_records"], data), data
    )


def feed_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop, route and trip IDs used by more than one agency."""
    data = Dataset(spark, data_dir)
    return deliveries.find_feed_key_collisions(data["feed_records"], data)


def _load_timetable_table(
    spark: SparkSession, data_dir: str, table: str, reload_shapes: bool = False
) -> DataFrame:
    data = Dataset(spark, data_dir)
    store = create_store_from_dataset(data)
    schedule.load_records(store, data["feed_records"], [table], reload_shapes)
    return select_declared_columns(store, table, "feed_seq")


def load_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `agency` and return the table."""
    return _load_timetable_table(spark, data_dir, "agency")


def load_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `stops` and return the table."""
    return _load_timetable_table(spark, data_dir, "stops")


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `routes` and return the table."""
    return _load_timetable_table(spark, data_dir, "routes")


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `calendar` (weekly service patterns) and return the table."""
    return _load_timetable_table(spark, data_dir, "calendar")


def load_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `calendar_dates` (service exceptions) and return the table."""
    return _load_timetable_table(spark, data_dir, "calendar_dates")


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `trips` and return the table."""
    return _load_timetable_table(spark, data_dir, "trips")


def load_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `stop_times` and return the table."""
    return _load_timetable_table(spark, data_dir, "stop_times")


def load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted feeds into `shapes` point by point and return the table."""
    return _load_timetable_table(spark, data_dir, "shapes")


def replace_agency_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all shape points of each agency that supplied new ones and return `shapes`."""
    return _load_timetable_table(spark, data_dir, "shapes", reload_shapes=True)


def bulk_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid records to two copies of the timetable, one by append and one by upsert.

    Returns the row count reported by each write, along with the table's counts before and after.
    """
    data = Dataset(spark, data_dir)
    validated_tables = records.validate_records(data["feed_records"], data)

    def write_and_summarize(mode: str) -> DataFrame:
        def write_table(name: str) -> int:
            valid_df = records.filter_valid_records(validated_tables[name]).distinct()
            if mode == "append":
                return append_rows(change, name, valid_df)
            return upsert_rows(change, name, valid_df, "feed_seq", "row_pos")

        with create_store_from_dataset(data).change() as change:
            write_counts = run_concurrently(
                spark, (partial(write_table, name) for name in TIMETABLE_TABLES)
            )
        rows_sent = map_from_arrays(lit(list(TIMETABLE_TABLES)), lit(write_counts))[
            col("table_name")
        ]
        flagged_dfs = (
            version[name].selectExpr(f"'{name}' AS table_name", f"true AS rows_{stage}")
            for name in TIMETABLE_TABLES
            for stage, version in (("before", change.before), ("after", change))
        )
        return setup.count_flags_by_table(spark, TIMETABLE_TABLES, flagged_dfs).select(
            "table_name",
            lit(mode).alias("mode"),
            "rows_before",
            rows_sent.cast("long").alias("rows_sent"),
            "rows_after",
        )

    return union_all(
        run_concurrently(
            spark,
            (partial(write_and_summarize, mode) for mode in ("replace", "append")),
        )
    )


def timetable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every timetable row across the extracted feeds."""
    data = Dataset(spark, data_dir)
    history = editions.record_timetable_history(
        create_store_from_dataset(data), data["feed_records"]
    )
    return editions.list_timetable_versions(history)


def retire_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete services that do not run after today and count the deleted rows per ID."""
    return editions.retire_timetable(
        create_store_from_dataset(Dataset(spark, data_dir)), period.TOMORROW
    )


def export_schedule_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one schedule zip per agency and return record and cell counts for its files."""
    return editions.export_schedule_feeds(
        create_store_from_dataset(Dataset(spark, data_dir)), create_temp_dir(spark)
    )
