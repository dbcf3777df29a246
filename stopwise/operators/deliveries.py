"""Audit the contents of schedule deliveries and the changes they would make to the timetable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from stopwise.operators.keyed import union_all
from stopwise.operators.records import (
    filter_valid_records,
    map_cells_to_columns,
    conform_types,
)
from stopwise.schemas import TIMETABLE_TABLES, Table, TableProvider
from stopwise.scratch import materialize
from stopwise.sources.archives import (
    TIMETABLE_FILES,
    count_records,
    select_file_listings,
    parse_csv_records,
    unpack_archives,
)

# ID columns, by table, that loads and arrival lookups assume are unique across agencies.
GLOBAL_ID_COLUMNS = {"stops": "stop_id", "routes": "route_id", "trips": "trip_id"}


def count_records_per_file(records: DataFrame) -> DataFrame:
    """Count the records in each delivered file, before validation and deduplication."""
    return records.groupBy("feed_seq", "file_name").agg(count("*").alias("row_count"))


def build_schedule_fetch_log(unpacked: DataFrame) -> DataFrame:
    """Build one `gtfs_fetches` row per archive: whether it opened, and row counts per known file.

    A file that is present but empty or unreadable has a count of 0.
    """
    counts = (
        count_records(unpacked)
        .filter(col("file_name").isin(*TIMETABLE_FILES))
        .groupBy("feed_seq")
        .agg(
            map_from_entries(collect_list(struct("file_name", "row_count"))).alias(
                "counts"
            )
        )
    )
    present_files = array_intersect(
        lit(sorted(TIMETABLE_FILES)), col("files.file_name")
    )
    row_counts = transform(
        present_files, lambda name: coalesce(col("counts")[name], lit(0))
    )
    return (
        select_file_listings(unpacked)
        .join(counts, "feed_seq", "left")
        .select(
            "feed_seq",
            "authority",
            col("archive_name").alias("file"),
            "fetched_at",
            map_from_arrays(present_files, row_counts).alias("row_counts"),
            col("files").isNotNull().cast("int").alias("status"),
        )
    )


def get_primary_agency(archives: DataFrame) -> DataFrame:
    """Return the first agency of each readable archive, compared with its feed's configured one."""
    agency_files = unpack_archives(
        archives.select("feed_seq", "agency_id", "content"), ["agency.txt"]
    )
    unpacked = materialize(agency_files.filter("coalesce(row_pos, 0) = 0"))
    first_records = parse_csv_records(unpacked).filter("row_pos = 0")
    typed_records = conform_types(
        map_cells_to_columns(first_records, ["agency"]), TIMETABLE_TABLES["agency"]
    )
    primary_agencies = typed_records.selectExpr(
        "feed_seq", "agency_id AS primary_agency_id"
    )
    return (
        select_file_listings(unpacked)
        .filter(col("files").isNotNull())
        .join(primary_agencies, "feed_seq", "left")
        .select(
            "feed_seq",
            col("agency_id").alias("configured_agency_id"),
            "primary_agency_id",
            col("agency_id").eqNullSafe(col("primary_agency_id")).alias("agrees"),
        )
    )


def build_feed_change_report(
    validated: Mapping[str, DataFrame], stored: TableProvider
) -> DataFrame:
    """Count the changes that each delivery would make to each stored timetable table.

    Each record is added, changed, unchanged, superseded by a later record of the same file, or
    rejected. Deliveries are compared with the stored rows only, not with each other.
    """
    changes = union_all(
        _classify_changes(records, stored[name], TIMETABLE_TABLES[name])
        for name, records in validated.items()
    )
    return changes.groupBy("feed_seq", "table_name").agg(
        *(
            count_if(col("effect") == e).alias(e)
            for e in ("added", "changed", "unchanged")
        ),
        F.sum(greatest(col("accepted") - 1, lit(0))).alias("superseded"),
        F.sum("rejected").alias("rejected"),
    )


def _classify_changes(
    validated: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Count accepted and rejected records per delivery and key, and classify the last valid one."""
    row_struct_sql = f"struct({', '.join(f'`{name}`' for name in table.columns)})"
    incoming = (
        validated.selectExpr(
            "feed_seq",
            "row_pos",
            *table.key,
            f"if(faults IS NULL, {row_struct_sql}, NULL) new",
        )
        .distinct()
        .groupBy("feed_seq", *table.key)
        .agg(
            expr("max_by(new, if(new IS NULL, NULL, row_pos)) AS new"),
            expr("count(new) AS accepted"),
            expr("count_if(new IS NULL) AS rejected"),
        )
    )
    joined = incoming.join(
        stored.selectExpr(*table.key, f"{row_struct_sql} old"), list(table.key), "left"
    )
    return joined.selectExpr(
        "feed_seq",
        f"'{table.name}' AS table_name",
        "accepted",
        "rejected",
        """CASE WHEN accepted = 0 THEN NULL
                WHEN old IS NULL THEN 'added'
                WHEN old = new THEN 'unchanged'
                ELSE 'changed' END AS effect""",
    )


def find_feed_key_collisions(records: DataFrame, stored: TableProvider) -> DataFrame:
    """Find stop, route and trip IDs used by more than one agency in stored or incoming rows.

    Rows are deduplicated before aggregation, so `agency_ids` lists each agency at most once.
    """
    id_agency_dfs = []
    for name, id_column in GLOBAL_ID_COLUMNS.items():
        valid_df = filter_valid_records(
            conform_types(map_cells_to_columns(records, [name]), TIMETABLE_TABLES[name])
        )
        for df in (stored[name], valid_df):
            id_agency_dfs.append(
                df.selectExpr(
                    f"'{name}' AS table_name", f"{id_column} AS shared_id", "agency_id"
                )
            )
    return (
        union_all(id_agency_dfs)
        .filter(col("agency_id").isNotNull())
        .distinct()
        .groupBy("table_name", "shared_id")
        .agg(
            count("*").alias("agency_count"),
            sort_array(collect_list("agency_id")).alias("agency_ids"),
        )
        .filter("agency_count > 1")
    )
