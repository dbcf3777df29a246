"""Convert raw CSV records to typed timetable rows, and accept or reject each one.

The steps are `map_cells_to_columns`, `conform_types` and `check_foreign_keys`; `validate_records`
runs them all. A typed or validated record has `feed_seq`, `row_pos`, the table's typed columns and
`faults`, an array of validation errors that is null for a valid record.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from concurrent.futures import Future, wait
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from stopwise.functions.cells import cast_cell_sql
from stopwise.operators.keyed import skew_safe_lookup, union_all
from stopwise.schemas import STRING, TIMETABLE_TABLES, Table, TableProvider
from stopwise.scratch import StagingArea, materialize
from stopwise.session import submit_in_background

MISSING = "missing"
BAD_VALUE = "bad_value"
ORPHAN = "orphan"

# These GTFS files have no agency_id column, so they use the agency configured for the feed.
TABLES_WITH_CONFIGURED_AGENCY = ("stops", "trips", "shapes")

_MIN_FEED_SEQ = -(2**63)


def map_cells_to_columns(
    records: DataFrame, tables: Collection[str] = tuple(TIMETABLE_TABLES)
) -> DataFrame:
    """Map each record's cells to its table's columns by header name, for the given tables.

    `cell_<n>` is the raw text of the table's column at index n. Missing or empty cells become null,
    extra cells are dropped and nothing is trimmed. If a header name is duplicated, the last is used.
    """
    columns_by_table = {name: tuple(TIMETABLE_TABLES[name].columns) for name in tables}
    column_indexes = range(max(map(len, columns_by_table.values())))
    when_clauses = " ".join(
        f"WHEN '{name}.txt' THEN array{columns}"
        for name, columns in columns_by_table.items()
    )
    with_column_names = records.filter(
        col("file_name").isin([f"{name}.txt" for name in tables])
    ).selectExpr(
        "*",
        "reverse(header) AS reversed",
        f"CASE file_name {when_clauses} END AS names",
    )
    # A column missing from the header gets index size(header). The slice below ensures that this
    # index is out of bounds, so the cell is null.
    index_exprs = (
        f"size(header) - int(array_position(reversed, get(names, {n})))"
        for n in column_indexes
    )
    with_indexes = _select_with_barrier(
        with_column_names,
        "feed_seq",
        "substring_index(file_name, '.', 1) AS table_name",
        "row_pos",
        "agency_id",
        "if(size(cells) > size(header), slice(cells, 1, size(header)), cells) AS cells",
        f"array({', '.join(index_exprs)}) AS found",
    )
    value_exprs = (f"nullif(get(cells, found[{n}]), '')" for n in column_indexes)
    cell_exprs = (
        f"{inject_agency_sql(n, expr)} AS cell_{n}"
        for n, expr in enumerate(value_exprs)
    )
    return _select_with_barrier(
        with_indexes, "feed_seq", "table_name", "row_pos", *cell_exprs
    )


def inject_agency_sql(column_index: int, cell_expr: str) -> str:
    """Return SQL for the configured agency if a table needs it at this index, else `cell_expr`."""
    table_conditions = [
        f"table_name = '{name}'"
        for name in TABLES_WITH_CONFIGURED_AGENCY
        if list(TIMETABLE_TABLES[name].columns).index("agency_id") == column_index
    ]
    return (
        f"if({' OR '.join(table_conditions)}, agency_id, {cell_expr})"
        if table_conditions
        else cell_expr
    )


def align_columns(records: DataFrame) -> DataFrame:
    """Return the distinct timetable records, with their mapped cells in the `aligned` array."""
    mapped = map_cells_to_columns(records).distinct()
    column_count_cases = " ".join(
        f"WHEN '{name}' THEN {len(table.columns)}"
        for name, table in TIMETABLE_TABLES.items()
    )
    lineage_columns = mapped.columns[:3]
    cells_sql = ", ".join(mapped.columns[3:])
    return mapped.selectExpr(
        *lineage_columns,
        f"slice(array({cells_sql}), 1, CASE table_name {column_count_cases} END) aligned",
    )


def conform_types(mapped: DataFrame, table: Table) -> DataFrame:
    """Cast one table's mapped cells to its schema and record the first column that is invalid."""
    cells, cast_exprs, checks = [], [], []
    for index, (name, data_type) in enumerate(table.columns.items()):
        cell = f"cell_{index}"
        cells.append(cell)
        cast_exprs.append(f"{cast_cell_sql(cell, data_type)} AS `{name}`")
        if name in table.required:
            checks.append(f"WHEN {cell} IS NULL THEN {index}")
        if data_type != STRING:
            checks.append(f"WHEN {cell} IS NOT NULL AND `{name}` IS NULL THEN {index}")
    typed = _select_with_barrier(mapped, "feed_seq", "row_pos", *cells, *cast_exprs)

    raw_value = f"elt(failed + 1, {', '.join(cells)})"
    error = _error_struct_sql(
        column=f"array{tuple(table.columns)}[failed]",
        reason=f"if({raw_value} IS NULL, '{MISSING}', '{BAD_VALUE}')",
        value=raw_value,
    )
    return typed.selectExpr("*", f"CASE {' '.join(checks)} END AS failed").selectExpr(
        "feed_seq",
        "row_pos",
        *table.columns,
        f"if(failed IS NULL, NULL, array({error})) AS faults",
    )


def collect_parent_keys(
    existing: DataFrame, validated: DataFrame, table: Table
) -> DataFrame:
    """Return each parent table key with `known_since`, the first `feed_seq` that may reference it."""
    existing_keys = existing.select(*table.key, lit(_MIN_FEED_SEQ).alias("known_since"))
    incoming_keys = filter_valid_records(validated).select(
        *table.key, col("feed_seq").alias("known_since")
    )
    return (
        existing_keys.union(incoming_keys)
        .groupBy(*table.key)
        .agg(F.min("known_since").alias("known_since"))
    )


def check_foreign_keys(
    typed: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an error to each otherwise valid record for every foreign key with no matching parent.

    `parent_keys` maps each parent table to its `collect_parent_keys` result. A parent that first
    arrives in a later delivery does not match, so the result is independent of batching.
    """
    if not table.links:
        return typed
    joined, checks = typed, []
    for foreign_key in table.links:
        since_column = f"{foreign_key.parent}_since"
        keys = parent_keys[foreign_key.parent].withColumnRenamed(
            "known_since", since_column
        )
        joined = skew_safe_lookup(joined, keys, foreign_key.columns)
        fk_column = foreign_key.columns[0]
        error = _error_struct_sql(
            f"'{fk_column}'", f"'{ORPHAN}'", fk_column, parent=f"'{foreign_key.parent}'"
        )
        is_orphan = f"{fk_column} IS NOT NULL AND ({since_column} IS NULL OR {since_column} > feed_seq)"
        checks.append((is_orphan, f"CASE WHEN {is_orphan} THEN {error} END"))
    has_violation = " OR ".join(is_orphan for is_orphan, _ in checks)
    error_array = f"array_compact(array({', '.join(error for _, error in checks)}))"
    return joined.selectExpr(
        "feed_seq",
        "row_pos",
        *table.columns,
        f"coalesce(faults, CASE WHEN {has_violation} THEN {error_array} END) AS faults",
    )


def resolve_table_dependencies(tables: Collection[str]) -> list[str]:
    """Return the given tables and their transitive foreign key dependencies, parents first."""
    required = set(tables)
    for name in reversed(TIMETABLE_TABLES):
        if name in required:
            required.update(
                foreign_key.parent for foreign_key in TIMETABLE_TABLES[name].links
            )
    return [name for name in TIMETABLE_TABLES if name in required]


def build_typed_records(
    records: DataFrame, tables: Collection[str], staging: StagingArea
) -> dict[str, DataFrame]:
    """Return the typed records of each given table, scanning `records` only once."""
    mapped = map_cells_to_columns(records, tables)
    has_multiple_tables = len(tables) > 1
    mapped_by_table = (
        staging.split(mapped, col("table_name"))
        if has_multiple_tables
        else dict.fromkeys(tables, mapped)
    )
    return {
        name: conform_types(mapped_by_table[name], TIMETABLE_TABLES[name])
        for name in tables
    }


def validate_records(
    records: DataFrame,
    existing: TableProvider,
    tables: Collection[str] = tuple(TIMETABLE_TABLES),
) -> dict[str, DataFrame]:
    """Validate the types, required columns and foreign keys of the given tables' raw records.

    A parent row may come from `existing` or from `records`. Each table is validated and
    materialized as soon as its parents are.
    """
    spark = records.sparkSession
    futures: dict[str, Future[DataFrame]] = {}

    @cache
    def get_parent_keys(parent: str) -> DataFrame:
        return collect_parent_keys(
            existing[parent], futures[parent].result(), TIMETABLE_TABLES[parent]
        )

    with StagingArea(spark) as staging:
        typed = build_typed_records(
            records, resolve_table_dependencies(tables), staging
        )
        try:
            for name in sorted(
                typed, key=lambda name: len(resolve_table_dependencies([name]))
            ):
                table = TIMETABLE_TABLES[name]
                parent_keys = {
                    foreign_key.parent: get_parent_keys(foreign_key.parent)
                    for foreign_key in table.links
                }
                validated = check_foreign_keys(typed[name], table, parent_keys)
                futures[name] = submit_in_background(spark, materialize, validated)
        finally:
            wait(futures.values())
    return {name: futures[name].result() for name in tables}


def filter_valid_records(validated: DataFrame) -> DataFrame:
    return validated.filter(col("faults").isNull()).drop("faults")


def rejected_records(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Return one quarantine row per rejected record and validation error."""
    return union_all(
        records.select(
            "feed_seq", lit(name).alias("table_name"), "row_pos", inline("faults")
        )
        for name, records in validated.items()
    ).distinct()


def _select_with_barrier(df: DataFrame, *expressions: str) -> DataFrame:
    """Like `selectExpr`, but prevent Spark from collapsing the projection into adjacent operators.

    Otherwise each expression would be re-evaluated for every filter on it, and code generation
    would produce a method too large for the JVM to JIT-compile.
    """
    return df.selectExpr(f"inline(array(struct({', '.join(expressions)})))")


def _error_struct_sql(
    column: str, reason: str, value: str, parent: str = "CAST(NULL AS string)"
) -> str:
    return (
        f"struct({column} AS column_name, {reason} AS reason,"
        f" {value} AS raw_value, {parent} AS parent_table)"
    )
