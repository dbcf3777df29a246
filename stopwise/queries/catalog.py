"""Registry of named queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stopwise.queries import (
    alerts,
    arrivals,
    network,
    operations,
    realtime,
    schedule,
    streams,
    timetable,
)

_QUERY_MODULES = (
    schedule,
    realtime,
    arrivals,
    alerts,
    timetable,
    operations,
    network,
    streams,
)
_USES_DIRECTIVE = "-- uses:"


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by the name of the query or shared CTE they define."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_expected_sql(name: str) -> str:
    """Build the DuckDB statement for `name`, including its `-- uses:` dependencies as CTEs."""
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in (
                    line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
                ):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
