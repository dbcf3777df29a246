"""Strict casting of CSV cells to the timetable's column types."""

from __future__ import annotations

from stopwise.functions.times import service_date_sql
from stopwise.schemas import DATE, INT, STRING

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
_SCIENTIFIC_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+ *\z"


def cast_cell_sql(column: str, data_type: str) -> str:
    """Return SQL that casts a string column to `data_type`, yielding null for invalid values.

    Numbers and dates may have leading or trailing spaces. Spark's built-in casts are too lenient
    for feed validation, so the format is checked before casting.
    """
    cast_sql = f"try_cast({column} AS {data_type})"
    if data_type == STRING:
        return column
    if data_type == DATE:
        return service_date_sql(f"trim({column})")
    if data_type == INT:
        return f"CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN {cast_sql} END"
    # Check the magnitude first: an exact cast of 1e-999999999 would compute a billion-digit number.
    return f"""CASE WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN {cast_sql}
                    WHEN NOT {column} RLIKE r'{_SCIENTIFIC_PATTERN}' THEN NULL
                    WHEN abs(double({column})) < 1e-30 THEN CAST(0 AS {data_type})
                    WHEN abs(double({column})) < 1e30 THEN {cast_sql} END"""
