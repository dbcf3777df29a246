"""Helpers for flattening realtime message fields into columns.

Each function takes a field path, such as `trip.route_id`, and returns a column aliased to the last
path component, or to `name` if provided.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stopwise.schemas import DEGREES


def _aliased_expr(expression: str, path: str, name: str | None = None) -> Column:
    return expr(f"{expression} AS `{name or path.rpartition('.')[2]}`")


def text(path: str, name: str | None = None) -> Column:
    """Extract a string field, converting empty strings to null."""
    return _aliased_expr(f"nullif({path}, '')", path, name)


def null_if_zero(path: str, name: str | None = None) -> Column:
    """Extract a numeric field, converting zero (unset) to null."""
    return _aliased_expr(f"nullif({path}, 0)", path, name)


def enum_with_default(path: str, default: int, name: str | None = None) -> Column:
    """Extract an enum field, falling back to `default` when it is absent."""
    return _aliased_expr(f"coalesce({path}, {default})", path, name)


def first_translation(path: str) -> Column:
    """Extract the first translation of a translated string; null if it is missing or empty."""
    return _aliased_expr(f"nullif(get({path}.translation.text, 0), '')", path)


def coordinate_decimal(degrees: Column) -> Column:
    """Cast a float coordinate to a seven-place decimal; null if it is non-finite or overflows."""
    return degrees.try_cast(DEGREES)


class NullPolicy(StrEnum):
    """Controls how absent and zero-valued fields are represented in flattened tables.

    `PARITY` matches a loader that reads protobuf fields without checking field presence: zeros
    become nulls and absent enums take their defaults. As a result, a prediction with only a delay
    gets time 0, and therefore an arrival in 1970. `PRESENCE` distinguishes absent from zero and is
    preferred unless the output must match existing tables.
    """

    PARITY = "parity"
    PRESENCE = "presence"

    def number(self, path: str) -> Column:
        """Extract a numeric field, such as a measurement, counter or sequence number."""
        return (
            null_if_zero(path)
            if self is NullPolicy.PARITY
            else _aliased_expr(path, path)
        )

    def code(self, path: str, default: int) -> Column:
        """Extract an enum field that has a protocol-defined default."""
        return (
            enum_with_default(path, default)
            if self is NullPolicy.PARITY
            else _aliased_expr(path, path)
        )

    def code_from_one(self, path: str, default: int) -> Column:
        """Extract a 1-based enum field that has a default, converting the invalid 0 to null."""
        expression = (
            f"coalesce({path}, {default})" if self is NullPolicy.PARITY else path
        )
        return _aliased_expr(f"nullif({expression}, 0)", path)

    def event_field(self, event: str, field: str) -> Column:
        """Extract a field of an arrival or departure event, aliased like `arrival_delay`."""
        expression = f"{event}.{field}"
        if self is NullPolicy.PARITY:
            expression = (
                f"CASE WHEN {event} IS NOT NULL THEN coalesce({expression}, 0) END"
            )
        return _aliased_expr(expression, f"{event}_{field}")

    def extension(self, expression: str, name: str) -> Column:
        """Extract a value added in a later protocol version; always null under `PARITY`."""
        return _aliased_expr(
            f"CASE WHEN {self is NullPolicy.PRESENCE} THEN {expression} END", name
        )
