"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    conv,
    explode,
    md5,
    struct,
    substring,
    to_json,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every pushed-down filter, and may defer its
    evaluation until after a join or explode has multiplied the rows. It does neither for the output
    of a generator.
    """
    return explode(array(expression))


def nulls_last_sort_keys(*column_names: str) -> list[Column]:
    """Return sort keys whose default ascending order sorts the columns with nulls last."""
    return [
        sort_key
        for name in column_names
        for sort_key in (col(name).isNull(), col(name))
    ]


def set_digest(*columns: ColumnOrName) -> Column:
    """Aggregate a group into a 120-bit digest that is equal for groups with the same distinct rows.

    The rows are never collected, so the group may be of any size.
    """
    digest = md5(to_json(struct(*columns)))
    halves = (
        conv(substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)
    )
    return struct(*map(bit_xor, halves))
