"""Lag/lead values, running aggregates and quantiles for groups that may not fit in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from stopwise.functions.columns import ColumnOrName, as_column
from stopwise.scratch import materialize

# A group with more rows than this is split across multiple tasks.
GROUP_LIMIT_SETTING = "spark.stopwise.rowsPerGroup"
DEFAULT_GROUP_LIMIT = 100_000


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `term` over the rows strictly before each row, or after it if `backward`.

    Nulls are ignored. Without an `aggregate`, the result is the nearest non-null value. The result
    is null if there is no such row.
    """

    term: Column
    aggregate: Callable[[str], Column] | None = None
    backward: bool = False

    def of_slice(self, name: str) -> Column:
        if self.aggregate:
            return self.aggregate(name).alias(name)
        boundary_agg = min_by if self.backward else max_by
        sort_key = when(col(name).isNotNull(), col("_place"))
        return boundary_agg(name, sort_key).alias(name)

    def over(
        self, name: str, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> Column:
        direction = desc_nulls_first if self.backward else asc_nulls_first
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        agg_expr = (
            self.aggregate(name) if self.aggregate else last(name, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def previous_value(column: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(column))


def next_value(column: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(column), backward=True)


def sum_before(column: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(column), F.sum)


def min_before(column: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(column), F.min)


def max_before(column: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(column), F.max)


def count_before() -> WindowAggregate:
    return WindowAggregate(lit(1), F.sum)


def groups_are_small(rows: DataFrame, group: Sequence[str]) -> bool:
    """Return whether every group fits in a single task. Triggers a Spark job to count the rows."""
    limit = int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    return rows.groupBy(*group).count().filter(col("count") > limit).isEmpty()


def trips_fit_in_task(stop_times: DataFrame) -> bool:
    """Return whether the stop times of each trip fit in a single task."""
    return groups_are_small(stop_times, ["trip_id"])


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    fits_in_task: bool | None = None,
    /,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, equivalent to a window over `group`, for groups of any size.

    If every group fits in a task, this is a plain window. Pass `fits_in_task` if it is known from a
    cheaper source than `rows`; otherwise the rows are materialized and counted. `order_by` must be
    unique within a group, and must not be null for a backward aggregate.
    """
    if fits_in_task is None:
        rows = materialize(rows)
        fits_in_task = groups_are_small(rows, group)
    inputs = rows.withColumns({name: agg.term for name, agg in aggregates.items()})
    if fits_in_task:
        return inputs.withColumns(
            {name: agg.over(name, group, order_by) for name, agg in aggregates.items()}
        )
    return _aggregate_by_range_partition(inputs, group, order_by, aggregates)


def _aggregate_by_range_partition(
    inputs: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Aggregate large groups in evenly sized range partitions, whose bounds Spark finds by sampling.

    Each partition is reduced to one row per group. A window over these partial aggregates gives the
    value carried into each partition, which is added to it as an extra first row. The window over
    the data rows then spans only one partition.
    """
    repartitioned = inputs.repartitionByRange(*group, *order_by)
    partitioned = materialize(repartitioned.withColumn("_slice", spark_partition_id()))
    partitioned = partitioned.withColumn("_place", struct(*order_by))

    partition_key = [*group, "_slice"]
    carry_in = (
        partitioned.groupBy(*partition_key)
        .agg(*(agg.of_slice(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.over(name, group, ["_slice"])
                for name, agg in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        partitioned.unionByName(carry_in, allowMissingColumns=True)
        .withColumns(
            {
                name: agg.over(name, partition_key, ["_place"])
                for name, agg in aggregates.items()
            }
        )
        .filter(col("_place").isNotNull())
        .drop("_place", "_slice")
    )


def with_trip_aggregates(
    stop_times: DataFrame,
    fits_in_task: bool,
    trip_key: Sequence[str] = ("trip_id",),
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add running aggregates over each trip's stop times, ordered by `stop_sequence`.

    `fits_in_task` is the result of `trips_fit_in_task`.
    """
    return with_running_aggregates(
        stop_times, trip_key, ["stop_sequence"], fits_in_task, **aggregates
    )


def exact_quantiles(
    histogram: DataFrame,
    group: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute nearest-rank quantiles (rank `ceil(q * n)`) and any other `aggregates` per group.

    `histogram` has one row per group and `value_column` value, with its frequency in `count`. A
    group's size therefore depends on its number of distinct values, not on the underlying row count.
    """
    group_window = Window.partitionBy(*group)
    cumulative_window = group_window.orderBy(value_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = histogram.withColumns(
        {
            "_reached": F.sum("count").over(cumulative_window),
            "_total": F.sum("count").over(group_window),
        }
    )

    def quantile(probability: Fraction) -> Column:
        reaches_rank = (
            col("_reached") * probability.denominator
            >= col("_total") * probability.numerator
        )
        return F.min(when(reaches_rank, col(value_column)))

    return cumulative_counts.groupBy(*group).agg(
        *aggregates,
        *(quantile(Fraction(str(q))).alias(name) for name, q in quantiles.items()),
    )
