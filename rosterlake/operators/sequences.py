"""Skew-aware lag, lead and running totals per key.

A standard window sorts each key in a single task. This module range-partitions the rows of hot keys into equally
sized slices and evaluates the window within each slice. Values are carried across slice boundaries using one
summary row per slice. All other keys use a standard window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from rosterlake.operators.skew import hot_key_filter
from rosterlake.sources.scratch import materialize


@dataclass(frozen=True)
class Ordering:
    """A window specification that partitions by the non-null ``keys`` and sorts ascending by ``order``.

    ``sliced_by`` names a column that splits each sequence into slices. It must be non-null and non-decreasing
    within a sequence.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced_by: str | None = None

    def split_by(self, key: str) -> Ordering:
        """Return a copy with ``key`` added to the partition keys."""
        return replace(self, keys=[*self.keys, key])


@dataclass(frozen=True)
class WindowFeature(ABC):
    """Base class for window functions over the ``value`` of preceding or following rows."""

    value: Column

    @abstractmethod
    def within_slice(self, column: str, window: WindowSpec) -> Column:
        """Return the partial result computed within the current row's slice."""

    @abstractmethod
    def of_slice(self, column: str, position: Column) -> Column:
        """Return the aggregate that summarizes a slice for use by other slices."""

    def combine(self, within_slice: Column, from_other_slices: Column) -> Column:
        """Combine the partial results. By default, fall back to other slices only if the local result is null."""
        return coalesce(within_slice, from_other_slices)


class PreviousValue(WindowFeature):
    """The last non-null ``value`` before the current row, or null if there is none."""

    def within_slice(self, column: str, window: WindowSpec) -> Column:
        return expr(f"lag({column}) IGNORE NULLS").over(window)

    def of_slice(self, column: str, position: Column) -> Column:
        return max_by(column, when(col(column).isNotNull(), position))


class NextValue(WindowFeature):
    """The first non-null ``value`` after the current row, or null if there is none."""

    def within_slice(self, column: str, window: WindowSpec) -> Column:
        return expr(f"lead({column}) IGNORE NULLS").over(window)

    def of_slice(self, column: str, position: Column) -> Column:
        return min_by(column, when(col(column).isNotNull(), position))


class PrecedingSum(WindowFeature):
    """The running total of ``value`` excluding the current row, or 0 if there are no preceding rows."""

    def within_slice(self, column: str, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def of_slice(self, column: str, position: Column) -> Column:
        return F.sum(column)

    def combine(self, within_slice: Column, from_other_slices: Column) -> Column:
        return within_slice + zeroifnull(from_other_slices)


def apply_per_sequence(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
    resolve_ties: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply ``transform(rows, ordering)`` once to the regular keys and once, in slices, to the hot keys.

    ``resolve_ties`` first reduces rows with the same key and sort values, since range partitioning cannot split them.
    Regular keys are shuffled once, and any per-key aggregation or window in either function reuses that shuffle.
    Pass only the required columns, and filter out null keys first.
    """
    is_hot = hot_key_filter(rows, key)
    regular_df = rows if is_hot is None else rows.filter(~is_hot)
    result = transform(
        resolve_ties(regular_df.repartition(key)), Ordering([key], order)
    )
    if is_hot is None:
        return result
    # Materialize the slices so that their boundaries stay stable across reads.
    partitioned_df = resolve_ties(rows.filter(is_hot)).repartitionByRange(key, *order)
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    return result.unionByName(
        transform(sliced_df, Ordering([key], order, "_slice")).drop("_slice")
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``count`` of occurrences, resolving ties without losing information."""
    return rows.groupBy(*rows.columns).count()


def scan(rows: DataFrame, ordering: Ordering, **looks: WindowFeature) -> DataFrame:
    """Add one window column per keyword, e.g. ``scan(rows, ordering, valid_to=NextValue(col("valid_from")))``."""
    inputs = {f"_value_{name}": feature.value for name, feature in looks.items()}
    input_df = rows.withColumns(inputs)
    partition_cols = (
        [*ordering.keys, ordering.sliced_by]
        if ordering.sliced_by
        else list(ordering.keys)
    )
    window = Window.partitionBy(*partition_cols).orderBy(*ordering.order)
    local_df = input_df.withColumns(
        {
            name: feature.within_slice(f"_value_{name}", window)
            for name, feature in looks.items()
        }
    )
    if not ordering.sliced_by:
        return local_df.drop(*inputs)

    position = struct(*ordering.order)
    slice_summaries = input_df.groupBy(*partition_cols).agg(
        *(
            feature.of_slice(f"_value_{name}", position).alias(name)
            for name, feature in looks.items()
        )
    )
    carry_features = {
        f"_carried_{name}": replace(feature, value=col(name))
        for name, feature in looks.items()
    }
    carry_df = scan(
        slice_summaries, Ordering(ordering.keys, [ordering.sliced_by]), **carry_features
    )
    return (
        local_df.join(
            carry_df.select(*partition_cols, *carry_features), partition_cols, "left"
        )
        .withColumns(
            {
                name: feature.combine(col(name), col(f"_carried_{name}"))
                for name, feature in looks.items()
            }
        )
        .select(*dict.fromkeys([*rows.columns, *looks]))
    )


def with_next_greater(
    rows: DataFrame, ordering: Ordering, column: str, name: str
) -> DataFrame:
    """Add the next strictly greater value of ``column`` within each key as ``name``.

    ``ordering`` must be a total order that sorts by ``column`` first.
    """
    lead_df = scan(rows, ordering, _next=NextValue(col(column)))
    next_if_greater = when(col("_next") > col(column), col("_next"))
    filled_df = scan(lead_df, ordering, _later_step=NextValue(next_if_greater))
    return filled_df.withColumn(name, coalesce(next_if_greater, "_later_step")).drop(
        "_next", "_later_step"
    )


def collapse_runs(
    rows: DataFrame, ordering: Ordering, time: str, values: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``values`` (null-safe) into its first row.

    Adds ``run_no``, starting at 1 for each key; ``run_rows``, the run length; and ``run_end`` and ``next_values``,
    the ``time`` and values at the start of the next run (null for the last run). ``time`` must be non-null.
    """
    state = struct(*values)
    windowed_df = scan(
        rows,
        ordering,
        _before=PreviousValue(state),
        _after=NextValue(col(time)),
        _place=PrecedingSum(lit(1)),
    )
    is_run_start = col("_starts")
    boundary_df = windowed_df.withColumn(
        "_starts", ~state.eqNullSafe(col("_before"))
    ).filter(is_run_start | col("_after").isNull())
    # Each key's last row is kept only to compute the length of the final run, whose exclusive end is one row later.
    boundary = struct(
        (col("_place") + (~is_run_start).cast("int")).alias("place"),
        when(is_run_start, col(time)).alias("time"),
        when(is_run_start, state).alias("state"),
    )
    runs_df = scan(
        boundary_df,
        ordering,
        _boundary=NextValue(boundary),
        _earlier_runs=PrecedingSum(lit(1)),
    )
    return runs_df.filter(is_run_start).select(
        *rows.columns,
        (col("_earlier_runs") + 1).alias("run_no"),
        coalesce(col("_boundary.place") - col("_place"), lit(1)).alias("run_rows"),
        col("_boundary.time").alias("run_end"),
        col("_boundary.state").alias("next_values"),
    )
