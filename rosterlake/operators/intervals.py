"""Coverage counts, range joins and aggregations over time intervals, without nested-loop joins."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from rosterlake.functions.times import epoch_day, instant
from rosterlake.operators.sequences import (
    NextValue,
    Ordering,
    PrecedingSum,
    apply_per_sequence,
    scan,
)


def coverage_segments(
    windows: DataFrame, start: str, end: str, until: datetime
) -> DataFrame:
    """Split the time from the first window to ``until`` into segments with a constant number of covering windows.

    Returns ``segment_start`` (inclusive), ``segment_end`` (exclusive) and ``covering``. Windows are half-open.
    The running sum over distinct boundaries uses a single partition, which suits a control table with one row per run.
    """
    start_time = col(start)
    end_time = col(end)
    cutoff = instant(until)
    deltas = array(
        struct(start_time.alias("segment_start"), lit(1).alias("step")),
        struct(end_time.alias("segment_start"), lit(-1).alias("step")),
    )
    window_spec = Window.orderBy("segment_start")
    return (
        windows.filter(start_time < end_time)
        .select(inline(deltas))
        .filter(col("segment_start") < cutoff)
        .groupBy("segment_start")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .select(
            "segment_start",
            coalesce(lead("segment_start").over(window_spec), cutoff).alias(
                "segment_end"
            ),
            F.sum("step").over(window_spec).cast("int").alias("covering"),
        )
    )


def join_windows(
    points: DataFrame, time: str, windows: DataFrame, start: str, end: str, how: str
) -> DataFrame:
    """Join each row to the half-open windows that contain its ``time``, using an equi-join on the day.

    The cost per row is the number of windows that overlap its day, which suits the windows of scheduled runs.
    """
    start_time = col(start)
    end_time = col(end)
    point_time = col(time)
    days = explode(sequence(epoch_day(start_time), epoch_day(end_time)))
    join_condition = [
        epoch_day(point_time) == col("_day"),
        point_time >= start_time,
        point_time < end_time,
    ]
    return points.join(
        windows.filter(start_time < end_time).withColumn("_day", days),
        join_condition,
        how,
    ).drop("_day")


def sum_points_in_intervals(
    intervals: DataFrame, points: DataFrame, key: str
) -> DataFrame:
    """Sum the points (``key``, ``time``, ``weight``) within each interval (``key``, ``start``, ``end``, ...).

    Both bounds are inclusive. Returns the distinct intervals with ``weight`` and ``first_time``, which are 0 and null
    for an interval without points. A sweep line visits points and interval endpoints once in time order. Each sum is
    the difference between the running totals at the interval's endpoints, which avoids joining intervals to points.
    """
    start_event, point_event, end_event = -1, 0, 1
    endpoints = array(
        struct(col("start").alias("time"), lit(start_event).alias("side")),
        struct(col("end").alias("time"), lit(end_event).alias("side")),
    )
    events = intervals.select(
        key, struct("*").alias("interval"), inline(endpoints)
    ).unionByName(
        points.select(key, "time", lit(point_event).alias("side"), "weight"),
        allowMissingColumns=True,
    )
    is_point = col("side") == point_event
    next_point = col("next_point")
    scan_specs = {
        "total": PrecedingSum(col("weight")),
        "next_point": NextValue(when(is_point, col("time"))),
    }

    def sweep(events: DataFrame, ordering: Ordering) -> DataFrame:
        return (
            scan(events, ordering, **scan_specs)
            .filter(~is_point)
            .groupBy(key, "interval")
            .agg(
                (F.max("total") - F.min("total")).alias("weight"),
                F.min(when(next_point <= col("interval.end"), next_point)).alias(
                    "first_time"
                ),
            )
        )

    interval_totals = apply_per_sequence(
        events, key, ["time", "side", "interval"], sweep
    )
    return interval_totals.select("interval.*", "weight", "first_time")
