"""Data profiling for string columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from rosterlake.functions.text import is_blank
from rosterlake.operators.skew import get_shuffle_partitions


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one row of exact statistics per column in a single scan, even for an empty table.

    Values are partially aggregated before the shuffle, so a dominant value does not cause skew.
    """
    value_counts = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    column_names = explode(lit(list(columns))).alias("column_name")
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(
        column_names, lit(0).alias("count")
    )
    value, count = col("value"), col("count")
    is_not_null = value.isNotNull()
    return (
        value_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(when(~is_not_null, count)).alias("null_rows"),
            F.sum(when(is_not_null & is_blank(value), count).otherwise(0)).alias(
                "blank_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(is_not_null, struct(-count, value))).alias("top_value"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_rows"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_frequency: float
) -> DataFrame:
    """Find the non-null values whose relative frequency in a column is at least ``min_frequency``.

    Returns ``column_name``, ``value`` and an estimated ``count``. There are no false negatives, no value below half
    the threshold is returned, and the count error is less than ``min_frequency / 4`` of the total rows.

    A single scan builds Misra-Gries sketches, so the long tail of rare values is never shuffled. The per-task
    sketches are merged in two stages so that no single task receives them all.
    """
    capacity = math.ceil(16 / min_frequency)
    sketches = (
        _unpivot_columns(df, columns)
        .groupBy("column_name", spark_partition_id() % get_shuffle_partitions(df))
        .agg(
            expr(f"approx_top_k_accumulate(value, {capacity}) AS sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {capacity})) AS (value, count)"
    is_frequent = col("value").isNotNull() & (
        col("count") >= 0.75 * min_frequency * col("rows")
    )
    return (
        sketches.selectExpr("column_name", "rows", top_k_expr)
        .filter(is_frequent)
        .drop("rows")
    )
