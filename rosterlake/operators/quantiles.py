"""Exact medians for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, when

from rosterlake.operators.sequences import Ordering, PrecedingSum, scan


def exact_medians(df: DataFrame, key: str, value_col: str, bucket: Column) -> DataFrame:
    """Compute the ``median`` of ``value_col`` per non-null key, averaging the two middle values for an even count.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This instead uses a histogram over
    ``bucket``, a coarse, order-preserving function of the value, to locate the one or two buckets containing the
    median, and sorts only their distinct values.
    """
    count = col("count")
    preceding_count = col("_before")
    median_ranks = [floor((col("_size") + offset) / 2) for offset in (1, 2)]
    has_lower, has_upper = (
        (preceding_count < rank) & (rank <= preceding_count + count)
        for rank in median_ranks
    )

    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(key, value_col)
        .count()
        .withColumn("_bucket", bucket)
    )
    histogram = value_counts.groupBy(key, "_bucket").agg(F.sum(count).alias("count"))
    median_buckets = (
        scan(histogram, Ordering([key], ["_bucket"]), _before=PrecedingSum(count))
        .withColumn("_size", expr(f"sum(count) OVER (PARTITION BY {key})"))
        .filter(has_lower | has_upper)
        .select(key, "_bucket", "_size", preceding_count.alias("_before_bucket"))
    )
    candidates = value_counts.join(median_buckets, [key, "_bucket"])
    lower, upper = (
        F.max(when(condition, col(value_col))) for condition in (has_lower, has_upper)
    )
    return (
        scan(
            candidates,
            Ordering([key, "_bucket"], [value_col]),
            _before=PrecedingSum(count),
        )
        .withColumn("_before", preceding_count + col("_before_bucket"))
        .groupBy(key)
        .agg(((lower + upper) / 2).alias("median"))
    )
