"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    Null keys are grouped together. The ordering should leave ties only between exact duplicates.

    Spark applies a ``row_number() = 1`` filter within each input partition before the shuffle, so even a heavily
    skewed key shuffles only one row per partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
