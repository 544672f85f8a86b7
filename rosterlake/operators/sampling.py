"""Deterministic sampling with exact sample sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

# Each stratum is split into 2**12 buckets by the leading bits of the row hash.
_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    quota: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Uniformly sample exactly ``quota(stratum_size)`` rows from each stratum and add a ``stratum_size`` column.

    Selects the rows with the smallest hash of ``seed`` and ``key``, so the result is independent of row order and
    partitioning. A histogram of the hashes determines how many rows to take from each bucket, and rows are ranked
    only within their bucket to avoid sorting a whole stratum. ``key`` must be unique and ``strata`` non-null.
    """
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), key))
    bucketed_df = hashed_df.withColumn(
        "_bucket", shiftright("_ticket", 64 - _BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    bucket_quotas = (
        bucketed_df.groupBy(*strata, "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("_places", quota(col("stratum_size")) - preceding_count)
        .filter("_places > 0")
    )
    rank = row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_ticket", key)
    )
    ranked_df = bucketed_df.join(bucket_quotas, [*strata, "_bucket"]).withColumn(
        "_rank", rank
    )
    return ranked_df.filter("_rank <= _places").select(*df.columns, "stratum_size")
