"""Key range filters for data skipping: Parquet statistics prune the parts of a sorted table outside a batch's keys."""

from itertools import batched, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    least,
    left,
    lit,
    sequence,
)

MAX_RANGES = 64

_MAX_PREFIX_LENGTH = 80


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate matching null and every string ``key`` in ``batch``, with as few false positives as possible.

    Values are grouped by the longest prefix that gives at most ``MAX_RANGES`` groups, and each group becomes a min/max
    range. An outlier, such as an old ID or file, therefore adds one narrow range without widening the others.
    """
    prefix_ranges = _compute_prefix_ranges(
        batch.select(col(key).alias("value")).dropna().distinct()
    )
    for length in range(_MAX_PREFIX_LENGTH, -1, -1):
        groups = [
            list(group)
            for _, group in groupby(
                prefix_ranges, lambda bounds, length=length: bounds[0][:length]
            )
        ]
        if len(groups) <= MAX_RANGES:
            break
    ranges = [(group[0][0], group[-1][1]) for group in groups]

    # Combine the predicates as a balanced tree, since a long OR chain is slow to plan and to push down to Parquet.
    predicates = [
        col(key).isNull(),
        *(col(key).between(low, high) for low, high in ranges),
    ]
    while len(predicates) > 1:
        predicates = [
            pair[0] | pair[1] if len(pair) > 1 else pair[0]
            for pair in batched(predicates, 2)
        ]
    return predicates[0]


def _compute_prefix_ranges(values: DataFrame) -> list[tuple[str, str]]:
    """Return the sorted (min, max) ranges of ``value`` per prefix. Their number may somewhat exceed ``MAX_RANGES``.

    The prefix length is chosen from one approximate distinct count per length, since grouping by prefixes of every
    length would sort one row per character. The 2x margin keeps estimation error from ruling out a valid length.
    """
    lengths = explode(
        sequence(lit(0), least(F.length("value"), lit(_MAX_PREFIX_LENGTH)))
    ).alias("length")
    counts = (
        values.select("value", lengths)
        .groupBy("length")
        .agg(approx_count_distinct(left("value", "length")))
    )
    max_length = min(
        (length - 1 for length, n in counts.collect() if n > 2 * MAX_RANGES),
        default=_MAX_PREFIX_LENGTH,
    )
    prefix_ranges = values.groupBy(left("value", lit(max_length))).agg(
        F.min("value"), F.max("value")
    )
    return sorted((low, high) for _, low, high in prefix_ranges.collect())
