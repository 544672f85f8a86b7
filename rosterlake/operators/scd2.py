"""SCD Type 2 history: one row per version, from ``valid_from`` (inclusive) to ``valid_to`` (null while open)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    first,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from rosterlake.functions.rules import is_true
from rosterlake.functions.times import instant
from rosterlake.operators.sequences import (
    Ordering,
    PreviousValue,
    PrecedingSum,
    apply_per_sequence,
    scan,
)
from rosterlake.operators.skew import join_lookup
from rosterlake.sources.scratch import materialize


def is_open() -> Column:
    """Return whether a version is open (``valid_to`` is null)."""
    return col("valid_to").isNull()


def has_key_and_start(key: str) -> Column:
    """Return whether a version has the non-null key and ``valid_from`` required to order it within a history."""
    return col(key).isNotNull() & col("valid_from").isNotNull()


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version is valid at ``timestamp``. A version with a null ``valid_from`` never matches."""
    return (col("valid_from") <= timestamp) & (
        is_open() | (col("valid_to") > timestamp)
    )


def version_id(key: Column, valid_from: Column) -> Column:
    """Build a surrogate key by hashing ``key`` and ``valid_from``. Null and empty keys hash differently."""
    return md5(to_json(array(key.cast("string"), valid_from.cast("string"))))


def new_versions(snapshot_df: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Convert each row to an open version starting at its ``updated_at``."""
    start = col(updated_at)
    return snapshot_df.withColumns(
        {
            "scd_id": version_id(col(key), start),
            "updated_at": start,
            "valid_from": start,
            "valid_to": instant(None),
        }
    )


def compute_snapshot_changes(
    open_versions: DataFrame, snapshot_df: DataFrame, key: str, updated_at: str
) -> DataFrame:
    """Return the rows that replace the open versions of changed keys, given a snapshot with one row per key.

    A key gets a new version if it has no open version, or has one that started before ``updated_at``, which is then
    closed. Attribute values are not compared. Keys missing from the snapshot stay open, and a null key is always
    treated as new. Closed versions are immutable, so most of the history is neither read nor written.
    """
    open_by_key = open_versions.groupBy(key).agg(
        count("*").alias("_open"),
        F.min("valid_from").alias("_since"),
        first(struct("*")).alias("_version"),
    )
    is_changed = col("_open").isNull() | (col("_since") < col(updated_at))
    has_duplicates = col("_open") > 1
    changes = materialize(
        snapshot_df.join(open_by_key, key, "left")
        .filter(is_changed)
        .withColumn("_closing", col(updated_at))
    )

    # A valid history has one open version per key, already joined above. Only keys with several need another lookup.
    previous_df = changes.filter("_open = 1").select("_version.*", "_closing")
    if changes.filter(has_duplicates).count():
        close_times = changes.filter(has_duplicates).select(key, "_closing")
        previous_df = previous_df.unionByName(
            join_lookup(open_versions, close_times, key, "inner")
        )
    closed_df = previous_df.withColumn(
        "valid_to", when(col("valid_from") < col("_closing"), col("_closing"))
    )
    return closed_df.drop("_closing").unionByName(
        new_versions(changes.select(*snapshot_df.columns), key, updated_at)
    )


def merge_unchanged(
    history_df: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions that have contiguous validity intervals and identical ``values``.

    Returns the key, the values, the interval and ``versions``, the number of distinct versions merged. Point-in-time
    results are unchanged, so gaps, overlaps and inverted intervals are preserved. Every row must have a non-null key
    and ``valid_from``.
    """
    state = struct(*values)
    start = col("valid_from")
    end = col("valid_to")

    def merge_contiguous(versions: DataFrame, ordering: Ordering) -> DataFrame:
        lagged_df = scan(
            versions,
            ordering,
            _before=PreviousValue(struct(state.alias("state"), end.alias("end"))),
        )
        can_merge = (
            (col("_before.state") == state)
            & (col("_before.end") == start)
            & (is_open() | (end >= start))
        )
        new_group_flag = (~is_true(can_merge)).cast("int")
        numbered_df = scan(
            lagged_df, ordering, _earlier_chains=PrecedingSum(new_group_flag)
        )
        return numbered_df.groupBy(
            key, *values, (col("_earlier_chains") + new_group_flag).alias("_chain")
        ).agg(
            F.min(start).alias("valid_from"),
            when(~bool_or(is_open()), F.max(end)).alias("valid_to"),
            count("*").alias("versions"),
        )

    order = ["valid_from", "valid_to", *values]
    merged_df = apply_per_sequence(
        history_df.select(key, *order),
        key,
        order,
        merge_contiguous,
        lambda df: df.distinct(),
    )
    return merged_df.drop("_chain")


def close_missing(
    open_versions: DataFrame, existing_keys: DataFrame, key: str, clock: datetime
) -> DataFrame:
    """Return the open versions whose key is missing from ``existing_keys``, closed at ``clock``.

    ``existing_keys`` must be distinct. A version starting at or after ``clock`` stays open. Null keys are ignored.
    """
    non_null_df = open_versions.filter(col(key).isNotNull())
    joined_df = join_lookup(
        non_null_df, existing_keys.select(key, lit(True).alias("_exists")), key, "left"
    )
    has_started = col("valid_from").isNull() | (col("valid_from") < instant(clock))
    return (
        joined_df.filter("_exists IS NULL")
        .drop("_exists")
        .withColumn("valid_to", when(has_started, instant(clock)))
    )
