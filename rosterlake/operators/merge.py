"""Keyed merges. Each returns only the rows to upsert, so the work written is that of the batch, not the target."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rosterlake.operators.skew import join_lookup
from rosterlake.sources.scratch import materialize


def high_watermark(rows: DataFrame, time: str) -> datetime | None:
    """The greatest ``time`` as a Python value, so that a filter on it reaches the scan as a literal."""
    return rows.agg(F.max(time)).first()[0]


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """SQL MERGE with update-all and insert-all, for a batch with one row per key.

    A null key is always inserted. A key that the target holds several times is overwritten as many times, and only
    such a key makes the batch go through a join. The batch's keys are stored first: their size is then known, so a
    small batch picks its keys out of the target during the scan, and the target's other keys are never shuffled.
    """
    keys = target.select(key).join(materialize(batch.select(key)), key, "left_semi")
    has_repeats = keys.groupBy(key).count().filter("count > 1").count() > 0
    return join_lookup(keys, batch, key, "right") if has_repeats else batch


def upsert_if_newer(
    target: DataFrame, batch: DataFrame, key: str, version: Sequence[str], action: str
) -> DataFrame:
    """A merge that overwrites a stored row only with a row of a strictly greater ``version`` (null lowest).

    Batches may thus come in any order and any number of times. The batch has one row per key. The target's
    column ``action`` tracks what merges did to a row: it becomes ``inserted`` or ``updated``, else it stays.
    """
    payload = [name for name in target.columns if name not in (key, action)]
    stored = target.select(key, struct(*payload).alias("stored"), action)
    paired = join_lookup(
        stored, batch.select(key, struct(*payload).alias("offered")), key, "right"
    )
    is_new = col("stored").isNull()
    stored_version, offered_version = (
        struct(*(f"{side}.{n}" for n in version)) for side in ("stored", "offered")
    )
    wins = is_new | (offered_version > stored_version)
    outcome = (
        when(is_new | (col(action) == "inserted"), "inserted")
        .when(wins, "updated")
        .otherwise(col(action))
    )
    row = when(wins, col("offered")).otherwise(col("stored"))
    return paired.select(key, row.alias("row"), outcome.alias(action)).select(
        key, "row.*", action
    )


def null_safe_semi_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in ``others``. Null equals null."""
    wanted = others.select(col(key).alias("_wanted")).distinct()
    return rows.join(wanted, col(key).eqNullSafe(col("_wanted")), "left_semi")


def get_rows_to_insert(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """An insert-only merge: one row of the batch, any one, for each key that is not stored yet. Keys are never null."""
    return batch.dropDuplicates(list(keys)).join(
        stored.select(*keys), list(keys), "left_anti"
    )
