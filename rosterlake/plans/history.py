"""Maintain the SCD Type 2 history of each player's alias, status, verification and city."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lit

from rosterlake import layers
from rosterlake.functions.paths import format_path_timestamp
from rosterlake.operators import scd2
from rosterlake.operators.sequences import (
    collapse_runs,
    apply_per_sequence,
    with_next_greater,
)
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF, PERIODIC_RUNS
from rosterlake.schemas import PROVENANCE_COLUMNS, TRACKED_COLUMNS
from rosterlake.sources.inputs import read_input
from rosterlake.sources.scratch import scratch_scope
from rosterlake.sources.tables import Table
from rosterlake.sources.warehouse import Warehouse


@scratch_scope()
def take_snapshot(history: Table, staging: DataFrame, clock: datetime) -> None:
    """Insert a new version for each staged player loaded after their open version started, and close the old one.

    Both changes are applied in a single upsert, and a rerun adds only what has been loaded since. The row with a null
    ``player_id`` never matches an existing version, so it is inserted once per ``clock``.
    """
    current = staging.select("player_id", *TRACKED_COLUMNS, "_loaded_at")
    label = format_path_timestamp(clock)
    if history.written_as(label) is not None:
        current = models.filter_identified_players(current)
        label = None
    if history.exists():
        changes = scd2.compute_snapshot_changes(
            history.read_replaceable(), current, "player_id", "_loaded_at"
        )
    else:
        changes = scd2.new_versions(current, "player_id", "_loaded_at")
    history.upsert(changes, label)


def close_deleted_players(
    history: Table, user_ids: DataFrame, clock: datetime
) -> DataFrame:
    """Close the open versions of players missing from ``user_ids``, and return the newly closed versions.

    Snapshots never do this, because a player missing from a load may simply not have been extracted.
    """
    changes = scd2.close_missing(
        history.read_replaceable(), user_ids.toDF("player_id"), "player_id", clock
    )
    return history.upsert(changes).filter(~scd2.is_open())


def build_change_only_history(loads: DataFrame) -> DataFrame:
    """Build a history from all loads, starting a new version only when a tracked column changes."""
    collapse_unchanged = partial(
        collapse_runs, time="_loaded_at", values=TRACKED_COLUMNS
    )
    tracked = models.get_timestamped_loads(loads).select(
        "player_id", *TRACKED_COLUMNS, *PROVENANCE_COLUMNS
    )
    return apply_per_sequence(
        tracked, "player_id", ["_loaded_at"], collapse_unchanged, models.observations
    ).select(
        "player_id",
        col("run_no").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        col("_loaded_at").alias("valid_from"),
        col("run_end").alias("valid_to"),
        col("run_rows").alias("observations"),
    )


def backfill_history(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Add a version for each load timestamp missing from the history, and set ``valid_to`` to the next ``valid_from``.

    ``origin`` is ``stored`` or ``added``. Existing rows with a null ``player_id`` or ``valid_from`` cannot be
    sequenced and are dropped.
    """
    version_key = ["player_id", "valid_from"]
    columns = ["player_id", *TRACKED_COLUMNS, "valid_from"]
    existing = history.filter(scd2.has_key_and_start("player_id")).select(
        *columns, lit("stored").alias("origin")
    )
    loaded = models.get_timestamped_loads(loads).withColumnRenamed(
        "_loaded_at", "valid_from"
    )
    incoming = loaded.select(
        *columns, lit("added").alias("origin"), "_file_name", "_file_row"
    )
    # Existing versions have a null file name, so they all tie at rank 1, ahead of any load with the same timestamp.
    rank = F.rank().over(
        Window.partitionBy(*version_key).orderBy(
            desc_nulls_first("_file_name"), desc("_file_row")
        )
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .withColumn("rank", rank)
            .filter("rank = 1")
            .select(*columns, "origin")
        )

    candidates = existing.unionByName(incoming, allowMissingColumns=True)
    add_valid_to = partial(with_next_greater, column="valid_from", name="valid_to")
    backfilled = apply_per_sequence(
        candidates,
        "player_id",
        ["valid_from", *TRACKED_COLUMNS],
        add_valid_to,
        deduplicate,
    )
    return backfilled.select(*columns, "valid_to", "origin")


def snapshot_player_status(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF
) -> DataFrame:
    """Seed the history from ``status_history``, apply one snapshot of the current players, and return the result."""
    history = (
        Warehouse(spark, root)
        .table(layers.HISTORY)
        .seed(read_input(spark, data_dir, "status_history"))
    )
    take_snapshot(history, models.read_players(spark, data_dir, clock), clock)
    return history.read()


def snapshot_successive_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = PERIODIC_RUNS
) -> DataFrame:
    """Build the history from scratch with one snapshot per timestamp, and return it.

    Each run reopens the table and relies only on persisted state, as a restarted process would.
    """
    warehouse = Warehouse(spark, root)
    loads = read_input(spark, data_dir, "player_raw")
    for clock in clocks:
        staging = models.build_current_players(
            models.filter_loaded_before(loads, clock, untimed=False), clock
        )
        take_snapshot(warehouse.table(layers.HISTORY), staging, clock)
    return warehouse.table(layers.HISTORY).read()


def history_on_change_only(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild a history from all loads, omitting unchanged versions."""
    versions = build_change_only_history(read_input(spark, data_dir, "player_raw"))
    return Warehouse(spark, root).store("silver", "player_status_changes", versions)


def history_splice_late_rows(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Publish ``status_history`` backfilled with the loads its snapshots skipped, with validity intervals repaired."""
    backfilled = backfill_history(
        read_input(spark, data_dir, "status_history"),
        read_input(spark, data_dir, "player_raw"),
    )
    return Warehouse(spark, root).store("silver", "player_status_mended", backfilled)


def history_close_deleted(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF
) -> DataFrame:
    """Seed ``status_history``, close the versions of deleted accounts, and return it with a ``closed_now`` flag."""
    history = (
        Warehouse(spark, root)
        .table(layers.HISTORY)
        .seed(read_input(spark, data_dir, "status_history"))
    )
    already_closed = history.read().filter(~scd2.is_open())
    newly_closed = close_deleted_players(
        history, read_input(spark, data_dir, "source_users").select("user_id"), clock
    )
    unchanged = already_closed.union(history.read_replaceable())
    return unchanged.withColumn("closed_now", lit(False)).union(
        newly_closed.withColumn("closed_now", lit(True))
    )


def history_without_idle_versions(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Publish a compacted ``status_history`` in which each unchanged version is merged into the previous one.

    Snapshots create a version for every reload, so most versions are unchanged. Rows with a null ``player_id`` or
    ``valid_from`` are passed through as is.
    """
    history = read_input(spark, data_dir, "status_history")
    has_version_key = scd2.has_key_and_start("player_id")
    merged = scd2.merge_unchanged(
        history.filter(has_version_key), "player_id", TRACKED_COLUMNS
    )
    null_key_rows = (
        history.filter(~has_version_key)
        .withColumn("versions", lit(1))
        .select(*merged.columns)
    )
    return Warehouse(spark, root).store(
        "silver", "player_status_compacted", merged.union(null_key_rows)
    )
