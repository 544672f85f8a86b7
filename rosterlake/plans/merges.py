"""The incremental player table: one typed row per player, maintained by upserting new loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rosterlake import layers, schemas
from rosterlake.functions.times import instant
from rosterlake.operators.merge import (
    high_watermark,
    upsert,
    upsert_if_newer,
    get_rows_to_insert,
)
from rosterlake.operators.skew import join_lookup
from rosterlake.plans import models
from rosterlake.plans.clocks import PERIODIC_RUNS
from rosterlake.plans.steps import run_concurrently
from rosterlake.sources.inputs import read_input
from rosterlake.sources.scratch import scratch_scope
from rosterlake.sources.tables import Table, TableSpec
from rosterlake.sources.warehouse import Warehouse

# Fallback watermark for a target that exists but has no load timestamps.
EARLIEST_WATERMARK = datetime(1900, 1, 1)

LATEST_PLAYERS = TableSpec(
    "silver",
    "player_data_newest",
    schemas.build_typed_schema([*schemas.STORED_PLAYERS.names, "merge_action"]),
    key=("player_id",),
)
UNMERGEABLE_LOADS = TableSpec(layers.AUDIT, "unmergeable_loads", schemas.LANDING)


def _get_latest_per_player(loads: DataFrame) -> DataFrame:
    return models.cast_to_bronze(models.latest_loads(loads)).withColumnRenamed(
        "id", "player_id"
    )


@scratch_scope()
def merge_since_watermark(target: Table, loads: DataFrame) -> None:
    """Upsert the landing or bronze rows loaded strictly after the target's high watermark.

    The first run has no watermark and does a full load. Late-arriving rows at or before the watermark are never
    merged: ``find_loads_skipped_by_watermark`` reports them, and ``merge_if_newer`` does not have this limitation.
    """
    if not target.exists():
        target.replace(_get_latest_per_player(loads))
        return
    watermark = (
        high_watermark(target.read_with_replaced(), "_loaded_at") or EARLIEST_WATERMARK
    )
    batch = _get_latest_per_player(loads.filter(col("_loaded_at") > instant(watermark)))
    target.upsert(upsert(target.read(), batch, "player_id"))


def merge_if_newer(warehouse: Warehouse, loads: DataFrame) -> None:
    """Upsert landing rows without a watermark, overwriting only rows that are older by load time, then file name.

    Batches of whole files may arrive late, duplicated or out of order. Rows without an id or load time cannot be
    ordered, and each is written to a quarantine table once.
    """
    target = warehouse.table(LATEST_PLAYERS)
    quarantine = warehouse.table(UNMERGEABLE_LOADS)
    batch = _get_latest_per_player(loads.filter(models.has_id_and_time()))
    invalid_loads = loads.filter(~models.has_id_and_time()).withColumn(
        "load", models.load_order()
    )
    new_invalid_loads = get_rows_to_insert(
        invalid_loads,
        quarantine.read().withColumn("load", models.load_order()),
        ["load"],
    )
    version_columns = ["_loaded_at", "_file_name"]
    run_concurrently(
        warehouse.spark,
        lambda: target.upsert(
            upsert_if_newer(
                target.read(), batch, "player_id", version_columns, "merge_action"
            )
        ),
        lambda: quarantine.append(new_invalid_loads),
    )


def find_loads_skipped_by_watermark(loads: DataFrame, target: DataFrame) -> DataFrame:
    """Summarize, per player, the loads at or before the watermark that are newer than the target's row.

    ``loss_kind`` is ``missing`` if the player is not in the target, otherwise ``stale``. ``healed_later`` is true
    if a load after the watermark will update the player anyway.
    """
    watermark = instant(high_watermark(target, "_loaded_at"))
    loaded_at = col("_loaded_at")
    valid_loads = loads.filter(models.has_id_and_time()).select(
        col("id").alias("player_id"), loaded_at
    )
    latest_stored = target.groupBy("player_id").agg(
        F.max(loaded_at).alias("stored_loaded_at"), lit("stale").alias("loss_kind")
    )
    skipped = (
        join_lookup(
            valid_loads.filter(loaded_at <= watermark),
            latest_stored,
            "player_id",
            "left",
        )
        .filter("stored_loaded_at IS NULL OR _loaded_at > stored_loaded_at")
        .groupBy("player_id", coalesce("loss_kind", lit("missing")).alias("loss_kind"))
        .agg(
            count("*").alias("lost_rows"),
            F.max(loaded_at).alias("newest_lost_at"),
            F.max("stored_loaded_at").alias("stored_loaded_at"),
        )
    )
    pending_updates = (
        valid_loads.filter(loaded_at > watermark)
        .select("player_id", lit(True).alias("healed_later"))
        .distinct()
    )
    return skipped.join(pending_updates, "player_id", "left").fillna(
        False, "healed_later"
    )


def merge_players_incremental(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Seed the incremental table from ``player_stored``, merge newer loads into it, and return it."""
    target = (
        Warehouse(spark, root)
        .table(layers.INCREMENTAL)
        .seed(read_input(spark, data_dir, "player_stored"))
    )
    merge_since_watermark(target, read_input(spark, data_dir, "player_raw"))
    return target.read()


def merge_successive_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = PERIODIC_RUNS
) -> DataFrame:
    """Build the incremental table from scratch with one merge per run time, and return it.

    Each run reopens the table and relies only on persisted state, as a restarted process would.
    """
    warehouse = Warehouse(spark, root)
    loads = read_input(spark, data_dir, "player_raw")
    for clock in clocks:
        merge_since_watermark(
            warehouse.table(layers.INCREMENTAL),
            models.filter_loaded_before(loads, clock, untimed=True),
        )
    return warehouse.table(layers.INCREMENTAL).read()


def merge_newer_wins(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Merge the whole landing table into ``player_stored`` with ``merge_if_newer``, and return the target."""
    warehouse = Warehouse(spark, root)
    stored = read_input(spark, data_dir, "player_stored").withColumn(
        "merge_action", lit("kept")
    )
    target = warehouse.table(LATEST_PLAYERS).seed(stored)
    merge_if_newer(warehouse, read_input(spark, data_dir, "player_raw"))
    return target.read()


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loads permanently skipped by the strict watermark of ``player_stored``."""
    return find_loads_skipped_by_watermark(
        read_input(spark, data_dir, "player_raw"),
        read_input(spark, data_dir, "player_stored"),
    )
