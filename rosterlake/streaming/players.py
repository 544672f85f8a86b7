"""Streaming queries that maintain the player tables, tolerating out-of-order and duplicate landing rows.

Each ``follow_`` function takes a streaming DataFrame of landing rows, such as one returned by ``Table.read_stream``.
Where a function accepts ``clock``, it defaults to the current time, evaluated for each batch.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from rosterlake import layers, schemas
from rosterlake.functions.rules import matching_condition_names
from rosterlake.functions.times import utc_now
from rosterlake.operators.latest import first_per_key
from rosterlake.operators.merge import get_rows_to_insert
from rosterlake.operators.sequences import NextValue, apply_per_sequence, scan
from rosterlake.operators.skew import join_lookup
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.live_mart import LIVE_MART, refresh_mart
from rosterlake.schemas import PROVENANCE_COLUMNS, TRACKED_COLUMNS
from rosterlake.sources.scratch import materialize
from rosterlake.sources.tables import Table, TableSpec
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming.runner import (
    large_state_settings,
    replay_inputs,
    start_stream,
)

LIVE_STAGING = TableSpec(
    "silver",
    "stg_player_data_live",
    schemas.STAGING,
    key=("player_id",),
    nulls_match=True,
)
LIVE_HISTORY = TableSpec(
    "silver",
    "player_status_live",
    schemas.build_typed_schema(
        [
            "player_id",
            "valid_from",
            "valid_to",
            *TRACKED_COLUMNS,
            "_file_name",
            "_file_row",
        ]
    ),
    key=("player_id", "valid_from"),
    sorted_by="player_id",
)
ALERTS = TableSpec(
    layers.AUDIT,
    "compliance_alerts",
    schemas.build_typed_schema(["player_id", "reason", "_file_name", "_file_row"]),
    sorted_by="player_id",
)

# Landing columns required by each stream. Spark does not push column pruning from foreachBatch down to the source.
_HISTORY_INPUT_COLUMNS = ["id", *TRACKED_COLUMNS, *PROVENANCE_COLUMNS]
_ALERT_INPUT_COLUMNS = [
    "id",
    "birth_date",
    "created_date",
    "national_id",
    *PROVENANCE_COLUMNS,
]
_MART_INPUT_COLUMNS = (
    _ALERT_INPUT_COLUMNS
    + "email city currency verified gender regulatory_status national_id_type".split()
)


def follow_staging(
    warehouse: Warehouse,
    loads: DataFrame,
    clock: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the live staging table. The state holds the latest row per ID, so a batch processes only its rows."""
    latest = (
        loads.groupBy("id")
        .agg(max_by(struct("*"), models.load_order()).alias("row"))
        .select("row.*")
    )

    def upsert_staging(batch: DataFrame, _: str) -> None:
        # Omit the label: a replayed batch must rerun to commit its state, and it upserts the same players.
        warehouse.table(LIVE_STAGING).upsert(
            models.staged(models.cast_to_bronze(batch), clock or utc_now())
        )

    return start_stream(
        latest,
        warehouse,
        LIVE_STAGING.name,
        upsert_staging,
        every,
        large_state_settings(warehouse.spark),
    )


def _upsert_versions(history: Table, loads: DataFrame, label: str) -> None:
    """Merge a batch into its players' history, writing only new versions and those whose ``valid_to`` changed."""
    incoming = models.cast_to_bronze(loads).withColumnsRenamed(
        {"id": "player_id", "_loaded_at": "valid_from"}
    )
    earliest = incoming.groupBy("player_id").agg(F.min("valid_from").alias("earliest"))
    existing = join_lookup(history.read_near(incoming), earliest, "player_id", "inner")
    affected = existing.filter("valid_to IS NULL OR valid_to > earliest").drop(
        "earliest"
    )
    candidates = materialize(
        affected.unionByName(
            incoming.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
    )

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, history.spec.key, [desc("_file_name"), desc("_file_row"), asc("is_new")]
        )

    add_end_time = partial(scan, end=NextValue(col("valid_from")))
    versions = apply_per_sequence(
        candidates, "player_id", ["valid_from"], add_end_time, deduplicate_versions
    )
    changed = versions.filter("is_new OR valid_to IS DISTINCT FROM end")
    history.upsert(changed.withColumn("valid_to", col("end")), label)


def follow_history(
    warehouse: Warehouse, loads: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain one version per player and load timestamp. A late row updates the preceding version's ``valid_to``."""
    history = warehouse.table(LIVE_HISTORY)
    valid_loads = loads.select(*_HISTORY_INPUT_COLUMNS).filter(models.has_id_and_time())
    return start_stream(
        valid_loads,
        warehouse,
        LIVE_HISTORY.name,
        partial(_upsert_versions, history),
        every,
    )


def follow_mart(
    warehouse: Warehouse,
    loads: DataFrame,
    clock: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish the city mart after each batch, retracting the previous contribution of each changed player."""

    def process_batch(batch: DataFrame, label: str) -> None:
        refresh_mart(warehouse, batch, clock or utc_now(), label)

    return start_stream(
        loads.select(*_MART_INPUT_COLUMNS),
        warehouse,
        LIVE_MART.name,
        process_batch,
        every,
    )


def follow_alerts(
    warehouse: Warehouse, loads: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Emit one alert per player and reason, in the first batch with a matching row. Alerts are never retracted."""
    alerts = warehouse.table(ALERTS)
    reasons = matching_condition_names(
        {reason: col(flag) for reason, flag in models.EXCEPTION_FLAGS.items()}
    )
    violations = models.with_compliance_flags(
        models.cast_to_bronze(loads.filter("id IS NOT NULL"))
    ).select(
        col("id").alias("player_id"),
        explode(reasons).alias("reason"),
        "_file_name",
        "_file_row",
    )

    def append_new_alerts(batch: DataFrame, label: str) -> None:
        alerts.append(
            get_rows_to_insert(batch, alerts.read_near(batch), ["player_id", "reason"]),
            label,
        )

    return start_stream(violations, warehouse, ALERTS.name, append_new_alerts, every)


def stream_staging_upsert(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landing table into the live staging table and return the result."""
    warehouse = Warehouse(spark, root)
    replay_inputs(
        warehouse,
        follow_staging,
        data_dir,
        {"player_raw": schemas.LANDING.names},
        clock=AS_OF,
    )
    return warehouse.table(LIVE_STAGING).read()


def stream_status_history(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landing table into a history table with one version per load and return the result."""
    warehouse = Warehouse(spark, root)
    replay_inputs(
        warehouse, follow_history, data_dir, {"player_raw": _HISTORY_INPUT_COLUMNS}
    )
    return warehouse.table(LIVE_HISTORY).read().drop("_file_name", "_file_row")


def stream_city_mart(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landing table into the live city mart and return the result."""
    warehouse = Warehouse(spark, root)
    replay_inputs(
        warehouse,
        follow_mart,
        data_dir,
        {"player_raw": _MART_INPUT_COLUMNS},
        clock=AS_OF,
    )
    return warehouse.table(LIVE_MART).read().to(schemas.CITY_MART)


def stream_compliance_alerts(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landing table through the compliance rules and return all emitted alerts."""
    warehouse = Warehouse(spark, root)
    replay_inputs(
        warehouse, follow_alerts, data_dir, {"player_raw": _ALERT_INPUT_COLUMNS}
    )
    return warehouse.table(ALERTS).read()
