"""Streaming queries that monitor ingestion: volume, reloads, overdue files and load bursts.

Each ``follow_`` function takes a streaming DataFrame of landing rows, such as one returned by ``Table.read_stream``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from rosterlake import schemas
from rosterlake.functions.text import (
    FINGERPRINT_FIELDS,
    fingerprint,
    is_blank,
    lacks_at_sign,
)
from rosterlake.functions.times import interval, time_bucket
from rosterlake.layers import AUDIT
from rosterlake.operators.intervals import sum_points_in_intervals
from rosterlake.operators.merge import get_rows_to_insert, null_safe_semi_join
from rosterlake.operators.skew import get_shuffle_partitions
from rosterlake.plans import models
from rosterlake.plans.arrivals import is_file_created_event
from rosterlake.schemas import BIGINT, BOOLEAN, TIME, build_schema
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming.runner import (
    replay_inputs,
    small_state_settings,
    start_stream,
)

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"

# A file is overdue if none of its rows are loaded within this interval after its notice.
LOAD_DEADLINE = timedelta(minutes=10)

# Session gap: a longer interval between two loads of a player ends the burst.
BURST_GAP = timedelta(hours=6)

# Approximate maximum number of full records sorted per task. Larger batches use more tasks.
RECORDS_PER_TASK = 200_000


def _audit_table_spec(
    name: str, key: tuple[str, ...] = (), sorted_by: str | None = None, **columns
) -> TableSpec:
    return TableSpec(
        AUDIT, name, build_schema(columns, **columns), key, sorted_by=sorted_by
    )


LOAD_WINDOWS = _audit_table_spec(
    "load_windows",
    key=("window_start",),
    window_start=TIME,
    window_end=TIME,
    **dict.fromkeys(
        ["loaded_rows", "null_id_rows", "invalid_email_rows", "no_document_rows"],
        BIGINT,
    ),
)
FILE_LOADS = _audit_table_spec(
    "file_loads",
    sorted_by="object_key",
    object_key=schemas.TEXT,
    time=TIME,
    weight=BIGINT,
)
NOTICE_OUTCOMES = _audit_table_spec(
    "notice_outcomes",
    key=("object_key", "notice_id"),
    sorted_by="object_key",
    notice_id=BIGINT,
    object_key=schemas.TEXT,
    event_time=TIME,
    rows_in_time=BIGINT,
    first_loaded_at=TIME,
    overdue=BOOLEAN,
)
LOAD_BURSTS = _audit_table_spec(
    "load_bursts",
    key=("player_id",),
    sorted_by="player_id",
    player_id=schemas.TEXT,
    first_loaded_at=TIME,
    last_loaded_at=TIME,
    loaded_rows=BIGINT,
)
DISTINCT_RECORDS = TableSpec(
    "raw",
    "player_data_distinct",
    StructType(
        [*schemas.LANDING, *(StructField(name, BIGINT) for name in FINGERPRINT_FIELDS)]
    ),
    sorted_by="_file_name",
)


def follow_load_windows(
    warehouse: Warehouse, loads: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain row and defect counts over sliding windows. The state grows by one small row every five minutes."""
    metrics = loads.groupBy(F.window("_loaded_at", WINDOW_LENGTH, WINDOW_SLIDE)).agg(
        count("*").alias("loaded_rows"),
        count_if(col("id").isNull()).alias("null_id_rows"),
        count_if(lacks_at_sign(col("email"))).alias("invalid_email_rows"),
        count_if(is_blank("national_id")).alias("no_document_rows"),
    )
    updates = metrics.selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    )
    table = warehouse.table(LOAD_WINDOWS)
    settings = small_state_settings()
    # Omit the label: a replayed batch must rerun to commit its state, and the upsert is idempotent.
    return start_stream(
        updates,
        warehouse,
        LOAD_WINDOWS.name,
        lambda batch, _: table.upsert(batch),
        every,
        settings,
    )


def follow_distinct_records(
    warehouse: Warehouse, loads: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate records on every column except the load timestamp, no matter how far apart they arrive.

    Previously written records are tracked by a fingerprint in the output table, which avoids an unbounded state
    store. Duplicates always share a source file, so only the existing rows for the batch's files are read.
    """
    target = warehouse.table(DISTINCT_RECORDS)
    record_fingerprint = fingerprint(
        name for name in schemas.LANDING.names if name != "_loaded_at"
    )

    def append_new_records(batch: DataFrame, label: str) -> None:
        hashed = batch.withColumn("record", record_fingerprint).select(
            *batch.columns, "record.*"
        )
        num_partitions = max(
            get_shuffle_partitions(batch), batch.count() // RECORDS_PER_TASK + 1
        )
        # Force a sort-merge join. Spark underestimates the size of two columns projected from a wide table and
        # would otherwise broadcast millions of fingerprints.
        existing = target.read_near(batch).hint("merge")
        target.append(
            get_rows_to_insert(
                hashed.repartition(num_partitions, *FINGERPRINT_FIELDS),
                existing,
                FINGERPRINT_FIELDS,
            ),
            label,
        )

    return start_stream(
        loads, warehouse, DISTINCT_RECORDS.name, append_new_records, every
    )


def follow_notices(
    warehouse: Warehouse,
    notices: DataFrame,
    loads: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """For each file-created notice, track how many of the file's rows were loaded within the deadline.

    Either stream can lag the other indefinitely, so a stream-stream join would need unbounded state. Instead, loads
    are stored as counts per file and timestamp, and each batch re-evaluates the notices for its files.
    """
    file_loads = warehouse.table(FILE_LOADS)
    outcomes = warehouse.table(NOTICE_OUTCOMES)
    notice_events = notices.filter(is_file_created_event()).selectExpr(
        "object_key", "event_time AS time", "notice_id"
    )
    load_events = loads.filter("_loaded_at IS NOT NULL").selectExpr(
        "_file_name AS object_key", "_loaded_at AS time"
    )

    def upsert_outcomes(batch: DataFrame, label: str) -> None:
        counts = (
            batch.filter("notice_id IS NULL")
            .groupBy("object_key", "time")
            .agg(count("*").alias("weight"))
        )
        new_notices = batch.filter("notice_id IS NOT NULL")
        files = (
            file_loads.append(counts, label)
            .select("object_key")
            .union(new_notices.select("object_key"))
        )
        existing_outcomes = null_safe_semi_join(
            outcomes.read_near(files), files, "object_key"
        )
        existing_notices = existing_outcomes.select(
            "object_key", "event_time", "notice_id"
        )
        start = col("time")
        deadlines = (
            new_notices.union(existing_notices)
            .distinct()
            .select(
                "object_key",
                "notice_id",
                start.alias("start"),
                (start + interval(LOAD_DEADLINE)).alias("end"),
            )
        )
        points = null_safe_semi_join(file_loads.read_near(files), files, "object_key")
        updates = sum_points_in_intervals(deadlines, points, "object_key").withColumn(
            "overdue", col("weight") == 0
        )
        column_mapping = {
            "start": "event_time",
            "weight": "rows_in_time",
            "first_time": "first_loaded_at",
        }
        outcomes.upsert(updates.withColumnsRenamed(column_mapping), label)

    events = notice_events.unionByName(load_events, allowMissingColumns=True)
    return start_stream(events, warehouse, NOTICE_OUTCOMES.name, upsert_outcomes, every)


def follow_bursts(
    warehouse: Warehouse, loads: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Sessionize each player's loads into bursts, retaining single loads since late rows may extend or merge them.

    All loads in a time bucket of length ``BURST_GAP`` belong to the same burst. Each batch is therefore
    pre-aggregated to a few intervals per player and day before the shuffle, however many rows a player has.
    """
    bursts = warehouse.table(LOAD_BURSTS)
    start = col("first_loaded_at")
    end = col("last_loaded_at")
    agg_exprs = [
        F.min(start).alias("first_loaded_at"),
        F.max(end).alias("last_loaded_at"),
        F.sum("loaded_rows").alias("loaded_rows"),
    ]
    window = Window.partitionBy("player_id").orderBy(start)
    exceeds_gap = start > F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(BURST_GAP)

    def upsert_bursts(batch: DataFrame, label: str) -> None:
        incoming = (
            batch.groupBy("player_id", time_bucket(start, BURST_GAP).alias("slot"))
            .agg(*agg_exprs)
            .drop("slot")
        )
        intervals = incoming.unionByName(
            null_safe_semi_join(bursts.read_near(batch), batch, "player_id")
        )
        sessionized = intervals.withColumn("starts", exceeds_gap).withColumn(
            "burst", count_if("starts").over(window)
        )
        bursts.upsert(sessionized.groupBy("player_id", "burst").agg(*agg_exprs), label)

    single_loads = loads.filter(models.has_id_and_time()).selectExpr(
        "id AS player_id",
        "_loaded_at AS first_loaded_at",
        "_loaded_at AS last_loaded_at",
        "1 AS loaded_rows",
    )
    return start_stream(single_loads, warehouse, LOAD_BURSTS.name, upsert_bursts, every)


def stream_load_windows(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landing table and return row and defect counts over ten-minute sliding windows."""
    warehouse = Warehouse(spark, root)
    replay_inputs(
        warehouse,
        follow_load_windows,
        data_dir,
        {"player_raw": ["id", "email", "national_id", "_loaded_at"]},
    )
    return warehouse.table(LOAD_WINDOWS).read()


def stream_drop_reloads(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landing table and return the deduplicated CSV records."""
    warehouse = Warehouse(spark, root)
    replay_inputs(
        warehouse,
        follow_distinct_records,
        data_dir,
        {"player_raw": schemas.LANDING.names},
    )
    return warehouse.table(DISTINCT_RECORDS).read().drop(*FINGERPRINT_FIELDS)


def stream_notice_load_match(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the file notices and the landing table, and return whether each notice's file was loaded on time."""
    warehouse = Warehouse(spark, root)
    inputs = {
        "file_notices": schemas.FILE_NOTICES.names,
        "player_raw": schemas.PROVENANCE_COLUMNS,
    }
    replay_inputs(warehouse, follow_notices, data_dir, inputs)
    return warehouse.table(NOTICE_OUTCOMES).read()


def stream_load_bursts(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landing table and return the per-player bursts that span more than one load timestamp."""
    warehouse = Warehouse(spark, root)
    replay_inputs(
        warehouse,
        follow_bursts,
        data_dir,
        {"player_raw": ["id", *schemas.PROVENANCE_COLUMNS]},
    )
    return (
        warehouse.table(LOAD_BURSTS).read().filter("first_loaded_at < last_loaded_at")
    )
