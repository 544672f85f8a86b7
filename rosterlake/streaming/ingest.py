"""Exactly-once ingestion of CSV files from the landing area into the string-typed landing table."""

import logging
import time
from datetime import datetime, timedelta
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from rosterlake import layers, schemas
from rosterlake.functions.paths import is_loadable
from rosterlake.functions.times import instant, utc_now
from rosterlake.plans.steps import run_concurrently
from rosterlake.sources import landing
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming.runner import start_stream

log = logging.getLogger(__name__)

REJECTED_RECORDS = TableSpec(
    layers.AUDIT,
    "rejected_records",
    schemas.build_schema(
        "file_name line_no reason field_count line_text".split(),
        line_no=schemas.BIGINT,
        field_count=schemas.INT,
    ),
)


def start_landing_ingest(
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append the records of each new file to the landing table, with the file name and load timestamp.

    The first record of each file is its header. Records without exactly 24 well-formed fields go to the rejected
    records table without failing the stream. ``loaded_at`` overrides the current time when replaying past days.
    """

    def ingest_batch(batch: DataFrame, label: str) -> None:
        try:
            records = landing.extract_records(batch.persist())
            parsed = landing.parse_records(records.filter(landing.is_accepted()))
            timestamped = parsed.withColumn(
                "_loaded_at", instant(loaded_at or utc_now())
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.table(layers.LANDING).append(timestamped, label),
                lambda: warehouse.table(REJECTED_RECORDS).append(
                    records.filter(~landing.is_accepted()), label
                ),
            )
        finally:
            batch.unpersist()

    landing.copy_to_escaped_paths(warehouse.root)
    stream = start_stream(
        landing.stream_text(warehouse.root), warehouse, "ingest", ingest_batch, every
    )
    if every is not None:
        Thread(
            target=_poll_unreadable_files, args=(warehouse, stream, every), daemon=True
        ).start()
    return stream


def _poll_unreadable_files(
    warehouse: Warehouse, stream: StreamingQuery, every: timedelta
) -> None:
    """While the stream is active, poll for files that Spark cannot list, since they never trigger a micro-batch."""
    while stream.isActive:
        try:
            landing.copy_to_escaped_paths(warehouse.root)
        except Exception:
            log.exception(
                "could not look for files with unreadable names; trying again in %s",
                every,
            )
        time.sleep(every.total_seconds())


def load_new_files(warehouse: Warehouse, loaded_at: datetime | None = None) -> None:
    """Ingest the files that have arrived since the last load, blocking until they are in the landing table."""
    start_landing_ingest(warehouse, loaded_at).awaitTermination()


def unloadable_records(lines: DataFrame) -> DataFrame:
    """Return the archived records (``schemas.LANDING_LINES``) that ingestion will reject, with the reason."""
    pending_lines = lines.filter(is_loadable(col("file_name")))
    headers = pending_lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    rejected = landing.validate_records(pending_lines).filter(~landing.is_accepted())
    return rejected.join(headers, ["file_name", "line_no"], "left_anti")


def ingest_csv_to_raw(
    spark: SparkSession, data_dir: str, *, root: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Restore the files in ``landing_lines`` to the landing area, ingest them, and return the landing table.

    The files are split into ``deliveries`` batches, and the stream is stopped and restarted between batches.
    """
    warehouse = Warehouse(spark, root)
    lines = read_input(spark, data_dir, "landing_lines")
    for delivery in range(deliveries):
        landing.restore_files(
            lines.filter(pmod(xxhash64("file_name"), deliveries) == delivery),
            warehouse.root,
        )
        load_new_files(warehouse)
    return warehouse.table(layers.LANDING).read().drop("_file_row")


def csv_reject_quarantine(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate pending CSV records before ingestion and quarantine the invalid ones."""
    rejects = unloadable_records(read_input(spark, data_dir, "landing_lines"))
    return Warehouse(spark, root).store(layers.AUDIT, "unloadable_records", rejects)
