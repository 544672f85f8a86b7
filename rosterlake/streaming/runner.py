"""Helpers for starting streaming queries and replaying stored tables as streams."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from rosterlake.sources.files import parquet_writer
from rosterlake.sources.inputs import resolve_input_location, read_input, stream_input
from rosterlake.sources.scratch import scratch_scope
from rosterlake.sources.warehouse import Warehouse

REPLAY_BATCH_COUNT = 3


def small_state_settings() -> dict[str, str]:
    """Return settings for state that does not grow with data volume. Each state partition costs a commit per batch."""
    return {"spark.sql.shuffle.partitions": "4"}


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that store state in RocksDB instead of on the heap. Session settings take precedence."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return {name: spark.conf.get(name, default) for name, default in defaults.items()}


def _with_isolated_session(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the stream to a copy of its session so that its session-level ``settings`` do not affect other jobs."""
    shared = stream.sparkSession
    isolated = stream.sparkSession.newSession()
    view = f"stream_{uuid.uuid4().hex}"
    for name, value in (
        shared.conf.getAll | dict(settings)
    ).items() - isolated.conf.getAll.items():
        isolated.conf.set(name, value)
    stream.createGlobalTempView(view)
    try:
        return isolated.table(
            f"{isolated.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        isolated.catalog.dropGlobalTempView(view)


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, str], object],
    every: timedelta | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` with each micro-batch and a label that is stable across replays.

    ``every`` is the trigger interval; by default, the query processes all available input and stops. In both cases
    it resumes from its checkpoint in the warehouse. For aggregations, each batch contains only the updated groups.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = (
            batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            or name
        )
        with scratch_scope():
            apply_batch(batch, f"{query_id.partition('-')[0]}_{batch_id}")

    # Cap file listing parallelism. By default, Spark starts one task per file in a batch just to look up its size.
    parallelism = str(warehouse.spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    writer = _with_isolated_session(
        stream, {**listing_settings, **(settings or {})}
    ).writeStream.outputMode("update")
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return (
        writer.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=warehouse.stream_checkpoint(name))
    )


class ReplaySource:
    """A copy of an input table, split into numbered partitions that are delivered to a job's stream one at a time."""

    def __init__(self, warehouse: Warehouse, job_name: str, data_dir: str, name: str):
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._name = name
        self._folder = warehouse.root / "replay" / job_name / name

    def exist(self) -> bool:
        """Return whether the partitioned copy has already been written."""
        return (self._folder / "waiting").exists()

    def deal(self, columns: Sequence[str], partition_expr: Column) -> DataFrame:
        """Write the partitioned copy if missing and return its stream. The input must not change once copied."""
        df = read_input(self._spark, self._data_dir, self._name).select(*columns)
        pending_dir = self._folder / "waiting"
        source_size = str(
            resolve_input_location(self._spark, self._data_dir, self._name).size()
        ).encode()
        if not self.exist():
            temp_dir = self._folder.unpublished()
            parquet_writer(df.withColumn("delivery", partition_expr)).partitionBy(
                "delivery"
            ).save(temp_dir.path)
            (temp_dir / "_origin").write_bytes(source_size)
            temp_dir.move_to(pending_dir)
        if (pending_dir / "_origin").read_bytes() != source_size:
            raise ValueError(
                f"{self._name} has changed since it was replayed into this root; use a new root"
            )
        reader = self._spark.readStream.schema(df.schema)
        return reader.parquet(
            (self._folder / "inbox").create().path, recursiveFileLookup=True
        )

    def deliver(self, partition_id: int) -> None:
        """Move a partition into the stream's input directory, unless it is empty or already delivered."""
        if (
            pending_dir := self._folder / "waiting" / f"delivery={partition_id}"
        ).exists():
            pending_dir.move_to(self._folder / "inbox" / str(partition_id))


def replay_inputs(
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    data_dir: str,
    inputs: Mapping[str, Sequence[str]],
    **options,
) -> None:
    """Replay stored tables through ``start_query(warehouse, *streams, **options)``, delivering each row once.

    ``inputs`` maps table names to columns. A directory with any number of files is streamed in place, file by file,
    and later calls pick up new files. A table stored as a plain file cannot grow, and Spark cannot split it across
    batches, so its rows are hash-partitioned and the query is restarted for each partition.
    """
    spark = warehouse.spark
    streams = []
    replay_sources = []
    for name, columns in inputs.items():
        source = ReplaySource(warehouse, start_query.__name__, data_dir, name)
        if source.exist() or resolve_input_location(spark, data_dir, name).is_file():
            streams.append(
                source.deal(columns, pmod(xxhash64("*"), REPLAY_BATCH_COUNT))
            )
            replay_sources.append(source)
        else:
            streams.append(
                stream_input(spark, data_dir, name, REPLAY_BATCH_COUNT).select(*columns)
            )
    for partition_id in range(REPLAY_BATCH_COUNT if replay_sources else 1):
        for source in replay_sources:
            source.deliver(partition_id)
        start_query(warehouse, *streams, **options).awaitTermination()
