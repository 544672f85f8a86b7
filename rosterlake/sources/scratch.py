"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.files import Folder, TemporaryFolder, parquet_writer

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder that is deleted when the Spark application exits."""
    return TemporaryFolder(get_checkpoint_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and providing size statistics."""
    folder = create_scratch_folder(rows.sparkSession)
    if scope := _current_scope.get():
        scope.callback(folder.discard)
    path = (folder / "rows").path
    parquet_writer(rows).save(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the scope. Results must be saved before then."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())


def materialize_once(
    transform: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Memoize ``transform`` for threads with the same input. The first call materializes it in the caller's scope."""
    caller_context = copy_context()
    lock = Lock()
    cache = []

    def get_or_materialize(rows: DataFrame) -> DataFrame:
        with lock:
            if not cache:
                cache.append(caller_context.run(materialize, transform(rows)))
        return cache[0]

    return get_or_materialize


def release(materialized_df: DataFrame) -> None:
    """Delete a table returned by ``materialize`` or ``materialize_with_cleanup``. It must not be read afterwards."""
    _materialized_folders.pop(materialized_df).discard()
