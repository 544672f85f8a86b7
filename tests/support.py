"""Test helpers for building small input tables and comparing results.

All names, ID documents, phone numbers and addresses in the tests are synthetic.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake import schemas
from rosterlake.sources.files import Folder
from rosterlake.sources.inputs import INPUT_SCHEMAS
from rosterlake.sources.tables import Table, TableSpec

# Minimum row count for a key to qualify as a hot key in the test session.
MIN_HOT_ROWS = 30

_file_row_counter = count(1)


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def load(id: str | None, loaded_at: str | None = "2025-06-01", **changes) -> dict:
    """Build a landing row that defaults to a valid adult player with a unique ``_file_row``."""
    return {
        "id": id,
        "regulatory_status": "ABIERTO",
        "birth_date": "1990-05-12",
        "created_date": "2025-01-01 10:00:00",
        "email": "someone@mail.example",
        "city": "Alba",
        "currency": "PEN",
        "verified": "true",
        "national_id": "12345678",
        "_file_name": "landing/players/dwh_player_20250601_000000/part-0.csv",
        "_loaded_at": at(loaded_at),
        "_file_row": next(_file_row_counter),
    } | changes


def make_account_row(user_id: str, created_at: str | None, **changes) -> dict:
    """Build a source account row that passes the extract filters by default."""
    return {
        "user_id": user_id,
        "created_date": at(created_at),
        "company": "OLI",
        "currency": "PEN",
        "regulatory_status": "ABIERTO",
        "birthday": at("1990-05-12").date(),
        "email": "someone@mail.example",
        "national_id": "12345678",
        "city": "Alba",
    } | changes


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def landing_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a landing DataFrame from rows built with ``load``."""
    return create_df(spark, schemas.LANDING, rows)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """A DataFrame of tuples, with columns like ``"key string, time int"``."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(
        spark, schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to the values and return a mapping of input to output."""
    input_df = table(
        spark, f"value {data_type}", [(value,) for value in values]
    ).repartition(1)
    return dict(input_df.select("value", function(col("value"))).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_files_with_mtime(folder: Folder) -> set[tuple[Path, int]]:
    """List files recursively with their modification times."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


@contextmanager
def failing_after_write(spec: TableSpec) -> Iterator[None]:
    """Inject a failure after the first successful append or upsert to the table, and assert that it propagates."""

    def inject_failure(write):
        def write_and_crash(self, *args):
            result = write(self, *args)
            if self.spec == spec:
                raise RuntimeError("made to crash")
            return result

        return write_and_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made to crash"
    ):
        patch.setattr(Table, "append", inject_failure(Table.append))
        patch.setattr(Table, "upsert", inject_failure(Table.upsert))
        yield


@contextmanager
def failing_rename(part_of_target: str) -> Iterator[None]:
    """Fail any rename whose target path contains ``part_of_target``, and assert that the error propagates."""
    original_move = Folder.move_to

    def move_or_crash(source: Folder, target: Folder) -> None:
        if part_of_target in target.path:
            raise RuntimeError("made to crash")
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made to crash"
    ):
        patch.setattr(Folder, "move_to", move_or_crash)
        yield


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) if isinstance(value, float) else value for value in row]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        stage_id = (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )
        jvm_context.listenerBus().waitUntilEmpty()
        return stage_id

    start_stage_id = run_marker_stage()
    action()
    stage_ids = filter(tracker.getStageInfo, range(start_stage_id, run_marker_stage()))
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
