"""Versioned Parquet tables that support overwrite, append and upsert with concurrent readers.

Plain Parquet has no MERGE, and overwriting a folder deletes the old data before the new data is committed. Each
write is therefore one Spark job into a new version folder, and a manifest lists the folders that make up the table::

    gold/dim_players/table_version=00000007-full/
    silver/player_data_incremental/table_version=00000001-full/
    silver/player_data_incremental/table_version=00000002-changes/

An upsert writes only the keys it changes. Tables support one writer at a time, and writes never delete files.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from rosterlake.operators.key_ranges import build_key_range_filter
from rosterlake.sources.files import MAX_FILES_PER_BATCH, Folder, parquet_writer
from rosterlake.sources.versions import (
    ADDED,
    CHANGES,
    FULL,
    MERGED,
    SETTLED,
    VERSION_COLUMN,
    Version,
    VersionLog,
)

# After this many upserts, mutable rows are compacted into a full version to keep reads cheap.
MAX_CHANGE_VERSIONS = 12

# Number of appends compacted into one version. Compacted versions are merged again at the same threshold.
APPENDS_PER_MERGE = 32

# Small Parquet pages let readers of a sorted table skip all but a few thousand rows per file.
_SORTED_PAGE_ROWS = 2_000


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema and write settings.

    ``key`` is required only for upserts. As in SQL, null keys never match unless ``nulls_match`` is set.
    ``replaceable`` is an optional SQL predicate limiting which stored rows an upsert replaces. It must never be null.
    ``sorted_by`` is the string column that files are sorted by, for ``Table.read_near``.
    If ``schema`` is omitted, the table uses the schema of the data written to it.
    """

    layer: str
    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    nulls_match: bool = False
    replaceable: str | None = None
    sorted_by: str | None = None


def _filter_by_kind(kind: str, versions: list[Version]) -> list[Version]:
    return [version for version in versions if version.kind == kind]


def _filter_unsettled(versions: list[Version]) -> list[Version]:
    return [version for version in versions if version.kind != SETTLED]


def from_records(
    spark: SparkSession, records: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame, such as a run log entry, that needs no Python worker to evaluate."""
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    ).coalesce(1)


class Table:
    """A versioned table. All state is stored in its folder, so a new process can resume where another stopped.

    Writes accept an optional ``label``, such as a run timestamp or batch ID, as an idempotency key. Repeating
    a write with the same label is a no-op, so retried runs and replayed micro-batches are safe.
    Each write returns the rows of its own version, read back from storage.
    """

    def __init__(self, folder: Folder, spec: TableSpec):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self.log = VersionLog(folder)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.log.current())

    def read(self) -> DataFrame:
        """Read the current snapshot, which is isolated from later writes. Empty before the first write."""
        versions = self.log.current()
        replaceable = self.spec.replaceable
        if not replaceable or not _filter_by_kind(CHANGES, versions):
            return self._merged(versions)
        immutable_df = self._rows_of(versions).where(f"NOT ({replaceable})")
        return (
            self._merged(_filter_unsettled(versions))
            .where(replaceable)
            .union(immutable_df)
        )

    def read_replaceable(self) -> DataFrame:
        """Read the current rows that an upsert can still replace."""
        return self._merged(_filter_unsettled(self.log.current())).where(
            self.spec.replaceable or "true"
        )

    def read_with_replaced(self) -> DataFrame:
        """Read the current rows plus some superseded ones. Avoids a join, so it is cheaper for computing a maximum."""
        return self._rows_of(self.log.current())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read current rows whose ``sorted_by`` value is in ``df``, using data skipping. May return a few extras."""
        return (
            self.read().where(build_key_range_filter(df, self.spec.sorted_by))
            if self.exists()
            else self.read()
        )

    def read_stream(self) -> DataFrame:
        """Stream an append-only table, emitting each committed row once regardless of later compaction."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH
        )
        is_stream_input = self.log.follow(col("_metadata.file_path"))
        return (
            reader.schema(self.spec.schema)
            .parquet(self.folder.path)
            .where(is_stream_input)
        )

    def as_sql(self) -> str:
        """Build a SQL query equivalent to ``read`` that runs in any Spark session without this library."""
        versions = self.log.current()
        columns = ", ".join(f"`{name}`" for name in self.spec.schema.names)

        def build_union_sql(selected: list[Version]) -> str:
            paths = [
                (version.number, version.folder.qualified_path().replace("`", "``"))
                for version in selected
            ]
            return " UNION ALL ".join(
                f"SELECT *, {number} AS _number FROM parquet.`{path}`"
                for number, path in paths
            )

        query = f"SELECT {columns} FROM ({build_union_sql(versions)}) AS older"
        if changes := _filter_by_kind(CHANGES, versions):
            keys = ", ".join(self.spec.key)
            eq_operator = "<=>" if self.spec.nulls_match else "="
            latest = f"SELECT {keys}, max(_number) AS _replaced_in FROM ({build_union_sql(changes)}) GROUP BY {keys}"
            conditions = [
                f"older.{name} {eq_operator} newest.{name}" for name in self.spec.key
            ]
            conditions += [
                "_number < _replaced_in",
                f"({self.spec.replaceable or 'true'})",
            ]
            query += f" ANTI JOIN ({latest}) AS newest ON {' AND '.join(conditions)}"
        return query

    def builds(self) -> list[tuple[str | None, DataFrame]]:
        """Return the label and rows of each retained full version, oldest first."""
        return [
            (version.label, self._rows_of([version])) for version in self.log.builds()
        ]

    def written_as(self, label: str) -> DataFrame | None:
        """Return the rows written with ``label`` (empty if they have expired), or None if the label is unused."""
        version = self.log.labelled(label)
        return version and self._rows_of([version] if version.folder.exists() else [])

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``. A failed write leaves the table unchanged."""
        return self._write(df, FULL, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        while len(tail := self.log.current()[-APPENDS_PER_MERGE:]) == APPENDS_PER_MERGE:
            if len({(version.kind, version.writes) for version in tail}) > 1 or tail[
                0
            ].kind not in (ADDED, MERGED):
                break
            self._merge(tail)
        return self._write(df, ADDED, label)

    def replace_with_records(self, records: Iterable[tuple]) -> DataFrame:
        """Overwrite the table with a few metadata records, given as tuples in schema order."""
        return self.replace(from_records(self.spark, records, self.spec.schema))

    def append_records(self, records: Iterable[tuple]) -> DataFrame:
        """Append a few metadata records, given as tuples in schema order."""
        return self.append(from_records(self.spark, records, self.spec.schema))

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``df``, replacing all replaceable rows with matching keys and inserting rows with new keys."""
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert on")
        versions = self.log.current()
        if len(_filter_by_kind(CHANGES, versions)) >= MAX_CHANGE_VERSIONS:
            settled_versions = _filter_by_kind(SETTLED, versions)
            if self.spec.replaceable:
                immutable_df = self._rows_of(_filter_unsettled(versions)).where(
                    f"NOT ({self.spec.replaceable})"
                )
                settled_versions.append(self._store(immutable_df, SETTLED))
            self.log.commit(
                [*settled_versions, self._store(self.read_replaceable(), FULL)]
            )
        return self._write(df, CHANGES if versions else FULL, label)

    def seed(self, df: DataFrame) -> Table:
        """Initialize the table from ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)
        return self

    def merge_small_files(self, threshold_bytes: int) -> None:
        """Compact appended versions whose average file size is below ``threshold_bytes``. The data is unchanged."""
        versions = self.log.current()
        sizes = {
            version: version.folder.size()
            for version in versions
            if version.kind in (ADDED, MERGED)
        }
        candidates = [
            version
            for version, size in sizes.items()
            if size.bytes < threshold_bytes * (size.files - 1)
        ]
        if len(candidates) > 1 and not _filter_by_kind(CHANGES, versions):
            self._merge(candidates)

    def _merge(self, appends: list[Version]) -> None:
        partitions = (
            sum(version.folder.size().bytes for version in appends) // 2**27 + 1
        )
        retained = [v for v in self.log.current() if v not in appends]
        writes = sum(v.writes for v in appends)
        self.log.commit(
            [
                *retained,
                self._store(
                    self._rows_of(appends).coalesce(partitions), MERGED, writes=writes
                ),
            ]
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        if label and (existing_df := self.written_as(label)) is not None:
            return existing_df
        if self.spec.schema:
            df = df.to(self.spec.schema)
        retained = [] if kind == FULL else self.log.current()
        version = self._store(df, kind, label)
        self.log.commit([*retained, version])
        return self.spark.read.schema(df.schema).parquet(version.folder.path)

    def _store(
        self, df: DataFrame, kind: str, label: str | None = None, writes: int = 1
    ) -> Version:
        version = self.log.new_version(kind, label, writes)
        sort_by = self.spec.sorted_by
        options = {"parquet.page.row.count.limit": _SORTED_PAGE_ROWS} if sort_by else {}
        parquet_writer(df.sortWithinPartitions(sort_by) if sort_by else df).options(
            **options
        ).save(version.draft.path)
        return version

    def _scan(self, versions: list[Version]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.folder.path)
        if self.spec.schema:
            reader = reader.schema(
                StructType(
                    [*self.spec.schema, StructField(VERSION_COLUMN, StringType())]
                )
            )
        return reader.parquet(*(version.folder.path for version in versions))

    def _rows_of(self, versions: list[Version]) -> DataFrame:
        if versions:
            return self._scan(versions).drop(VERSION_COLUMN)
        if not self.spec.schema:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return self.spark.read.schema(self.spec.schema).parquet().where("false")

    def _merged(self, versions: list[Version]) -> DataFrame:
        """Merge ``versions`` on read, dropping rows superseded by a later upsert of the same key."""
        changes = _filter_by_kind(CHANGES, versions)
        if not changes:
            return self._rows_of(versions)
        number = substring_index(VERSION_COLUMN, "-", 1).cast("int")
        last_change_idx = versions.index(changes[-1])
        latest_df = (
            self._scan(changes)
            .groupBy(*self.spec.key)
            .agg(F.max(number).alias("replaced_in"))
        )
        if not self.spec.nulls_match:
            latest_df = latest_df.dropna()
        keys_match = [
            col(f"older.{name}").eqNullSafe(col(f"newest.{name}"))
            for name in self.spec.key
        ]
        older_df = self._scan(versions[:last_change_idx]).alias("older")
        current_df = older_df.join(
            latest_df.alias("newest"),
            [*keys_match, number < col("replaced_in")],
            "left_anti",
        )
        return current_df.drop(VERSION_COLUMN).union(
            self._rows_of(versions[last_change_idx:])
        )
