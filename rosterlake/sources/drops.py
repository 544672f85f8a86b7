"""Read and write CSV drops, the per-extract folders in the landing area."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from rosterlake import schemas
from rosterlake.functions.csv_records import DIALECT
from rosterlake.sources.files import Folder

# Most readers cannot split multiline CSV files, so files are limited to about 25 MB.
MAX_RECORDS_PER_FILE = 100_000

_CSV_OPTIONS = DIALECT | {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class DropResult:
    """The output folder and row count of an extract. If the count is zero, nothing was written."""

    folder: Folder
    row_count: int

    def read(self) -> DataFrame:
        """Read the accounts in the drop with their source data types."""
        return read_drops(self.folder.spark, [self.folder] if self.row_count else [])


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for the CSV dialect that ingestion expects."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )


def read_drops(spark: SparkSession, folders: list[Folder]) -> DataFrame:
    """Read accounts from drops written by this library. Nulls and empty strings are both read as null."""
    reader = spark.read.schema(schemas.EXTRACT).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv([folder.path for folder in folders], recursiveFileLookup=True)


def new_staging_folder(landing_root: Folder) -> Folder:
    """A new path to write a drop to. It lies beside the landing area, since every CSV file inside is loaded."""
    return landing_root.parent.unpublished()


def write_drop(df: DataFrame, landing_root: Folder, name: str) -> DropResult:
    """Write ``df`` to the landing folder ``name``, replacing any existing drop. Write nothing if ``df`` is empty.

    The folder becomes visible only once complete, and the previous drop is archived in ``_superseded`` next to the
    landing area. Rows are counted during the write to avoid a second pass.
    """
    target = landing_root / name
    if df.isEmpty():
        return DropResult(target, 0)
    staging_folder = new_staging_folder(landing_root)
    observation = Observation()
    csv_writer(df.observe(observation, count("*").alias("rows"))).save(
        staging_folder.path
    )
    if target.exists():
        target.move_to(landing_root.parent / "_superseded" / uuid.uuid4().hex)
    staging_folder.move_to(target)
    return DropResult(target, observation.get["rows"])
