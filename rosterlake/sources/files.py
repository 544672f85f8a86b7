"""Directory operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Maximum number of files per streaming micro-batch; remaining files are read in later batches.
MAX_FILES_PER_BATCH = 20_000


class FolderSize(NamedTuple):
    """File count and total size of a folder."""

    files: int
    bytes: int

    def __str__(self) -> str:
        return f"{self.files} files, {self.bytes} bytes"


class Folder:
    """A folder accessed through the session's Hadoop configuration. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._file_system = self._file_system
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self.path.rpartition("/")[0])

    def qualified_path(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._file_system.makeQualified(self._location).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._location).toUri().getPath()

    def arrow_address(self) -> str:
        """Return a URI for ``pyarrow.fs.FileSystem.from_uri``, for tasks that choose their output file names."""
        uri = urlsplit(self.qualified_path())
        return f"{uri.scheme.replace('s3a', 's3')}://{uri.netloc}{quote(self.absolute_path())}"

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a small file to this path, which must not already exist."""
        temp_file = self.parent.unpublished()
        with closing(self._file_system.create(temp_file._location)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._location)

    def size(self) -> FolderSize:
        """Return the recursive file count and total size of this path, which must exist."""
        summary = self._file_system.getContentSummary(self._location)
        return FolderSize(summary.getFileCount(), summary.getLength())

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        return sorted(self._entries()) if self.exists() else []

    def walk(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files, including hidden ones."""
        for name, is_folder in self._entries().items():
            yield from (
                (f"{name}/{path}" for path in (self / name).walk())
                if is_folder
                else [name]
            )

    def _entries(self) -> dict[str, bool]:
        """Map each child name to whether it is a folder. Fetches the listing as text to avoid per-entry JVM calls."""
        statuses = self._file_system.listStatus(self._location)
        seq = self._java("scala.collection.immutable.ArraySeq")
        arrays = (
            self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
            statuses,
        )
        paths, status_texts = (
            filter(None, seq.unsafeWrapArray(array).mkString("\0").split("\0"))
            for array in arrays
        )
        return {
            path.rpartition("/")[2]: "; isDirectory=true;" in text
            for path, text in zip(paths, status_texts)
        }

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def unpublished(self) -> Folder:
        """Return a unique staging path in this folder. The leading underscore hides it from Spark readers."""
        return self / f"_unpublished_{uuid.uuid4().hex}"

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A folder that the current run will create, so it must not exist yet. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class TemporaryFolder(OwnedFolder):
    """A randomly named folder, created immediately and deleted on application exit unless discarded earlier."""

    def __init__(self, parent: Folder):
        super().__init__(parent, f"scratch_{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._location)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that emits a ``_SUCCESS`` marker.

    Most account columns have high cardinality. A small dictionary page size makes them fall back to plain encoding
    early, which makes writes much faster and files only slightly larger.
    """
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        "parquet.dictionary.page.size": 64 * 2**10,
    }
    return df.write.format("parquet").options(**options)
