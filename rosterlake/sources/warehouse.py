"""A warehouse environment: a root folder with a landing area and one folder per layer."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.paths import LANDING_PREFIX
from rosterlake.layers import LAYERS
from rosterlake.sources.files import Folder
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.tables import Table, TableSpec


class Warehouse:
    """An environment that stores all its data under one root, isolating it from other environments.

    If no root is given, it uses a new scratch folder that is deleted when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if root is None else Folder(spark, root)
        )

    @property
    def drops(self) -> Folder:
        """The landing folder that the ingest job monitors for extracts."""
        return self.root / LANDING_PREFIX

    def environment(self, name: str) -> Warehouse:
        """Return a separate warehouse under this root, such as ``dev`` or ``prod``, with the same layers."""
        return Warehouse(self.spark, (self.root / name).path)

    def table(self, spec: TableSpec) -> Table:
        """Return the table at ``<root>/<layer>/<name>``."""
        return Table(self.root / spec.layer / spec.name, spec)

    def tables(self) -> list[Table]:
        """List all tables under the root. They are discovered by path, so their specs have no schema or key."""
        return [
            self.table(TableSpec(layer, name))
            for layer in LAYERS
            for name in (self.root / layer).names()
        ]

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table with ``df`` and return the stored rows."""
        return self.table(TableSpec(layer, name)).replace(df)

    def publish_view(self, spec: TableSpec) -> str:
        """Register a table's current snapshot as the temp view ``<root name>_<layer>_<name>`` and return that name."""
        environment = re.sub(
            r"\W", "_", self.root.path.rpartition("/")[2], flags=re.ASCII
        )
        view_name = f"{environment}_{spec.layer}_{spec.name}"
        self.table(spec).read().createOrReplaceTempView(view_name)
        return view_name

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return (self.root / "checkpoints" / name).path
