"""Stable SQL names for an environment's models, such as ``prod_gold.dim_players``.

A name is a view in Spark's catalog over the very folders of a finished build, so every session of the application
sees it, and with a metastore every other application too. The definitions are also kept under the environment's root.
"""

import re

from rosterlake import layers
from rosterlake.schemas import build_schema
from rosterlake.sources.files import Folder
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

PUBLISHED_VIEWS = TableSpec(
    layers.CONTROL,
    "published_names",
    build_schema(["environment", "layer", "model", "query"]),
)


def get_view_name(environment: str, spec: TableSpec) -> str:
    """Return the qualified view name of a model in an environment."""
    return f"{environment}_{spec.layer}.{spec.name}"


def publish_views(warehouse: Warehouse, environment: str) -> list[str]:
    """Point the environment's views at the current models and return the view names. Later builds refresh the views."""
    if not re.fullmatch(r"[a-z]\w*", environment, re.ASCII | re.IGNORECASE):
        raise ValueError(
            f"an environment is named by a letter and then letters, digits or _, not {environment!r}"
        )
    tables = [
        table for table in map(warehouse.table, layers.MODEL_TABLES) if table.exists()
    ]
    for layer in {table.spec.layer for table in tables}:
        _ensure_owned_database(warehouse, environment, layer)
    views = [
        (environment, table.spec.layer, table.spec.name, table.as_sql())
        for table in tables
    ]
    warehouse.table(PUBLISHED_VIEWS).replace_with_records(views)
    return _create_views(warehouse, views)


def refresh_views(warehouse: Warehouse) -> None:
    """Point the environment's published views, if any, at the build that just completed."""
    if views := get_published_views(warehouse):
        publish_views(warehouse, views[0].environment)


def restore_views(warehouse: Warehouse) -> list[str]:
    """Register the environment's last published views in this application's catalog, without rebuilding models."""
    views = get_published_views(warehouse)
    for environment, layer in {view[:2] for view in views}:
        _ensure_owned_database(warehouse, environment, layer)
    return _create_views(warehouse, views)


def get_published_views(warehouse: Warehouse) -> list:
    """Return the rows of ``PUBLISHED_VIEWS``, one per model."""
    table = warehouse.table(PUBLISHED_VIEWS)
    return table.read().collect() if table.exists() else []


def _ensure_owned_database(warehouse: Warehouse, environment: str, layer: str) -> None:
    """Create the database if missing and verify ownership. Tables are stored elsewhere, so dropping it deletes no data."""
    spark = warehouse.spark
    database = f"{environment}_{layer}"
    database_folder = warehouse.root / "catalog" / layer
    location = (
        database_folder.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}' COMMENT '{location}'"
    )
    owner_path = spark.catalog.getDatabase(database).description
    if (
        not owner_path
        or Folder(spark, owner_path).qualified_path()
        != database_folder.qualified_path()
    ):
        raise ValueError(
            f"the database {database} does not belong to {warehouse.root.path}"
        )


def _create_views(warehouse: Warehouse, views: list) -> list[str]:
    queries = {
        get_view_name(environment, TableSpec(layer, model)): query
        for environment, layer, model, query in views
    }
    for name, query in queries.items():
        # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
        ddl_command = "ALTER" if warehouse.spark.catalog.tableExists(name) else "CREATE"
        warehouse.spark.sql(f"{ddl_command} VIEW {name} AS {query}")
    return list(queries)
