"""Build environments and publish their models as catalog views."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rosterlake import layers
from rosterlake.plans import models
from rosterlake.plans.build import build_models
from rosterlake.plans.clocks import AS_OF, PREVIOUS_BUILD
from rosterlake.sources.catalog import get_view_name, publish_views, get_published_views
from rosterlake.sources.inputs import read_input
from rosterlake.sources.warehouse import Warehouse

BUILDS = (("prod", PREVIOUS_BUILD), ("dev", PREVIOUS_BUILD), ("dev", AS_OF))


def gold_by_name(spark: SparkSession, environment: str) -> DataFrame:
    """Join an environment's city mart to its dimension and exception counts, using only the published views."""
    return spark.sql(f"""
        SELECT mart.*, zeroifnull(players) AS dimension_rows, zeroifnull(exceptions) AS exception_players
        FROM {get_view_name(environment, layers.CITY_MART)} AS mart
        LEFT JOIN (
            SELECT city, currency_code, count(*) AS players, count(flagged.player_id) AS exceptions
            FROM {get_view_name(environment, layers.DIMENSION)} AS dimension
            LEFT JOIN {get_view_name(environment, layers.EXCEPTIONS)} AS flagged ON flagged.player_id = dimension.player_id
            GROUP BY city, currency_code
        ) AS counted ON counted.city <=> mart.city AND counted.currency_code <=> mart.currency_code
    """)


def publish_tables_by_name(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    builds: Sequence[tuple[str, datetime]] = BUILDS,
) -> DataFrame:
    """Build and publish each (environment, as-of time) pair, then query the gold views from a new session.

    Without a root the environments are temporary. Their databases are then prefixed to avoid colliding with real ones,
    and are dropped after being read.
    """
    root_warehouse = Warehouse(spark, root)
    raw_df = read_input(spark, data_dir, "player_raw")
    prefix = "" if root else root_warehouse.root.path.rpartition("/")[2] + "_"
    for env, clock in builds:
        warehouse = root_warehouse.environment(env)
        build_models(
            warehouse, models.filter_loaded_before(raw_df, clock, untimed=True), clock
        )
        if not get_published_views(warehouse):
            publish_views(warehouse, prefix + env)

    reader_session = spark.newSession()
    environments = dict(builds)
    gold_dfs = [
        gold_by_name(reader_session, prefix + env).selectExpr(
            f"'{env}' AS environment", "*"
        )
        for env in environments
    ]
    result = root_warehouse.store(
        layers.AUDIT, "gold_by_name", reduce(DataFrame.union, gold_dfs)
    )
    if prefix:
        for database in {
            f"{prefix}{env}_{spec.layer}"
            for env in environments
            for spec in layers.MODEL_TABLES
        }:
            spark.sql(f"DROP DATABASE {database} CASCADE")
    return result
