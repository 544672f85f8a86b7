"""Build the models and publish them to the warehouse layers."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc, lit

from rosterlake import layers
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.merges import merge_since_watermark
from rosterlake.plans.steps import submit
from rosterlake.sources.catalog import refresh_views
from rosterlake.sources.inputs import read_input
from rosterlake.sources.scratch import scratch_scope, materialize_once
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

TABLE = "table"
VIEW = "view"
INCREMENTAL = "incremental"


@dataclass(frozen=True)
class Model:
    """A published table, defined by its source table, transformation and materialization.

    A ``table`` is fully overwritten and an ``incremental`` model is upserted. A ``view`` is registered as a SQL view,
    but its rows are materialized once per build so that downstream models and tests do not repeat its shuffle.
    If ``takes_latest`` is set, the source is first deduplicated to the latest row per id.
    """

    spec: TableSpec
    materialization: str
    reads: TableSpec
    derive: Callable[[DataFrame, datetime], DataFrame]
    takes_latest: bool = False

    def publish(self, warehouse: Warehouse, source: DataFrame, clock: datetime) -> None:
        """Build the model from ``source`` and write it to the warehouse."""
        table = warehouse.table(self.spec)
        df = self.derive(source, clock)
        if self.materialization == INCREMENTAL:
            merge_since_watermark(table, df)
        else:
            table.replace(df)
        if self.materialization == VIEW:
            warehouse.publish_view(self.spec)


# Listed in dependency order: each model must come after its source.
MODELS = (
    Model(
        layers.BRONZE,
        TABLE,
        layers.LANDING,
        lambda df, clock: models.cast_to_bronze(df),
    ),
    Model(layers.STAGING, VIEW, layers.BRONZE, models.staged, takes_latest=True),
    Model(layers.INCREMENTAL, INCREMENTAL, layers.BRONZE, lambda df, clock: df),
    Model(layers.DIMENSION, TABLE, layers.STAGING, models.dimension),
    Model(
        layers.EXCEPTIONS,
        TABLE,
        layers.STAGING,
        lambda df, clock: models.compliance_exceptions(df),
    ),
    Model(
        layers.CITY_MART,
        TABLE,
        layers.DIMENSION,
        lambda df, clock: models.city_mart(df),
    ),
)

# The first run of the incremental model has no watermark, so it needs the same rows as staging.
_INITIAL_INCREMENTAL_MODEL = Model(
    layers.INCREMENTAL,
    TABLE,
    layers.BRONZE,
    lambda df, clock: df.withColumnRenamed("id", "player_id"),
    True,
)


class BuildError(RuntimeError):
    """Raised when models fail. Downstream models are skipped; failed and skipped models keep their previous data."""

    def __init__(self, failed: dict[str, BaseException], skipped: list[str]):
        reasons = "; ".join(f"{name} failed: {error}" for name, error in failed.items())
        super().__init__(f"{reasons}; skipped: {', '.join(skipped) or 'none'}")
        self.failed, self.skipped = failed, skipped


@scratch_scope()
def build_models(
    warehouse: Warehouse,
    landing: DataFrame,
    clock: datetime,
    wanted: Sequence[Model] = MODELS,
) -> None:
    """Build each model as soon as its upstream model is published, running independent models concurrently.

    A failure skips only downstream models and is raised as ``BuildError`` once the others have finished.
    The environment's SQL views are refreshed only if all models succeed.
    """
    futures: dict[str, Future[bool]] = {}
    if not warehouse.table(layers.INCREMENTAL).exists():
        wanted = [
            (
                _INITIAL_INCREMENTAL_MODEL
                if model.materialization == INCREMENTAL
                else model
            )
            for model in wanted
        ]
    get_latest = models.latest_loads
    if sum(model.takes_latest for model in wanted) > 1:
        get_latest = materialize_once(get_latest)

    def build_model(model: Model) -> bool:
        upstream = futures.get(model.reads.name)
        if upstream and (upstream.exception() or not upstream.result()):
            return False
        source = (
            landing
            if model.reads is layers.LANDING
            else warehouse.table(model.reads).read()
        )
        model.publish(
            warehouse, get_latest(source) if model.takes_latest else source, clock
        )
        return True

    with ThreadPoolExecutor(len(wanted)) as pool:
        for model in wanted:
            futures[model.spec.name] = submit(
                pool, warehouse.spark, partial(build_model, model)
            )
    if failed := {
        name: error for name, future in futures.items() if (error := future.exception())
    }:
        skipped = [
            name
            for name, future in futures.items()
            if name not in failed and not future.result()
        ]
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    refresh_views(warehouse)


def summarize_models(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct player count for each published model."""

    def summarize_model(model: Model) -> DataFrame:
        key = next(
            (name for name in ("player_id", "id") if name in model.spec.schema.names),
            None,
        )
        return (
            warehouse.table(model.spec)
            .read()
            .agg(
                lit(model.spec.name).alias("model"),
                lit(model.spec.layer).alias("layer"),
                lit(model.materialization).alias("materialization"),
                count("*").alias("row_count"),
                (count_distinct(key) if key else lit(None).cast("long")).alias(
                    "players"
                ),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_model, MODELS))


def run_all_models(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
) -> DataFrame:
    """Build all six models from the landing table into one environment, and report their row counts."""
    warehouse = Warehouse(spark, root)
    build_models(warehouse, read_input(spark, data_dir, "player_raw"), clock)
    return summarize_models(warehouse)


def build_bronze_players(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the bronze table, a typed copy of the landing table."""
    return (
        Warehouse(spark, root)
        .table(layers.BRONZE)
        .replace(models.cast_to_bronze(read_input(spark, data_dir, "player_raw")))
    )


def build_staging_players(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
) -> DataFrame:
    """Publish each player's latest record, with derived codes and flags, to the silver layer."""
    warehouse = Warehouse(spark, root)
    warehouse.table(layers.STAGING).replace(models.read_players(spark, data_dir, clock))
    return spark.table(warehouse.publish_view(layers.STAGING))


def build_player_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
) -> DataFrame:
    """Rebuild only the player dimension, directly from the landing table."""
    return (
        Warehouse(spark, root)
        .table(layers.DIMENSION)
        .replace(models.read_dimension(spark, data_dir, clock))
    )


def build_compliance_exceptions(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild only the compliance exceptions table, directly from the landing table."""
    exceptions = models.compliance_exceptions(models.read_players(spark, data_dir))
    return Warehouse(spark, root).table(layers.EXCEPTIONS).replace(exceptions)


def build_city_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
) -> DataFrame:
    """Rebuild only the city mart, directly from the landing table, and return it sorted by descending player count."""
    mart = models.city_mart(models.read_dimension(spark, data_dir, clock))
    return (
        Warehouse(spark, root)
        .table(layers.CITY_MART)
        .replace(mart)
        .orderBy(desc("total_jugadores"))
    )
