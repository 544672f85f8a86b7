"""Staging and the gold tables kept live under a clock that moves."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake import layers, schemas
from rosterlake.functions.paths import format_path_timestamp
from rosterlake.functions.times import instant, utc_now
from rosterlake.plans import models
from rosterlake.plans.clocks import LIVE_REFRESHES
from rosterlake.plans.steps import run_concurrently
from rosterlake.sources.catalog import refresh_views
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming.players import LIVE_STAGING, follow_staging
from rosterlake.streaming.runner import ReplaySource

PUBLISHED_TABLES = (
    layers.STAGING,
    layers.DIMENSION,
    layers.EXCEPTIONS,
    layers.CITY_MART,
)


class Published(NamedTuple):
    """The tables as one refresh left them."""

    staging: DataFrame
    dimension: DataFrame
    exceptions: DataFrame
    mart: DataFrame


def refresh_gold(
    warehouse: Warehouse, loads: DataFrame, clock: datetime | None = None
) -> Published:
    """Take what has arrived on the stream ``loads``, and publish staging and gold as of ``clock``, by default now.

    Earlier loads are not read again: the stream keeps each player's latest row. Tenure and the future flag change
    for players without a load too, so the tables are written even if nothing arrived. A given clock is published once.
    """
    follow_staging(warehouse, loads, clock).awaitTermination()
    label = clock and format_path_timestamp(clock)
    clock = clock or utc_now()
    players = (
        warehouse.table(LIVE_STAGING)
        .read()
        .withColumn("flag_fecha_futura", models.is_future_sign_up(clock))
    )
    staging = warehouse.table(layers.STAGING).replace(players, label)
    dimension = models.dimension(staging, clock)
    gold = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(layers.DIMENSION).replace(dimension, label),
        lambda: warehouse.table(layers.EXCEPTIONS).replace(
            models.compliance_exceptions(staging), label
        ),
        lambda: warehouse.table(layers.CITY_MART).replace(
            models.city_mart(dimension), label
        ),
    )
    refresh_views(warehouse)
    return Published(staging, *gold)


def stream_gold_moving_clock(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = LIVE_REFRESHES
) -> DataFrame:
    """Stream the landing table period by period into live gold tables, and return each player as each showed them."""
    warehouse = Warehouse(spark, root)
    deliveries = ReplaySource(warehouse, refresh_gold.__name__, data_dir, "player_raw")
    loads = deliveries.deal(schemas.LANDING.names, models.load_period(clocks))

    def players_after(period: int, clock: datetime) -> DataFrame:
        deliveries.deliver(period)
        published = refresh_gold(warehouse, loads, clock)
        facts = [
            published.staging.select("player_id", "flag_fecha_futura"),
            published.dimension.selectExpr(
                "player_id", "true AS in_dimension", "dias_como_jugador"
            ),
            published.exceptions.selectExpr("player_id", "true AS in_exceptions"),
        ]
        united = reduce(
            lambda one, other: one.unionByName(other, allowMissingColumns=True), facts
        )
        return united.withColumn("run_clock", instant(clock))

    history = reduce(
        DataFrame.union,
        [players_after(period, clock) for period, clock in enumerate(clocks)],
    )
    columns = [
        "flag_fecha_futura",
        "in_dimension",
        "in_exceptions",
        "dias_como_jugador",
    ]
    return (
        history.groupBy("run_clock", "player_id")
        .agg(*(F.max(name).alias(name) for name in columns))
        .fillna(False)
    )
