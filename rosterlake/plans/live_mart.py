"""Incremental refresh of the city mart from new loads, avoiding a full rebuild from the landing table.

State is stored in two tables: each player's current contribution, and per-group sums from which mean tenure can be
derived for any run time. A newer row retracts the player's previous contribution and adds the new one.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when, zeroifnull

from rosterlake import schemas
from rosterlake.functions.paths import format_path_timestamp
from rosterlake.functions.times import epoch_day, instant, in_time_range
from rosterlake.operators.merge import null_safe_semi_join
from rosterlake.plans import models
from rosterlake.plans.clocks import PERIODIC_RUNS
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

_GROUP_COLUMNS = ["city", "currency_code"]
_SUM_COLUMNS = [
    "total_jugadores",
    "jugadores_verificados",
    "dated_players",
    "sign_up_day_sum",
]
_CONTRIBUTION_SCHEMA = schemas.build_typed_schema(
    _GROUP_COLUMNS + _SUM_COLUMNS, **dict.fromkeys(_SUM_COLUMNS, schemas.BIGINT)
)

MART_CONTRIBUTIONS = TableSpec(
    "silver",
    "city_mart_shares",
    schemas.build_typed_schema(
        ["id", *schemas.PROVENANCE_COLUMNS, "share", "withdrawn"],
        share=_CONTRIBUTION_SCHEMA,
        withdrawn=_CONTRIBUTION_SCHEMA,
    ),
    key=("id",),
    nulls_match=True,
    sorted_by="id",
)
LIVE_MART = TableSpec(
    "gold",
    "city_mart_live",
    schemas.build_typed_schema(
        [*schemas.CITY_MART.names, *_SUM_COLUMNS[2:]],
        **dict.fromkeys(_SUM_COLUMNS, schemas.BIGINT)
    ),
)


def _get_contribution_changes(
    contributions: DataFrame, loads: DataFrame, clock: datetime
) -> DataFrame:
    """Return the new (``share``) and previous (``withdrawn``) contribution of each player with a newer row."""
    sign_up_day = epoch_day(col("created_date"))
    measures = [
        lit(1),
        col("verified").cast("int"),
        sign_up_day.isNotNull().cast("int"),
        sign_up_day,
    ]
    contribution = struct(
        *_GROUP_COLUMNS,
        *(
            zeroifnull(measure).alias(name)
            for name, measure in zip(_SUM_COLUMNS, measures, strict=True)
        )
    )
    incoming = models.with_staging_columns(
        models.cast_to_bronze(models.latest_loads(loads)), clock
    ).select(
        "id",
        *schemas.PROVENANCE_COLUMNS,
        when(models.in_dimension(), contribution).alias("share")
    )
    stored = null_safe_semi_join(contributions, loads, "id").select(
        col("id").alias("stored_id"),
        models.load_order().alias("stored_order"),
        col("share").alias("withdrawn"),
    )
    joined = incoming.join(stored, col("id").eqNullSafe(col("stored_id")), "left")
    return joined.filter(
        col("stored_order").isNull() | (models.load_order() > col("stored_order"))
    )


def refresh_mart(
    warehouse: Warehouse, loads: DataFrame, clock: datetime, label: str
) -> DataFrame:
    """Merge a batch of possibly late-arriving landing rows into the mart, and return the mart as of ``clock``.

    The refresh is idempotent: both writes are tagged with the batch ``label``, and the second reads the output of
    the first. A rerun, even after a failure between the two writes, does not double-count.
    """
    contributions = warehouse.table(MART_CONTRIBUTIONS)
    mart = warehouse.table(LIVE_MART)
    changes = contributions.upsert(
        _get_contribution_changes(contributions.read_near(loads), loads, clock), label
    )
    deltas = changes.selectExpr(
        "stack(2, share, 1, withdrawn, -1) AS (share, sign)"
    ).filter("share IS NOT NULL")
    dated_count = col("dated_players")
    mean_tenure = try_divide(
        epoch_day(instant(clock)) * dated_count - col("sign_up_day_sum"), dated_count
    )
    refreshed = (
        deltas.select("share.*", "sign")
        .unionByName(
            mart.read().select(*_GROUP_COLUMNS, *_SUM_COLUMNS, lit(1).alias("sign"))
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in _SUM_COLUMNS))
        .filter("total_jugadores > 0")
        .withColumn("promedio_dias_como_jugador", mean_tenure)
    )
    return mart.replace(refreshed, label).to(schemas.CITY_MART)


def refresh_city_mart_incrementally(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = PERIODIC_RUNS
) -> DataFrame:
    """Refresh the mart at each run time using only that period's loads, and return a snapshot per refresh."""
    warehouse = Warehouse(spark, root)
    loads = read_input(spark, data_dir, "player_raw")
    batches = [models.filter_loaded_before(loads, clocks[0], untimed=True)]
    batches += [
        loads.filter(in_time_range(col("_loaded_at"), start, end))
        for start, end in pairwise(clocks)
    ]
    snapshots = [
        refresh_mart(warehouse, batch, clock, format_path_timestamp(clock)).select(
            instant(clock).alias("run_clock"), "*"
        )
        for batch, clock in zip(batches, clocks, strict=True)
    ]
    return reduce(DataFrame.unionByName, snapshots)
