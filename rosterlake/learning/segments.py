"""K-means segmentation of players by age and tenure."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    hypot,
    lit,
    stddev_pop,
    struct,
)

from rosterlake.layers import LEARNED
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.schemas import DOUBLE, INT, build_schema
from rosterlake.sources.scratch import materialize
from rosterlake.sources.tables import TableSpec, from_records
from rosterlake.sources.warehouse import Warehouse

SEGMENTS = 6
FEATURE_COLUMNS = ("edad_al_registro", "dias_como_jugador")

# One row per segment: its centroid (age in years, tenure in days) and the feature scaling factors.
_CENTROID_FIELDS = dict.fromkeys(["age", "tenure", "age_scale", "tenure_scale"], DOUBLE)
SEGMENT_CENTROIDS = TableSpec(
    LEARNED,
    "segment_centres",
    build_schema(["segment", *_CENTROID_FIELDS], segment=INT, **_CENTROID_FIELDS),
)


def select_eligible_players(staging: DataFrame, clock: datetime) -> DataFrame:
    """Select the id and ``FEATURE_COLUMNS`` of players in the dimension with a non-null, plausible age and tenure."""
    return (
        models.filter_identified_players(staging)
        .filter(models.in_dimension())
        .select(
            "player_id",
            "edad_al_registro",
            models.tenure_days(clock).alias("dias_como_jugador"),
        )
        .filter(
            (col("edad_al_registro") <= models.OLDEST_PLAUSIBLE_AGE)
            & (col("dias_como_jugador") >= 0)
        )
    )


def fit_centroids(players: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Fit k-means on features scaled to unit standard deviation. Segments are numbered by age, then tenure.

    Age and tenure are integers, so training runs on a weighted grid whose size is bounded regardless of player count.
    """
    means, stddevs = players.agg(
        array(*map(avg, FEATURE_COLUMNS)), array(*map(stddev_pop, FEATURE_COLUMNS))
    ).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    # Spark's k-means needs at least two distinct points.
    centroids = [] if None in means else [means]
    if any(stddevs):
        feature_vector = array_to_vector(
            array(
                *(
                    col(name) * scale
                    for name, scale in zip(FEATURE_COLUMNS, scales, strict=True)
                )
            )
        )
        grid_df = (
            players.groupBy(*FEATURE_COLUMNS)
            .count()
            .orderBy(*FEATURE_COLUMNS)
            .withColumn("features", feature_vector)
        )
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3
        ).fit(grid_df)
        centroids = sorted(
            (centroid * stddevs).tolist() for centroid in model.clusterCenters()
        )
    rows = [(segment, *centroid, *scales) for segment, centroid in enumerate(centroids)]
    return from_records(players.sparkSession, rows, SEGMENT_CENTROIDS.schema)


def assign_segments(players: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Assign each player to the ``segment`` with the nearest centroid, including players not seen in training."""
    age, tenure = map(col, FEATURE_COLUMNS)

    def build_candidate(centroid: Row) -> Column:
        distance = hypot(
            (age - centroid.age) * centroid.age_scale,
            (tenure - centroid.tenure) * centroid.tenure_scale,
        )
        return struct(
            distance.alias("distance"), lit(centroid.segment).alias("segment")
        )

    candidates = [build_candidate(centroid) for centroid in centroids_df.collect()]
    nearest_segment = (
        array_min(array(*candidates))["segment"]
        if candidates
        else lit(None).cast("int")
    )
    return players.withColumn("segment", nearest_segment)


def segment_players(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    seed: int = 0
) -> DataFrame:
    """Cluster the players in the dimension into six segments by age and tenure, and save the centroids."""
    players = materialize(
        select_eligible_players(models.read_players(spark, data_dir, clock), clock)
    )
    centroids_df = (
        Warehouse(spark, root)
        .table(SEGMENT_CENTROIDS)
        .replace(fit_centroids(players, SEGMENTS, seed))
    )
    return assign_segments(players, centroids_df)
