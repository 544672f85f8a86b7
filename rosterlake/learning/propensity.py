"""Propensity models for new accounts, trained on the sign-up features of older accounts."""

import logging
import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lit,
    substring_index,
    when,
    width_bucket,
)

from rosterlake.functions.rules import is_true
from rosterlake.functions.text import folded
from rosterlake.functions.times import instant
from rosterlake.layers import LEARNED
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.sources.scratch import materialize
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_START = datetime(2025, 5, 1)

_HASHED_FEATURES = 2**14

# Each iteration is a Spark job, and the ranking stops improving after about twenty.
_ITERATIONS = 30

# L2 penalty expressed as a prior (weight variance 1/10), so regularization weakens as the training set grows.
_PRIOR_PRECISION = 10.0

# Number of score bins used to compute ROC AUC.
_SCORE_STEPS = 10_000


def signup_features() -> dict[str, Column]:
    """Return the categorical sign-up features. Ids, statuses and load metadata are excluded to avoid target leakage."""
    age = col("edad_al_registro")
    features = {
        "affiliate": folded("source_tag"),
        "email_host": when(
            ~col("flag_email_invalido"), substring_index("email", "@", -1)
        ),
        "age_band": width_bucket(
            age, lit(models.ADULT_AGE), lit(models.ADULT_AGE + 48), lit(12)
        ),
        "channel": col("type"),
        "currency": col("currency_code"),
        "document_type": col("national_id_type_code"),
        "no_document": col("flag_sin_documento_identidad"),
    }
    return {
        name: coalesce(value.cast("string"), lit(""))
        for name, value in features.items()
    }


def train(train_df: DataFrame, size: int) -> PipelineModel:
    """Fit a logistic regression on hashed features, which need no vocabulary and support unseen values.

    Identical examples are first aggregated into one weighted row, so the cost of an iteration depends on the
    number of distinct examples rather than the total row count.
    """
    feature_columns = list(signup_features())
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    penalty = _PRIOR_PRECISION / size
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, maxIter=_ITERATIONS
    )
    weighted_df = train_df.groupBy(
        *feature_columns, col("label").cast("double").alias("label")
    ).count()
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def evaluate_auc(scores_df: DataFrame) -> DataFrame:
    """Compute player count, positive rate and ROC AUC per train/holdout split. AUC is null without both classes."""
    bins_df = scores_df.groupBy(
        "held_out", floor(col("score") * _SCORE_STEPS).alias("step")
    ).agg(
        count_if("label").alias("positive"), count_if(~col("label")).alias("negative")
    )
    negatives_below = (
        F.sum("negative").over(Window.partitionBy("held_out").orderBy("step"))
        - col("negative") / 2
    )
    return (
        bins_df.withColumn("outranked", negatives_below)
        .groupBy("held_out")
        .agg(
            expr("sum(positive + negative) AS players"),
            expr("sum(positive) / sum(positive + negative) AS positive_share"),
            expr(
                "try_divide(sum(positive * outranked), double(sum(positive)) * sum(negative)) AS area_under_roc"
            ),
        )
    )


def train_and_score(
    warehouse: Warehouse,
    name: str,
    staging: DataFrame,
    label: Column,
    clock: datetime,
    held_out_from: datetime,
) -> DataFrame:
    """Train on players created before ``held_out_from``, save the model, and score all players with the saved model.

    The model path and metrics are written to ``<name>_quality``. If the training set lacks either class, no model
    is trained and every score is the training positive rate, or 0.5 if the training set is empty.
    """
    created_date = col("created_date")
    is_holdout = col("held_out")
    train_stats = Observation()
    count_exprs = [
        count_if(~is_holdout).alias("size"),
        count_if(~is_holdout & col("label")).alias("positive"),
    ]
    players_df = materialize(
        models.filter_identified_players(staging)
        .filter(created_date < instant(clock))
        .withColumns(
            {"held_out": created_date >= instant(held_out_from), "label": label}
            | signup_features()
        )
        .select("player_id", "held_out", "label", *signup_features())
        .observe(train_stats, *count_exprs)
    )
    train_size = train_stats.get["size"]
    num_positives = train_stats.get["positive"]
    if 0 < num_positives < train_size:
        model_path = (
            warehouse.root / LEARNED / f"{name}_model" / uuid.uuid4().hex
        ).path
        train(players_df.filter(~is_holdout), train_size).save(model_path)
        saved_model = PipelineModel.load(model_path)
        # Round for reproducibility: later digits depend on the order in which Spark sums the gradients.
        scored_df = saved_model.transform(players_df).withColumn(
            "score", F.round(vector_to_array("probability")[1], 6)
        )
    else:
        model_path = None
        scored_df = players_df.withColumn(
            "score", lit(num_positives / train_size if train_size else 0.5)
        )

    scores_df = warehouse.store(
        LEARNED,
        f"{name}_scores",
        scored_df.select("player_id", "held_out", "label", "score"),
    )
    metrics_df = evaluate_auc(scores_df).withColumn(
        "model_path", lit(model_path).cast("string")
    )
    for row in (
        warehouse.store(LEARNED, f"{name}_quality", metrics_df)
        .filter(is_holdout)
        .collect()
    ):
        log.info(
            "%s: area under the ROC curve %s on %d held-out players",
            name,
            row.area_under_roc,
            row.players,
        )
    return scores_df


def predict_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    held_out_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Score how likely each player is to complete identity verification, so low scorers can be followed up."""
    staging = models.read_players(spark, data_dir, clock)
    is_verified = is_true(col("verified"))
    return train_and_score(
        Warehouse(spark, root),
        "verification",
        staging,
        is_verified,
        clock,
        held_out_from,
    )


def predict_sanction_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    held_out_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Score how likely each account is to be blocked or suspended, to prioritize the compliance review queue."""
    staging = models.read_players(spark, data_dir, clock)
    is_sanctioned = col("status_code").isin(
        [models.STATUSES.codes[name] for name in (models.BLOCKED, models.SUSPENDED)]
    )
    return train_and_score(
        Warehouse(spark, root),
        "sanction_risk",
        staging,
        is_sanctioned,
        clock,
        held_out_from,
    )
