"""Compliance reports that supplement the exceptions table: coverage gaps, exception history and review samples."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, col, count, explode, expr, inline, when

from rosterlake import layers
from rosterlake.functions.rules import is_true, matching_condition_names
from rosterlake.functions.text import is_blank
from rosterlake.functions.times import completed_years_between
from rosterlake.operators.sampling import stratified_sample
from rosterlake.operators.sequences import Ordering, collapse_runs, apply_per_sequence
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.schemas import PROVENANCE_COLUMNS
from rosterlake.sources.inputs import read_input
from rosterlake.sources.warehouse import Warehouse

# Sampling rates for manual review, expressed as one in N players.
EXCEPTIONS_PER_DRAW, OTHERS_PER_DRAW = 5, 50


def compute_gold_coverage(staging: DataFrame) -> DataFrame:
    """Count staged players per flag combination, and show which gold tables, if any, each combination is routed to."""
    flags = [
        "flag_email_invalido",
        "flag_menor_de_edad",
        "flag_sin_documento_identidad",
    ]
    return staging.groupBy(*flags).agg(
        models.in_dimension().alias("in_dimension"),
        models.in_exceptions().alias("in_exceptions"),
        count("*").alias("players"),
    )


def find_minors_by_exact_age(staging: DataFrame) -> DataFrame:
    """Return players who signed up before turning 18. The minor flag uses calendar years, so it misses some."""
    exact_age = completed_years_between(col("birth_date"), col("created_date"))
    return staging.filter(exact_age < models.ADULT_AGE).select(
        "player_id",
        "birth_date",
        "created_date",
        "edad_al_registro",
        exact_age.alias("completed_years"),
        (~col("flag_menor_de_edad")).alias("missed_by_flag"),
        models.in_dimension().alias("in_dimension"),
    )


def find_age_check_gaps(loads: DataFrame, clock: datetime) -> DataFrame:
    """Return one row per player and reason the age at sign-up is unknown or unreliable, with the raw value."""
    raw_birth = col("raw_birth")
    raw_created = col("raw_created")
    latest = models.latest_loads(loads).selectExpr(
        "*", "birth_date AS raw_birth", "created_date AS raw_created"
    )
    reasons = {
        "birth_date_missing": is_blank(raw_birth),
        "birth_date_unreadable": ~is_blank(raw_birth) & col("birth_date").isNull(),
        "created_date_unknown": col("created_date").isNull(),
        "created_date_future": col("flag_fecha_futura"),
    }
    players = models.with_staging_columns(models.cast_to_bronze(latest), clock)
    return players.withColumn(
        "reason", explode(matching_condition_names(reasons))
    ).select(
        "player_id",
        "reason",
        when(col("reason").startswith("birth_date"), raw_birth)
        .otherwise(raw_created)
        .alias("raw_value"),
        models.in_dimension().alias("in_dimension"),
        models.in_exceptions().alias("in_exceptions"),
    )


def build_exception_episodes(loads: DataFrame) -> DataFrame:
    """Return one row per episode: a run of a player's consecutive loads flagged with the same exception reason."""

    def collapse_episodes(observations: DataFrame, ordering: Ordering) -> DataFrame:
        states = (
            expr(f"struct('{reason}' AS reason, {reason} AS holds)")
            for reason in models.EXCEPTION_FLAGS
        )
        by_reason = observations.select("*", inline(array(*states)))
        return collapse_runs(
            by_reason, ordering.split_by("reason"), "_loaded_at", ["holds"]
        ).filter("holds")

    flags = [
        is_true(col(flag)).alias(reason)
        for reason, flag in models.EXCEPTION_FLAGS.items()
    ]
    flagged = models.with_compliance_flags(models.get_timestamped_loads(loads)).select(
        "player_id", *PROVENANCE_COLUMNS, *flags
    )
    return apply_per_sequence(
        flagged, "player_id", ["_loaded_at"], collapse_episodes, models.observations
    ).selectExpr(
        "player_id",
        "reason",
        "_loaded_at AS opened_at",
        "run_end AS closed_at",
        "run_rows AS observations",
    )


def sample_for_review(staging: DataFrame, seed: int) -> DataFrame:
    """Sample 20% of exceptions and 2% of other players per status, rounded up. Deterministic for a given seed."""

    def get_sample_size(stratum_size: Column) -> Column:
        return ceil(
            stratum_size
            / when(col("is_exception"), EXCEPTIONS_PER_DRAW).otherwise(OTHERS_PER_DRAW)
        )

    is_exception = models.in_exceptions().alias("is_exception")
    players = models.filter_identified_players(staging).select(
        "player_id", "status_code", is_exception
    )
    sample = stratified_sample(
        players, "player_id", ["status_code", "is_exception"], get_sample_size, seed
    )
    return sample.withColumnRenamed("stratum_size", "stratum_players")


def gold_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many staged players are in the dimension table, the exceptions table, both or neither."""
    return compute_gold_coverage(models.read_players(spark, data_dir))


def exact_age_minors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players who were under 18 at sign-up."""
    return find_minors_by_exact_age(models.read_players(spark, data_dir))


def unassessed_players(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the audit table of players whose age at sign-up is unknown or unreliable."""
    gaps = find_age_check_gaps(read_input(spark, data_dir, "player_raw"), clock)
    return Warehouse(spark, root).store(layers.AUDIT, "unassessed_players", gaps)


def exception_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of when each compliance exception was opened and resolved."""
    return build_exception_episodes(read_input(spark, data_dir, "player_raw"))


def review_sample(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Return a reproducible stratified sample of players for manual review."""
    return sample_for_review(models.read_players(spark, data_dir), seed)
