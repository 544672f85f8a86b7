"""Warehouse business rules as DataFrame transformations, from landing rows to the gold tables.

All batch and streaming jobs share these definitions of "latest row", "minor" and "reportable player".
"""

from collections.abc import Mapping, Sequence
from datetime import MAXYEAR, datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    struct,
    year,
)

from rosterlake import schemas
from rosterlake.functions.lenient import (
    lenient_boolean,
    lenient_date,
    lenient_timestamp,
)
from rosterlake.functions.rules import map_codes, first_match, is_true
from rosterlake.functions.text import folded, is_blank, lacks_at_sign
from rosterlake.functions.times import (
    calendar_days_between,
    calendar_years_between,
    instant,
)
from rosterlake.operators.latest import first_per_key
from rosterlake.plans.clocks import AS_OF
from rosterlake.sources.inputs import read_input


class CodeMapping(NamedTuple):
    """Numeric codes for a categorical column, with a default for null and unmapped values."""

    codes: Mapping[str, int]
    default: int


# The source's category values and their numeric codes. An open account's code depends on whether it is verified.
OPEN = "ABIERTO"
SUSPENDED = "SUSPENDIDO"
BLOCKED = "BLOQUEADO"
DOCUMENT_TYPES = CodeMapping({"PASAPORTE": 1, "EXTRANJERIA": 2, "DNI": 3}, default=1)
CURRENCIES = CodeMapping({"USD": 4, "PEN": 14}, default=14)
GENDERS = CodeMapping({"MALE": 1, "FEMALE": 2, "UNDEFINED": 3}, default=3)
STATUSES = CodeMapping(
    {"NO_ACTIVADO": 1, "CERRADO": 3, BLOCKED: 4, SUSPENDED: 7}, default=1
)
OPEN_VERIFIED_CODE, OPEN_UNVERIFIED_CODE = 2, 5

ADULT_AGE = 18
OLDEST_PLAUSIBLE_AGE = 120

# Parsers for the landing columns that are cast in the bronze layer.
PARSERS = {
    "birth_date": lenient_date,
    "created_date": lenient_timestamp,
    "verified": lenient_boolean,
}

# Maps each compliance review reason to its staging flag column.
EXCEPTION_FLAGS = {
    "minor": "flag_menor_de_edad",
    "no_document": "flag_sin_documento_identidad",
}


@cache
def _typed_columns() -> dict[str, Column]:
    return {name: parse(name) for name, parse in PARSERS.items()}


def cast_to_bronze(loads: DataFrame) -> DataFrame:
    """Cast landing rows to bronze types. Unparseable dates, timestamps and booleans become null; no row is dropped.

    Casting is row-wise, so jobs that need only some rows should filter first. Columns that are missing or
    already cast are skipped.
    """
    text_columns = {
        field.name for field in loads.schema if field.dataType == schemas.TEXT
    }
    return loads.withColumns(
        {name: expr for name, expr in _typed_columns().items() if name in text_columns}
    )


def load_order_columns() -> list[Column]:
    """Return the sort keys that put landing rows in load order. Manual loads have no timestamp and sort last."""
    return [
        F.expr("_loaded_at IS NULL"),
        *map(col, ["_loaded_at", "_file_name", "_file_row"]),
    ]


def load_order() -> Column:
    """Return a struct sort key that compares greater for later loads."""
    return struct(*load_order_columns())


def latest_loads(loads: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per id by ``load_order``. Ids are matched exactly, and null ids form one group."""
    return first_per_key(
        loads,
        ["id"],
        [desc_nulls_first("_loaded_at"), desc("_file_name"), desc("_file_row")],
    )


def has_id_and_time() -> Column:
    """Return whether a landing row has both an id and a load time."""
    return F.expr("id IS NOT NULL AND _loaded_at IS NOT NULL")


def get_timestamped_loads(loads: DataFrame) -> DataFrame:
    """Return rows that have an id and a load time, cast to bronze types, with ``id`` renamed to ``player_id``."""
    return cast_to_bronze(loads.filter(has_id_and_time())).withColumnRenamed(
        "id", "player_id"
    )


def observations(timed: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_timestamped_loads`` to the last row per player and load time."""
    return first_per_key(
        timed, ["player_id", "_loaded_at"], [desc("_file_name"), desc("_file_row")]
    )


def filter_loaded_before(
    loads: DataFrame, clock: datetime, *, untimed: bool
) -> DataFrame:
    """Return rows loaded before ``clock``. If ``untimed`` is true, include manual loads, which have no timestamp."""
    is_before_cutoff = col("_loaded_at") < instant(clock)
    return loads.filter(
        is_before_cutoff | col("_loaded_at").isNull() if untimed else is_before_cutoff
    )


def load_period(clocks: Sequence[datetime]) -> Column:
    """Return the zero-based index of the first run time after a row's load time.

    Rows without a load time map to the first run, and rows loaded after all runs map to the last.
    """
    return sum(
        (
            is_true(col("_loaded_at") >= instant(clock)).cast("int")
            for clock in clocks[:-1]
        ),
        lit(0),
    )


def status_code() -> Column:
    """Return the numeric status code of a typed row."""
    return _code_columns()["status_code"]


def is_future_sign_up(clock: datetime) -> Column:
    """Return whether a typed row's sign-up time is after ``clock``. Never null."""
    return is_true(col("created_date") > instant(clock))


@cache
def _code_columns() -> dict[str, Column]:
    status = col("regulatory_status")
    verified = col("verified")
    is_open = status == OPEN
    return {
        "national_id_type_code": map_codes(col("national_id_type"), *DOCUMENT_TYPES),
        "currency_code": map_codes(col("currency"), *CURRENCIES),
        "gender_code": map_codes(col("gender"), *GENDERS),
        "status_code": first_match(
            [
                (is_open & verified, OPEN_VERIFIED_CODE),
                (is_open & ~verified, OPEN_UNVERIFIED_CODE),
            ],
            default=map_codes(status, *STATUSES),
        ),
    }


@cache
def _compliance_columns() -> dict[str, Column]:
    birth_date = col("birth_date")
    created_date = col("created_date")
    # Treat a null sign-up as far in the future. Reference each date once so a filter does not parse it twice.
    sign_up_year = coalesce(year(created_date), lit(MAXYEAR + ADULT_AGE))
    return {
        "edad_al_registro": calendar_years_between(birth_date, created_date),
        "flag_menor_de_edad": sign_up_year - year(birth_date) < ADULT_AGE,
        "flag_sin_documento_identidad": is_blank("national_id"),
    }


def with_compliance_flags(players: DataFrame) -> DataFrame:
    """Add the age at sign-up, in calendar years, and the ``EXCEPTION_FLAGS`` to typed rows.

    The minor flag is null without a birth date, but false if only the sign-up time is unknown.
    """
    return players.withColumns(_compliance_columns())


def with_staging_columns(players: DataFrame, clock: datetime) -> DataFrame:
    """Add ``player_id``, numeric codes and all flags to typed rows, and normalize the email."""
    email = col("email")
    derived_columns = {
        "player_id": col("id"),
        "email": folded(email),
        "flag_email_invalido": lacks_at_sign(email),
        "flag_fecha_futura": is_future_sign_up(clock),
    }
    return with_compliance_flags(players).withColumns(_code_columns() | derived_columns)


def staged(latest: DataFrame, clock: datetime) -> DataFrame:
    """Build the staging model from each player's latest typed row. Invalid rows are flagged, never dropped."""
    return with_staging_columns(latest, clock).to(schemas.STAGING)


def build_current_players(loads: DataFrame, clock: datetime = AS_OF) -> DataFrame:
    """Build the staging model directly from landing rows, deduplicating before casting."""
    return staged(cast_to_bronze(latest_loads(loads)), clock)


def read_players(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Read the landing table from ``data_dir`` and apply ``build_current_players``."""
    return build_current_players(read_input(spark, data_dir, "player_raw"), clock)


def filter_identified_players(staging: DataFrame) -> DataFrame:
    """Drop the single staging row that represents all loads with a null id."""
    return staging.filter("player_id IS NOT NULL")


def in_dimension() -> Column:
    """Return whether a staged player is reportable: has a usable email and is known not to be a minor. Never null."""
    return ~col("flag_email_invalido") & col("flag_menor_de_edad").eqNullSafe(False)


def in_exceptions() -> Column:
    """Return whether a staged player needs compliance review. Never null, and independent of ``in_dimension``."""
    return is_true(col("flag_menor_de_edad")) | col("flag_sin_documento_identidad")


def tenure_days(clock: datetime) -> Column:
    """Return the calendar days from sign-up to ``clock``; negative if the sign-up date is later."""
    return calendar_days_between(col("created_date"), instant(clock))


def dimension(staging: DataFrame, clock: datetime) -> DataFrame:
    """Build the player dimension: adults with a usable email, and their tenure."""
    return (
        staging.filter(in_dimension())
        .withColumn("dias_como_jugador", tenure_days(clock))
        .to(schemas.DIMENSION)
    )


def read_dimension(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Read the landing table from ``data_dir`` and build the player ``dimension``."""
    return dimension(read_players(spark, data_dir, clock), clock)


def build_dimension_as_of(loads: DataFrame, clock: datetime) -> DataFrame:
    """Rebuild the ``dimension`` as a run at ``clock`` would have published it."""
    return dimension(
        build_current_players(filter_loaded_before(loads, clock, untimed=True), clock),
        clock,
    )


def compliance_exceptions(staging: DataFrame) -> DataFrame:
    """Return the players who were underage at sign-up or have no identity document."""
    return staging.filter(in_exceptions()).to(schemas.EXCEPTIONS)


def city_mart(players: DataFrame) -> DataFrame:
    """Aggregate the dimension into player count, verified count and mean tenure by exact city and currency."""
    return players.groupBy("city", "currency_code").agg(
        count("*").alias("total_jugadores"),
        count_if("verified").alias("jugadores_verificados"),
        avg("dias_como_jugador").alias("promedio_dias_como_jugador"),
    )
