"""Readers for the operational account table, over JDBC or from a Parquet export."""

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake import schemas
from rosterlake.functions.times import in_time_range
from rosterlake.sources.inputs import read_input

# Environment variables that hold the database credentials.
USER_ENV_VAR = "ROSTERLAKE_DB_USER"
PASSWORD_ENV_VAR = "ROSTERLAKE_DB_PASSWORD"

_URL_CREDENTIALS_PATTERN = re.compile(
    r"(?i)(password|pwd)\s*=|//[^/@]*:[^/@]*@|:\w+/[^/@]+@"
)


class AccountSource(Protocol):
    """Interface for reading the accounts created in a time range."""

    def created_between(self, start: datetime | None, end: datetime) -> DataFrame:
        """Return accounts with ``start <= created_date < end``, in the ``schemas.SOURCE_USERS`` schema."""


@dataclass(frozen=True)
class ExportedAccounts:
    """Reads accounts from the ``source_users`` table in an input directory."""

    spark: SparkSession
    data_dir: str

    def created_between(self, start: datetime | None, end: datetime) -> DataFrame:
        return read_input(self.spark, self.data_dir, "source_users").filter(
            in_time_range(col("created_date"), start, end)
        )


@dataclass(frozen=True)
class DatabaseAccounts:
    """Reads a table or view with the ``schemas.SOURCE_USERS`` columns over JDBC. The id column name is configurable.

    The time range is partitioned into ``connections`` parallel queries, with filter and projection pushdown.
    Credentials come from environment variables, so they never appear in arguments, query plans or logs.
    """

    spark: SparkSession
    url: str
    table: str = "users"
    connections: int = 8
    id_column: str = "user_id"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if _URL_CREDENTIALS_PATTERN.search(self.url):
            raise ValueError(
                f"put the password in {PASSWORD_ENV_VAR}, not in the JDBC URL"
            )

    def created_between(self, start: datetime | None, end: datetime) -> DataFrame:
        partition_predicates = self._shares(start or self._first_sign_up() or end, end)
        source_df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=partition_predicates,
            properties=self._properties(),
        )
        projected_df = source_df.withColumn("user_id", col(self.id_column)).select(
            *schemas.SOURCE_USERS.names
        )
        # Casts block predicate pushdown, so only cast columns whose type differs from the schema.
        mismatched_columns = (
            column
            for column in schemas.SOURCE_USERS
            if projected_df.schema[column.name].dataType != column.dataType
        )
        typed_df = projected_df.withColumns(
            {
                column.name: col(column.name).cast(column.dataType)
                for column in mismatched_columns
            }
        )
        return typed_df.filter(in_time_range(col("created_date"), start, end))

    def _shares(self, start: datetime, end: datetime) -> list[str]:
        stride = (max(start, end) - start) / self.connections
        boundaries = [start + stride * index for index in range(self.connections)] + [
            end
        ]
        return [
            f"created_date >= '{lower}' AND created_date < '{upper}'"
            for lower, upper in pairwise(boundaries)
        ]

    def _first_sign_up(self) -> datetime | None:
        query = f"(SELECT MIN(created_date) AS earliest FROM {self.table}) bounds"
        bounds = self.spark.read.jdbc(self.url, query, properties=self._properties())
        return bounds.select(col("earliest").cast("timestamp_ntz")).first()[0]

    def _properties(self) -> dict[str, str]:
        env_credentials = {
            "user": os.environ.get(USER_ENV_VAR),
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        credentials = {
            name: value for name, value in env_credentials.items() if value is not None
        }
        return {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
            **credentials,
        }
