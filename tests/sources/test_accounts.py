"""Tests for JDBC reads, using the embedded Derby database bundled with Spark and dummy credentials."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from rosterlake import schemas
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.extract import (
    extract_full_backfill,
    extract_users_to_csv,
    select_in_scope_accounts,
)
from rosterlake.sources.accounts import PASSWORD_ENV_VAR, USER_ENV_VAR, DatabaseAccounts
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, get_physical_plan, write_inputs

URL = "jdbc:derby:memory:accounts"
USER = "app"
PASSWORD = "made-up-secret"
SQL_TYPES = {
    "string": "VARCHAR(6000)",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}
ACCOUNTS = generate_edge_case_tables()["source_users"]


def to_sql_literal(value) -> str:
    if value is None:
        return "NULL"
    return (
        str(value)
        if isinstance(value, bool)
        else "'" + str(value).replace("'", "''") + "'"
    )


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> DatabaseAccounts:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("database") / "log")
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(URL + ";create=true")
    statement = connection.createStatement()
    columns = ", ".join(
        f'"{c.name.upper()}" {SQL_TYPES[c.dataType.simpleString()]}'
        for c in schemas.SOURCE_USERS
    )
    statement.execute(f"CREATE TABLE users ({columns}, pin VARCHAR(4))")
    for account in ACCOUNTS:
        values = ", ".join(
            to_sql_literal(account.get(name)) for name in schemas.SOURCE_USERS.names
        )
        statement.execute(f"INSERT INTO users VALUES ({values}, '0000')")
    connection.close()
    return DatabaseAccounts(spark, URL, connections=4)


@pytest.mark.parametrize("job", [extract_users_to_csv, extract_full_backfill])
def test_jdbc_source_matches_file_source(spark, database, tmp_path, job):
    expected_df = job(spark, write_inputs(tmp_path, source_users=ACCOUNTS))
    assert not expected_df.isEmpty()
    assert_rows_equal(job(spark, "unused", source=database), expected_df)


def test_jdbc_read_is_partitioned_with_filter_pushdown_and_column_pruning(database):
    accounts_df = select_in_scope_accounts(
        database.created_between(datetime(2025, 6, 28), AS_OF)
    )
    plan = get_physical_plan(accounts_df).upper()
    assert (
        "NUMPARTITIONS=4" in plan
        and "*EQUALTO(COMPANY,OLI)" in plan
        and "*IN(CURRENCY" in plan
    )
    assert "PIN" not in plan
    assert accounts_df.select(spark_partition_id()).distinct().count() == 4


def test_password_is_rejected_in_url_and_not_leaked_in_repr_or_plan(
    spark, database, monkeypatch
):
    monkeypatch.setenv(USER_ENV_VAR, USER)
    monkeypatch.setenv(PASSWORD_ENV_VAR, PASSWORD)
    assert PASSWORD not in repr(database) + get_physical_plan(
        database.created_between(None, AS_OF)
    )
    for url in (
        f"jdbc:mysql://db.example/data?password={PASSWORD}",
        f"jdbc:mysql://{USER}:{PASSWORD}@db.example/data",
    ):
        with pytest.raises(ValueError, match=PASSWORD_ENV_VAR) as exc_info:
            DatabaseAccounts(spark, url)
        assert PASSWORD not in str(exc_info.value)


def test_id_column_is_configurable(database):
    accounts_df = replace(database, id_column="pin").created_between(None, AS_OF)
    assert_rows_equal(accounts_df.select("user_id").distinct(), [("0000",)])
