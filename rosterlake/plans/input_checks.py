"""Data quality checks for input issues that the models would mask through deduplication, defaults or nulls."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, when

from rosterlake import layers, schemas
from rosterlake.functions.rules import map_codes
from rosterlake.functions.text import is_blank
from rosterlake.operators import checks
from rosterlake.operators.checks import CheckReport, VerdictListener
from rosterlake.operators.declared_checks import (
    iter_rules,
    run_rules,
    get_rule_statuses,
)
from rosterlake.plans import models
from rosterlake.plans.model_checks import store_check_failures
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

RULE_RESULTS = TableSpec(
    layers.AUDIT,
    "declared_checks",
    schemas.build_schema(
        ["rule_id", "severity", "rows_checked", "failures", "status"],
        **dict.fromkeys(["rule_id", "rows_checked", "failures"], schemas.BIGINT),
    ),
)

KEY_COLUMNS = {
    "player_raw": "id",
    "player_stored": "player_id",
    "status_history": "scd_id",
}

# Each table's player id column, and the parent table it references as a foreign key.
PLAYER_COLUMNS = {
    "source_users": "user_id",
    "player_raw": "id",
    "player_stored": "player_id",
    "status_history": "player_id",
}
PARENT_TABLES = {
    "player_raw": "source_users",
    "player_stored": "source_users",
    "status_history": "player_stored",
}


def run_rule_checks(
    warehouse: Warehouse, df: DataFrame, rules: DataFrame
) -> CheckReport:
    """Run a ``schemas.CHECK_RULES`` table of any size against the string columns of ``df``.

    A rule that cannot run is reported as ``invalid``; it does not stop other rules or affect the verdict.
    """
    text_df = df.select(
        *(field.name for field in df.schema if field.dataType == schemas.TEXT)
    )
    results = list(
        run_rules(
            {"input": text_df}, iter_rules(rules.withColumn("model", lit("input")))
        )
    )
    records = [
        tuple(getattr(result, name) for name in RULE_RESULTS.schema.names)
        for result in results
    ]
    return CheckReport(
        warehouse.table(RULE_RESULTS).replace_with_records(records),
        get_rule_statuses(results),
    )


def key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate and null values of a key column as ``test_kind``, ``key_value`` and ``n_records``."""
    suite = {
        check.kind: check for check in (checks.unique(column), checks.not_null(column))
    }
    return checks.get_failing_values((df, suite)).toDF(
        "test_kind", "key_value", "n_records"
    )


def unmapped_categories(loads: DataFrame) -> DataFrame:
    """Return the unmapped category values in players' latest rows, with the default code each one receives."""
    mappings = {
        "national_id_type": models.DOCUMENT_TYPES,
        "currency": models.CURRENCIES,
        "gender": models.GENDERS,
        "regulatory_status": models.STATUSES,
    }
    accepted_values = {
        column: list(mapping.codes) for column, mapping in mappings.items()
    }
    accepted_values["regulatory_status"].append(models.OPEN)
    suite = {
        column: checks.accepted_values(column, values)
        for column, values in accepted_values.items()
    }
    default_code = map_codes(
        col("check"),
        {column: mapping.default for column, mapping in mappings.items()},
        None,
    )
    return checks.get_failing_values((models.latest_loads(loads), suite)).select(
        col("check").alias("column_name"),
        col("value").alias("raw_value"),
        default_code.alias("default_code"),
        col("n_records").alias("players"),
    )


def unreadable_values(loads: DataFrame) -> DataFrame:
    """Return strings that lenient casts turn into null, with their row and column. Blanks are not failures."""
    failures = (
        when(
            ~is_blank(name) & parse(name).isNull(),
            expr(f"struct('{name}' AS column_name, id, {name} AS raw_value)"),
        )
        for name, parse in models.PARSERS.items()
    )
    exploded = loads.select(*schemas.PROVENANCE_COLUMNS, inline(array(*failures)))
    return exploded.filter("column_name IS NOT NULL").distinct()


def run_declared_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    on_verdict: VerdictListener | None = None,
) -> DataFrame:
    """Run the checks declared in ``check_rules`` on the landing table, and return one result per rule."""
    loads = read_input(spark, data_dir, "player_raw")
    rules = read_input(spark, data_dir, "check_rules")
    return run_rule_checks(Warehouse(spark, root), loads, rules).deliver(on_verdict)


def check_key_columns(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """List duplicate and null values in the key columns of the stored tables."""
    violations = (
        key_violations(read_input(spark, data_dir, table), column).select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for table, column in KEY_COLUMNS.items()
    )
    return store_check_failures(
        Warehouse(spark, root),
        "key_violations",
        reduce(DataFrame.union, violations),
        checks.WARN,
    ).rows


def check_referential_integrity(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """List orphan player ids: those present in a child table but missing from its parent."""

    def read_player_ids(table: str) -> DataFrame:
        return read_input(spark, data_dir, table).select(
            col(PLAYER_COLUMNS[table]).alias("player_id")
        )

    violations = (
        checks.find_orphan_keys(
            read_player_ids(child), read_player_ids(parent), "player_id"
        ).select(
            lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
        )
        for child, parent in PARENT_TABLES.items()
    )
    return store_check_failures(
        Warehouse(spark, root),
        "orphan_players",
        reduce(DataFrame.union, violations),
        checks.WARN,
    ).rows


def check_accepted_values(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """List unmapped category values that silently fall back to default codes."""
    violations = unmapped_categories(read_input(spark, data_dir, "player_raw"))
    return store_check_failures(
        Warehouse(spark, root), "unmapped_categories", violations, checks.WARN
    ).rows


def cast_failure_quarantine(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Quarantine unparseable dates, timestamps and booleans so they can be corrected."""
    violations = unreadable_values(read_input(spark, data_dir, "player_raw"))
    return store_check_failures(
        Warehouse(spark, root), "unreadable_values", violations, checks.WARN
    ).rows
