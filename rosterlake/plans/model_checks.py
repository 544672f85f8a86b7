"""Data quality tests for the published models. Their outcome determines whether a run may update the history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rosterlake import layers
from rosterlake.operators import checks
from rosterlake.operators.checks import Check, CheckReport, VerdictListener
from rosterlake.operators.declared_checks import (
    Rule,
    RuleResult,
    build_check,
    iter_rules,
    run_rules,
    get_rule_statuses,
)
from rosterlake.plans import models
from rosterlake.plans.build import MODELS, build_models
from rosterlake.plans.clocks import AS_OF, PREVIOUS_BUILD
from rosterlake.schemas import BIGINT, MODEL_RULES, build_schema
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec, from_records
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Regex for a well-formed email address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

TEST_RESULTS = TableSpec(
    layers.AUDIT,
    "data_tests",
    build_schema(
        ["model", "column_name", "test_kind", "severity", "failures", "status"],
        failures=BIGINT,
    ),
)
MODEL_RULE_RESULTS = TableSpec(
    layers.AUDIT,
    "declared_model_checks",
    build_schema(
        RuleResult._fields, rule_id=BIGINT, rows_checked=BIGINT, failures=BIGINT
    ),
)

# Maps the model names used in rules to their table specs.
CHECKED_MODELS = {
    "staging": layers.STAGING,
    "dimension": layers.DIMENSION,
    "mart": layers.CITY_MART,
    "exceptions": layers.EXCEPTIONS,
}


def _accepted_codes_rule(column: str, table: models.CodeMapping) -> Rule:
    return Rule(
        "staging",
        None,
        column,
        "accepted_values",
        [str(code) for code in table.codes.values()],
    )


# Warning-only rules: malformed emails that contain an "@", and implausible ages that indicate an incorrect date.
EMAIL_RULE = Rule(
    "staging", None, "email", "match_regex", pattern=EMAIL_PATTERN, severity=checks.WARN
)._replace(where_column="flag_email_invalido", where_value="false")
AGE_RULE = Rule(
    "staging", None, "edad_al_registro", "accepted_range", severity=checks.WARN
)._replace(min_value=0, max_value=models.OLDEST_PLAUSIBLE_AGE)
GENERIC_TESTS = (
    *(Rule(model, None, "player_id", "unique") for model in ("staging", "dimension")),
    *(
        Rule(model, None, "player_id", "not_null")
        for model in ("staging", "dimension", "exceptions")
    ),
    _accepted_codes_rule("national_id_type_code", models.DOCUMENT_TYPES),
    _accepted_codes_rule("currency_code", models.CURRENCIES),
    _accepted_codes_rule("gender_code", models.GENDERS),
    EMAIL_RULE,
    AGE_RULE,
    Rule("mart", None, "total_jugadores", "accepted_range", min_value=0),
)


def minors_in_dimension(dimension: DataFrame, staging: DataFrame) -> DataFrame:
    """Return one row per dimension row flagged as a minor in staging, with the supporting staging columns."""
    minors = staging.filter("flag_menor_de_edad").select(
        "player_id", "birth_date", "edad_al_registro", "_loaded_at"
    )
    return dimension.select("player_id").join(
        minors.dropDuplicates(["player_id"]), "player_id"
    )


def _read_published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        model: warehouse.table(spec).read() for model, spec in CHECKED_MODELS.items()
    }


def _build_model_tests(
    warehouse: Warehouse,
) -> list[tuple[str, DataFrame, list[Check]]]:
    tables = _read_published_models(warehouse)
    generic_suites = [
        (
            model,
            df,
            [build_check(rule, df) for rule in GENERIC_TESTS if rule.model == model],
        )
        for model, df in tables.items()
    ]
    minors = minors_in_dimension(tables["dimension"], tables["staging"])
    return [
        *generic_suites,
        ("dimension", minors, [Check("no_minors", "player_id", lit(True))]),
    ]


def check_models(warehouse: Warehouse) -> CheckReport:
    """Run all twelve tests on the published tables in a single Spark query, then store and return the report."""
    suites, tests = [], {}
    for model, df, suite in _build_model_tests(warehouse):
        tests_by_name = {f"{test.kind}({model}.{test.column})": test for test in suite}
        suites.append((df, tests_by_name))
        tests |= {name: (model, test) for name, test in tests_by_name.items()}
    failure_counts = checks.count_failures(*suites)
    statuses = {
        name: test.status(failure_counts[name]) for name, (_, test) in tests.items()
    }
    results = [
        (
            model,
            test.column,
            test.kind,
            test.severity,
            failure_counts[name],
            statuses[name],
        )
        for name, (model, test) in tests.items()
    ]
    return CheckReport(
        warehouse.table(TEST_RESULTS).replace_with_records(results), statuses
    )


def check_models_by_rules(warehouse: Warehouse, rules: DataFrame) -> CheckReport:
    """Validate the published models against a ``schemas.MODEL_RULES`` table of any size and store the report.

    Each rule targets one of ``CHECKED_MODELS`` and a column of any type. A rule that cannot be run is reported as
    ``invalid``; it does not block the other rules or affect the overall outcome.
    """
    results = list(run_rules(_read_published_models(warehouse), iter_rules(rules)))
    return CheckReport(
        warehouse.table(MODEL_RULE_RESULTS).replace_with_records(results),
        get_rule_statuses(results),
    )


def store_check_failures(
    warehouse: Warehouse, name: str, failures_df: DataFrame, severity: str
) -> CheckReport:
    """Store a check's failing rows for review. If there are any, report and log the check at the given severity."""
    stored_df = warehouse.store(layers.AUDIT, name, failures_df)
    if count := stored_df.count():
        log.log(
            logging.WARNING if severity == checks.WARN else logging.ERROR,
            "%s: %d rows to review",
            name,
            count,
        )
    return CheckReport(stored_df, {name: severity if count else checks.PASS})


def _with_checked_models(
    warehouse: Warehouse, data_dir: str, clock: datetime
) -> Warehouse:
    raw_df = read_input(warehouse.spark, data_dir, "player_raw")
    warehouse.table(layers.STAGING).replace(models.build_current_players(raw_df, clock))
    build_models(
        warehouse,
        raw_df,
        clock,
        [model for model in MODELS if model.spec.layer == "gold"],
    )
    return warehouse


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    on_verdict: VerdictListener | None = None,
) -> DataFrame:
    """Publish staging and the gold tables, test them, and return the report whether they pass or not."""
    return check_models(
        _with_checked_models(Warehouse(spark, root), data_dir, clock)
    ).deliver(on_verdict)


def run_declared_model_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    rules: DataFrame | None = None,
    on_verdict: VerdictListener | None = None,
) -> DataFrame:
    """Publish staging and the gold tables, validate them against a rule table, and return one result per rule.

    ``rules`` defaults to the eleven generic data tests plus the ``check_rules`` input applied to staging.
    """
    if rules is None:
        declared_rules = read_input(spark, data_dir, "check_rules").select(
            lit("staging"), "*"
        )
        staging_rules = declared_rules.replace(
            "id", "player_id", ["column_name", "where_column"]
        )
        rules = from_records(spark, GENERIC_TESTS, MODEL_RULES).union(staging_rules)
    warehouse = _with_checked_models(Warehouse(spark, root), data_dir, clock)
    return check_models_by_rules(warehouse, rules).deliver(on_verdict)


def check_age_range(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return players whose age at sign-up is below 0 or above 120."""
    players = models.read_players(spark, data_dir)
    age = col(AGE_RULE.column_name)
    violated_bound = when(age < 0, "min").otherwise("max").alias("broken_bound")
    out_of_range_df = checks.get_failing_rows(players, build_check(AGE_RULE, players))
    failures_df = out_of_range_df.select(
        "player_id", "birth_date", "created_date", age, violated_bound
    )
    return store_check_failures(
        Warehouse(spark, root), "implausible_ages", failures_df, AGE_RULE.severity
    ).rows


def check_email_pattern(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return players whose email contains an "@" but does not match ``EMAIL_PATTERN``."""
    players = models.read_players(spark, data_dir)
    failures_df = checks.get_failing_rows(
        players, build_check(EMAIL_RULE, players)
    ).select("player_id", "email")
    return store_check_failures(
        Warehouse(spark, root), "malformed_emails", failures_df, EMAIL_RULE.severity
    ).rows


def check_no_minor_in_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    published_at: datetime = PREVIOUS_BUILD,
    on_verdict: VerdictListener | None = None,
) -> DataFrame:
    """Return players in the dimension as of ``published_at`` whom later loads identify as minors."""
    raw_df = read_input(spark, data_dir, "player_raw")
    minors = minors_in_dimension(
        models.build_dimension_as_of(raw_df, published_at),
        models.build_current_players(raw_df),
    )
    return store_check_failures(
        Warehouse(spark, root), "minors_in_dimension", minors, checks.ERROR
    ).deliver(on_verdict)
