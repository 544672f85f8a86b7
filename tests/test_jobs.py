"""Validate every job against reference SQL or its guaranteed bounds, using sample, edge-case and empty tables."""

import csv
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import Row

from rosterlake import cross_checks
from rosterlake.jobs import JOBS
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, run_sql, write_inputs

JOBS_WITH_SQL_CHECKS = sorted(JOBS.keys() & cross_checks.list_statement_names())


@dataclass
class JobRunner:
    """A directory of input tables and the results of the jobs run against it."""

    folder: str
    results: dict[str, Future[tuple[list[str], list[Row]]]]

    def rows(self, job: str) -> list[Row]:
        return self.results[job].result()[1]

    def sql(self, query: str) -> list[tuple]:
        return run_sql(self.folder, cross_checks.expand_subqueries(query))[1]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def inputs(request, spark, sample_data, tmp_path_factory) -> Iterator[JobRunner]:
    """Run the selected tests' jobs concurrently, since query planning dominates runtime on tables this small."""
    if request.param == "sample":
        data_dir = f"{sample_data}/sf0.001"
    else:
        tables = generate_edge_case_tables() if request.param == "awkward" else {}
        data_dir = write_inputs(tmp_path_factory.mktemp(request.param), **tables)

    def run_job(job: str) -> tuple[list[str], list[Row]]:
        result_df = JOBS[job](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = dict.fromkeys(
        case["job"] for case in cases if case["inputs"] == request.param
    )
    pool = ThreadPoolExecutor(6)
    yield JobRunner(data_dir, {job: pool.submit(run_job, job) for job in selected_jobs})
    pool.shutdown(cancel_futures=True)


def parametrize_jobs(*names: str):
    return pytest.mark.parametrize("job", names)


@parametrize_jobs(*JOBS_WITH_SQL_CHECKS)
def test_result_matches_reference_sql(inputs, job):
    columns, rows = inputs.results[job].result()
    expected_columns, expected = run_sql(
        inputs.folder, cross_checks.load_statement(job)
    )
    assert columns == expected_columns
    assert_rows_equal(rows, expected)


@parametrize_jobs("ingest_csv_to_raw")
def test_ingest_loads_each_well_formed_record_once(inputs, job):
    valid_lines = inputs.sql("""
        SELECT line_text, file_name FROM landing_lines ANTI JOIN $csv_reject_quarantine USING (file_name, line_no)
        WHERE file_name LIKE 'landing/players/%.csv' AND line_no > 1
    """)
    expected = [
        (*(field or None for field in next(csv.reader([line_text]))), file_name)
        for line_text, file_name in valid_lines
    ]
    loaded_rows = inputs.rows(job)
    assert_rows_equal([row[:-1] for row in loaded_rows], expected)
    load_times = {(row._file_name, row._loaded_at) for row in loaded_rows}
    assert (
        len(load_times) == len(dict(load_times))
        and None not in dict(load_times).values()
    )


@parametrize_jobs("stream_compliance_alerts")
def test_alerts_reference_one_trigger_per_player_and_reason(inputs, job):
    triggers = set(inputs.sql("FROM $alert_triggers"))
    alerts = inputs.rows(job)
    assert_rows_equal(
        [alert[:2] for alert in alerts], {trigger[:2] for trigger in triggers}
    )
    assert set(alerts) <= triggers


@parametrize_jobs("stream_drop_reloads")
def test_reloaded_records_are_deduplicated(inputs, job):
    deduplicated_rows = inputs.rows(job)
    expected = inputs.sql("SELECT DISTINCT * EXCLUDE (_loaded_at) FROM player_raw")
    assert_rows_equal(
        [(*row[:-2], row._file_row) for row in deduplicated_rows], expected
    )
    assert set(deduplicated_rows) <= set(inputs.sql("FROM player_raw"))


@parametrize_jobs("approx_distinct_players")
def test_distinct_players_are_estimated_within_five_percent(inputs, job):
    exact_daily_counts = inputs.sql("FROM $exact_distinct_players ORDER BY load_date")
    for estimated, exact in zip(
        sorted(inputs.rows(job)), exact_daily_counts, strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@parametrize_jobs("approx_frequent_values")
def test_finds_all_frequent_values_and_excludes_rare_values(inputs, job):
    estimated_counts = {
        (row.column_name, row.raw_value): row.estimated_rows for row in inputs.rows(job)
    }
    assert len(estimated_counts) == len(inputs.rows(job))
    for column, value, exact_count, total_count in inputs.sql(
        "FROM $exact_value_shares"
    ):
        if (column, value) in estimated_counts:
            assert (
                exact_count
                >= total_count / 1000
                >= abs(estimated_counts.pop((column, value)) - exact_count)
            )
        else:
            assert exact_count < total_count / 500
    assert not estimated_counts


@parametrize_jobs("approx_tenure_percentiles")
def test_percentiles_are_observed_values_within_rank_tolerance(inputs, job):
    groups = inputs.sql("""
        SELECT state, currency_code, list_sort(list(dias_como_jugador)) FROM $build_player_dimension
        WHERE dias_como_jugador IS NOT NULL GROUP BY ALL
    """)
    tenures = {(state, currency): values for state, currency, values in groups}
    assert_rows_equal(
        [row[:3] for row in inputs.rows(job)],
        [(*group, len(values)) for group, values in tenures.items()],
    )
    for row in inputs.rows(job):
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = math.floor((quantile - 0.005) * row.players)
            max_rank = math.ceil((quantile + 0.005) * row.players)
            assert estimate in tenures[row[:2]][max(min_rank, 1) - 1 : max_rank]


@parametrize_jobs("review_sample")
def test_review_sample_fills_each_quota_from_its_stratum(inputs, job):
    players = inputs.sql(
        "SELECT player_id, status_code, in_exceptions FROM $player_identities"
    )
    stratum_sizes = Counter(player[1:] for player in players)
    sampled_rows = inputs.rows(job)
    quotas = {
        (*stratum, size): math.ceil(size / (5 if stratum[1] else 50))
        for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[1:] for row in sampled_rows) == quotas
    assert len({row[:3] for row in sampled_rows} & set(players)) == len(sampled_rows)


@parametrize_jobs("predict_verification", "predict_sanction_risk")
def test_every_player_has_label_and_probability(inputs, job):
    label_expr = (
        "verified IS TRUE" if job == "predict_verification" else "status_code IN (4, 7)"
    )
    expected = inputs.sql(f"""
        SELECT player_id, created_date >= '2025-05-01', {label_expr} FROM $player_identities
        WHERE created_date < '2025-07-01'
    """)
    assert_rows_equal([row[:3] for row in inputs.rows(job)], expected)
    assert all(0 <= row.score <= 1 for row in inputs.rows(job))


@parametrize_jobs("segment_players")
def test_segments_are_compact_and_players_are_assigned_to_nearest_centroid(inputs, job):
    rows = inputs.rows(job)
    expected = inputs.sql("""
        SELECT player_id, edad_al_registro, dias_como_jugador FROM $player_identities
        WHERE in_dimension AND edad_al_registro <= 120 AND dias_como_jugador >= 0
    """)
    assert_rows_equal([row[:3] for row in rows], expected)
    if rows:
        points = np.array([row[1:3] for row in rows], dtype=float)
        points /= points.std(axis=0)
        segments, assignments = np.unique(
            [row.segment for row in rows], return_inverse=True
        )
        centroids = np.array(
            [points[assignments == i].mean(axis=0) for i in range(len(segments))]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), assignments]
        assert set(segments) <= set(range(6))
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
        assert (
            assigned_sq_distances.sum()
            <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
        )


@parametrize_jobs("probabilistic_person_matching")
def test_each_account_maps_to_one_person_identified_by_min_account_id(inputs, job):
    rows = inputs.rows(job)
    accounts_by_person = defaultdict(list)
    assert_rows_equal(
        [row[:1] for row in rows],
        inputs.sql("SELECT player_id FROM $player_identities"),
    )
    for row in rows:
        accounts_by_person[row.person_id, row.person_accounts].append(row.player_id)
    assert all(
        person == (min(accounts), len(accounts))
        for person, accounts in accounts_by_person.items()
    )
