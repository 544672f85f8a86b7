-- Of the error-level tests, only those for null ids can fail on models built by these rules.
WITH seen AS (FROM $players_by_run), runs AS (
    SELECT run_clock,
        ifnull(sum(1 + in_dimension::INT + in_exceptions::INT) FILTER (player_id IS NULL), 0)::INT AS error_tests,
        (bool_or(edad_al_registro NOT BETWEEN 0 AND 120) IS TRUE)::INT + (bool_or(
            contains(email, '@') AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
        ) IS TRUE)::INT AS warn_tests,
        error_tests = 0 AS snapshot_ran,
        count(*) FILTER (in_dimension) AS dimension_rows
    FROM $periodic_runs LEFT JOIN seen USING (run_clock)
    GROUP BY run_clock
), versions AS (
    SELECT player_id, min(run_clock) AS recorded_at FROM seen JOIN runs USING (run_clock)
    WHERE snapshot_ran
    GROUP BY player_id, _loaded_at
)
SELECT *, (SELECT count(*) FROM versions WHERE recorded_at <= run_clock) AS history_rows,
    (SELECT count(DISTINCT player_id) FROM versions WHERE recorded_at <= run_clock) AS open_versions
FROM runs
