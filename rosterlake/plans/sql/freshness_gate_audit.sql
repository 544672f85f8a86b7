WITH runs AS (
    FROM $successful_runs WHERE finished_at IS NOT NULL
), loads AS (
    SELECT DISTINCT drop_path, _file_name, _loaded_at FROM $loads_with_drop WHERE _loaded_at IS NOT NULL
), polls AS (
    SELECT run_id, unnest(generate_series(finished_at, finished_at + INTERVAL 600 SECOND, INTERVAL 15 SECOND)) AS poll
    FROM runs
), openings AS (
    SELECT run_id, min(poll) AS opened_at
    FROM polls JOIN loads ON _loaded_at <= poll AND _loaded_at > poll - INTERVAL 10 MINUTE
    GROUP BY run_id
)
SELECT run_id, opened_at, count(DISTINCT _file_name) AS own_files,
    count(DISTINCT _file_name) FILTER (_loaded_at <= opened_at) AS files_ready,
    CASE WHEN opened_at IS NULL THEN 'timeout'
        WHEN files_ready = own_files AND own_files > 0 THEN 'complete' ELSE 'early' END
        AS verdict
FROM runs LEFT JOIN openings USING (run_id) LEFT JOIN loads ON drop_path = output_path
GROUP BY run_id, opened_at
