SELECT run_id, output_path, count(DISTINCT _file_name) AS files_loaded, count(_file_name) AS rows_loaded,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at, count(_file_name) > 0 AS arrived
FROM $successful_runs LEFT JOIN $loads_with_drop ON drop_path = output_path
GROUP BY run_id, output_path
