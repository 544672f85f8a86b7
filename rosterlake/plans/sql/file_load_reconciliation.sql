SELECT file_name, count(notice_id) AS notices, min(event_time) AS first_notice_at, count(_file_row) AS loaded_rows,
    count(DISTINCT _file_row) AS distinct_lines, min(_loaded_at) AS first_loaded_at,
    CASE WHEN loaded_rows = 0 THEN 'never_loaded' WHEN notices = 0 THEN 'unannounced'
        WHEN loaded_rows > distinct_lines THEN 'duplicated' ELSE 'ok' END AS outcome
FROM (
    SELECT object_key AS file_name, notice_id, event_time FROM $drop_file_notices
    UNION ALL BY NAME
    SELECT _file_name AS file_name, _file_row, _loaded_at FROM player_raw
)
GROUP BY file_name
