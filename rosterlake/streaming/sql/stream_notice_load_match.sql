SELECT notice_id, object_key, event_time, count(_loaded_at) AS rows_in_time, min(_loaded_at) AS first_loaded_at,
    rows_in_time = 0 AS overdue
FROM $drop_file_notices
LEFT JOIN player_raw ON _file_name = object_key AND _loaded_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTE
GROUP BY notice_id, object_key, event_time
