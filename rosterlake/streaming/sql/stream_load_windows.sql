SELECT time_bucket(INTERVAL 5 MINUTE, _loaded_at) - to_minutes(minutes_back) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS loaded_rows,
    count(*) FILTER (player_id IS NULL) AS null_id_rows, count(*) FILTER (flag_email_invalido) AS invalid_email_rows,
    count(*) FILTER (flag_sin_documento_identidad) AS no_document_rows
FROM (SELECT *, unnest([0, 5]) AS minutes_back FROM $flagged_loads WHERE _loaded_at IS NOT NULL)
GROUP BY window_start
