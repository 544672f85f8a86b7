WITH files AS (
    SELECT try_strptime(regexp_extract(_file_name, 'dwh_player_(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS extracted_at,
        (epoch_us(min(_loaded_at)) - epoch_us(extracted_at)) / 1e6 AS seconds_taken, count(*) AS n
    FROM player_raw
    GROUP BY _file_name
)
SELECT extracted_at::DATE AS extract_date, count(*) AS files, count(*) FILTER (seconds_taken > 600) AS late_files,
    sum(if(seconds_taken > 600, n, 0))::BIGINT AS late_rows, avg(seconds_taken) AS mean_seconds,
    max(seconds_taken) AS max_seconds
FROM files
WHERE seconds_taken IS NOT NULL
GROUP BY extract_date
