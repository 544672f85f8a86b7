WITH held AS (
    SELECT unnest(['raw', 'bronze']) AS layer, TIMESTAMP '2025-07-01' AS run_clock, _file_name, id FROM player_raw
    UNION ALL
    SELECT 'bronze', TIMESTAMP '2025-06-16', _file_name, id FROM player_raw
    WHERE _loaded_at < TIMESTAMP '2025-06-16' OR _loaded_at IS NULL
)
SELECT layer, run_clock, _file_name, count(*) AS row_count, count(DISTINCT id) AS players FROM held GROUP BY ALL
