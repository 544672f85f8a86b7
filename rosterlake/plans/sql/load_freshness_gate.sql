SELECT count(*) FILTER (_loaded_at > TIMESTAMP '2025-06-30 23:50:00') AS recent_rows, recent_rows > 0 AS gate_open,
    max(_loaded_at) AS newest_loaded_at
FROM player_raw
