WITH key_values (table_name, column_name, key_value) AS (
    SELECT 'player_raw', 'id', id FROM player_raw
    UNION ALL SELECT 'player_stored', 'player_id', player_id FROM player_stored
    UNION ALL SELECT 'status_history', 'scd_id', scd_id FROM status_history
)
SELECT table_name, column_name, if(key_value IS NULL, 'not_null', 'unique') AS test_kind, key_value,
    count(*) AS n_records
FROM key_values
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
