WITH batch AS (
    SELECT * EXCLUDE (_file_row, recency) FROM $ranked_loads
    WHERE _loaded_at > ifnull((SELECT max(_loaded_at) FROM player_stored), TIMESTAMP '1900-01-01')
    QUALIFY recency = min(recency) OVER (PARTITION BY player_id)
)
SELECT batch.* FROM batch LEFT JOIN player_stored USING (player_id)
UNION ALL BY NAME
SELECT * FROM player_stored ANTI JOIN batch USING (player_id)
