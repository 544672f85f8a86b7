WITH offered AS (
    SELECT * EXCLUDE (_file_row, recency) FROM $ranked_loads
    WHERE player_id IS NOT NULL AND _loaded_at IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY player_id)
), judged AS (
    SELECT s.*, o.player_id IS NOT NULL AND (
        s._loaded_at IS NULL OR s._loaded_at < o._loaded_at
            OR s._loaded_at = o._loaded_at AND s._file_name < o._file_name
    ) AS is_older
    FROM player_stored AS s LEFT JOIN offered AS o USING (player_id)
)
SELECT *, 'inserted' AS merge_action FROM offered ANTI JOIN player_stored USING (player_id)
UNION ALL BY NAME
SELECT offered.*, 'updated' AS merge_action FROM offered JOIN judged USING (player_id) WHERE is_older
UNION ALL BY NAME
SELECT * EXCLUDE (is_older), 'kept' AS merge_action FROM judged WHERE NOT is_older
