SELECT * REPLACE (if(closed_now, TIMESTAMP '2025-07-01', valid_to) AS valid_to)
FROM (
    SELECT *, valid_to IS NULL AND player_id IS NOT NULL AND NOT EXISTS (FROM source_users WHERE user_id = player_id)
        AND (valid_from >= TIMESTAMP '2025-07-01') IS NOT TRUE AS closed_now
    FROM status_history
)
