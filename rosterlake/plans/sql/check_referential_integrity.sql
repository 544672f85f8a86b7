WITH orphans (child_table, parent_table, player_id) AS (
    SELECT 'player_raw', 'source_users', id FROM player_raw ANTI JOIN source_users ON id = user_id
    UNION ALL SELECT 'player_stored', 'source_users', player_id FROM player_stored ANTI JOIN source_users
        ON player_id = user_id
    UNION ALL SELECT 'status_history', 'player_stored', player_id FROM status_history
        ANTI JOIN player_stored USING (player_id)
)
SELECT *, count(*) AS n_records FROM orphans WHERE player_id IS NOT NULL GROUP BY ALL
