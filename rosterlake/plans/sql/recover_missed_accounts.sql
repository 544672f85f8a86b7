SELECT *, if(covering_runs = 0, 'never_extracted', 'not_loaded') AS reason
FROM (
    SELECT user_id AS player_id, created_date,
        (SELECT count(*) FROM $successful_runs WHERE window_start <= created_date AND created_date < window_end)::INT
            AS covering_runs
    FROM $wanted_accounts
    WHERE NOT EXISTS (FROM player_raw WHERE id = user_id)
        AND NOT EXISTS (FROM player_stored AS s WHERE s.player_id = user_id)
)
