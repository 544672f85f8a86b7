WITH staging AS (FROM $current_players), dimension AS (FROM staging WHERE in_dimension),
results (model, column_name, test_kind, severity, failures) AS (
    SELECT 'staging', 'player_id', 'unique', 'error', count(*)
        FROM (SELECT 1 FROM staging GROUP BY player_id HAVING count(player_id) > 1)
    UNION ALL SELECT 'dimension', 'player_id', 'unique', 'error', count(*)
        FROM (SELECT 1 FROM dimension GROUP BY player_id HAVING count(player_id) > 1)
    UNION ALL SELECT 'staging', 'player_id', 'not_null', 'error', count(*) FROM staging WHERE player_id IS NULL
    UNION ALL SELECT 'dimension', 'player_id', 'not_null', 'error', count(*) FROM dimension WHERE player_id IS NULL
    UNION ALL SELECT 'exceptions', 'player_id', 'not_null', 'error', count(*)
        FROM staging WHERE in_exceptions AND player_id IS NULL
    UNION ALL SELECT 'staging', 'national_id_type_code', 'accepted_values', 'error',
        count(DISTINCT national_id_type_code)
        FROM staging WHERE national_id_type_code NOT IN (1, 2, 3)
    UNION ALL SELECT 'staging', 'currency_code', 'accepted_values', 'error', count(DISTINCT currency_code)
        FROM staging WHERE currency_code NOT IN (4, 14)
    UNION ALL SELECT 'staging', 'gender_code', 'accepted_values', 'error', count(DISTINCT gender_code)
        FROM staging WHERE gender_code NOT IN (1, 2, 3)
    UNION ALL SELECT 'staging', 'edad_al_registro', 'accepted_range', 'warn', count(*) FROM $check_age_range
    UNION ALL SELECT 'staging', 'email', 'match_regex', 'warn', count(*) FROM $check_email_pattern
    UNION ALL SELECT 'mart', 'total_jugadores', 'accepted_range', 'error', count(*)
        FROM $build_city_mart WHERE total_jugadores < 0
    UNION ALL SELECT 'dimension', 'player_id', 'no_minors', 'error', count(*)
        FROM dimension WHERE player_id IN (SELECT player_id FROM staging WHERE flag_menor_de_edad)
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM results
