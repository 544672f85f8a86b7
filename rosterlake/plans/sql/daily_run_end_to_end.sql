WITH landing AS (
    FROM $build_bronze_players
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-07-01 00:05:00' AS _loaded_at,
        'landing/players/dwh_player_20250701_000000/part-00000.csv' AS _file_name
    FROM $extract_users_to_csv
), latest AS (
    SELECT DISTINCT ON (id) * FROM landing ORDER BY _loaded_at DESC NULLS FIRST, _file_name DESC, _file_row DESC
)
SELECT city, if(currency = 'USD', 4, 14) AS currency_code, count(*) AS total_jugadores,
    count(*) FILTER (verified) AS jugadores_verificados,
    avg(DATE '2025-07-01' - created_date::DATE) AS promedio_dias_como_jugador,
    NOT EXISTS (FROM landing WHERE id IS NULL) AS snapshot_ran
FROM latest
WHERE contains(email, '@') AND birth_date IS NOT NULL AND (year(created_date) - year(birth_date) < 18) IS NOT TRUE
    AND EXISTS (FROM landing WHERE _loaded_at > TIMESTAMP '2025-06-30 23:50:00')
GROUP BY city, currency_code
