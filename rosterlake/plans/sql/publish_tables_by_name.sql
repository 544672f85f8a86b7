SELECT environment, city, currency_code, count(*) AS total_jugadores,
    count(*) FILTER (verified) AS jugadores_verificados,
    avg(run_clock::DATE - created_date::DATE) AS promedio_dias_como_jugador,
    count(*) AS dimension_rows, count(player_id) FILTER (in_exceptions) AS exception_players
FROM (
    FROM (VALUES ('prod', TIMESTAMP '2025-06-01'), ('dev', TIMESTAMP '2025-07-01')) AS builds (environment, run_clock)
    JOIN $flagged_loads ON _loaded_at < run_clock OR _loaded_at IS NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY environment, player_id)
)
WHERE in_dimension
GROUP BY environment, city, currency_code
