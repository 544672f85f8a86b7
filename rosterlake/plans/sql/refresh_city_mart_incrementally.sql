SELECT run_clock, city, currency_code, count(*) AS total_jugadores, count(*) FILTER (verified) AS jugadores_verificados,
    avg(run_clock::DATE - created_date::DATE) AS promedio_dias_como_jugador
FROM (
    FROM $periodic_runs JOIN $flagged_loads ON _loaded_at < run_clock OR _loaded_at IS NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY run_clock, player_id)
)
WHERE in_dimension
GROUP BY run_clock, city, currency_code
