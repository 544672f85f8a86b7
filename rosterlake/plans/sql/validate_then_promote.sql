SELECT city, currency_code, count(*) AS total_jugadores, count(*) FILTER (verified) AS jugadores_verificados,
    avg(run_clock::DATE - created_date::DATE) AS promedio_dias_como_jugador, run_clock AS published_clock
FROM $players_by_run
WHERE in_dimension AND run_clock = (
    SELECT max(run_clock) FROM $gated_snapshot_runs
    WHERE snapshot_ran AND run_clock IN ('2025-05-01', '2025-06-01', '2025-07-01')
)
GROUP BY city, currency_code, run_clock
