SELECT city, currency_code, count(*) AS total_jugadores, count(*) FILTER (verified) AS jugadores_verificados,
    avg(dias_como_jugador) AS promedio_dias_como_jugador
FROM $build_player_dimension
GROUP BY ALL
