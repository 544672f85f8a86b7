SELECT run_clock, player_id, (created_date > run_clock) IS TRUE AS flag_fecha_futura, in_dimension, in_exceptions,
    if(in_dimension, run_clock::DATE - created_date::DATE, NULL)::INT AS dias_como_jugador
FROM (SELECT unnest(['2025-05-01', '2025-06-01', '2025-07-01', '2025-07-02']::TIMESTAMP[]) AS run_clock)
JOIN $flagged_loads ON _loaded_at < run_clock OR _loaded_at IS NULL OR run_clock = '2025-07-02'
QUALIFY recency = min(recency) OVER (PARTITION BY run_clock, player_id)
