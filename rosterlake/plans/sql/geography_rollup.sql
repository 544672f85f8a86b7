SELECT CASE grouping(state, province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province'
    WHEN 3 THEN 'state' ELSE 'total' END
        AS geo_level,
    state, province, city, count(*) AS players, count(*) FILTER (verified) AS verified_players,
    count(*) FILTER (currency_code = 4) AS usd_players, avg(dias_como_jugador) AS mean_tenure_days
FROM $build_player_dimension
GROUP BY ROLLUP (state, province, city)
HAVING count(*) > 0
