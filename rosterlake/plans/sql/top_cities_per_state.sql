WITH cities AS (
    SELECT state, nfc_normalize(lower(trim(city, ' '))) AS city_name, count(*) AS players FROM $build_player_dimension
    WHERE city_name != ''
    GROUP BY ALL
)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY players DESC, city_name))::INT AS city_rank,
    city_name, players, players / sum(players) OVER (PARTITION BY state) AS state_share
FROM cities
QUALIFY city_rank <= 3
