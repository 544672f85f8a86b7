WITH versions AS (
    SELECT DISTINCT player_id, alias, regulatory_status, verified, city, valid_from, 'stored' AS origin
        FROM $placed_versions
    UNION ALL
    SELECT player_id, alias, regulatory_status, verified, city, _loaded_at, 'added'
    FROM $observations AS o ANTI JOIN status_history AS h ON h.player_id = o.player_id AND h.valid_from = o._loaded_at
)
SELECT * EXCLUDE (origin),
    (SELECT min(valid_from) FROM versions WHERE player_id = v.player_id AND valid_from > v.valid_from) AS valid_to,
        origin
FROM versions AS v
