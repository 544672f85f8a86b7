SELECT DISTINCT ON (as_of, player_id) as_of, player_id, regulatory_status, verified, city, valid_from
FROM generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) AS moments (as_of)
JOIN $placed_versions ON valid_from <= as_of AND as_of < ifnull(valid_to, 'infinity')
ORDER BY valid_from DESC, regulatory_status DESC NULLS LAST, verified DESC NULLS LAST, city DESC NULLS LAST
