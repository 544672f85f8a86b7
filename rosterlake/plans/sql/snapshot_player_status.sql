WITH staging AS (FROM $current_players), open_versions AS (FROM status_history WHERE valid_to IS NULL)
SELECT h.* REPLACE (if(h.valid_to IS NULL AND h.valid_from < s._loaded_at, s._loaded_at, h.valid_to) AS valid_to)
FROM status_history AS h LEFT JOIN staging AS s USING (player_id)
UNION ALL
SELECT player_id, alias, regulatory_status, verified, city, _loaded_at,
    md5(to_json([player_id, _loaded_at::VARCHAR])::VARCHAR), _loaded_at, _loaded_at, NULL
FROM staging AS s
WHERE NOT EXISTS (FROM open_versions AS o WHERE o.player_id = s.player_id)
    OR EXISTS (FROM open_versions AS o WHERE o.player_id = s.player_id AND o.valid_from < s._loaded_at)
