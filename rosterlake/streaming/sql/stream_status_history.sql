SELECT player_id, _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY player_id ORDER BY _loaded_at) AS valid_to,
    alias, regulatory_status, verified, city
FROM $observations
