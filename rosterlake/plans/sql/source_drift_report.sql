SELECT * FROM (
    SELECT player_id,
        unnest(['regulatory_status', 'verified', 'birth_date', 'national_id', 'email', 'city']) AS column_name,
        nullif(unnest([
            w.regulatory_status, w.verified::VARCHAR, birth_date::VARCHAR, w.national_id, w.email, w.city
        ]), '') AS warehouse_value,
        nullif(unnest([
            s.regulatory_status, s.verified::VARCHAR, birthday::VARCHAR, s.national_id, s.email, s.city
        ]), '') AS source_value,
        _loaded_at
    FROM $ranked_loads AS w JOIN source_users AS s ON user_id = player_id AND recency = 1
)
WHERE warehouse_value IS DISTINCT FROM source_value
