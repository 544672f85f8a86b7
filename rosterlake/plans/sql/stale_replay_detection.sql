WITH stamped AS (
    SELECT *, regexp_extract(_file_name, 'dwh_player_\d{8}_\d{6}') AS stamp FROM $ranked_loads
    WHERE stamp != '' AND player_id IS NOT NULL AND _loaded_at IS NOT NULL
)
SELECT player_id, w._file_name AS winner_file, w.regulatory_status AS winner_status,
    f._file_name AS freshest_file, f.regulatory_status AS freshest_status,
    winner_status IS DISTINCT FROM freshest_status AS status_differs
FROM (SELECT DISTINCT ON (player_id) * FROM stamped ORDER BY recency) AS w
JOIN (SELECT DISTINCT ON (player_id) * FROM stamped ORDER BY stamp DESC, recency) AS f USING (player_id)
WHERE w.stamp < f.stamp
