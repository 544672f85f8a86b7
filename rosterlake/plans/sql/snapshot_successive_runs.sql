WITH seen AS (
    SELECT player_id, alias, regulatory_status, verified, city, _loaded_at FROM $players_by_run
), versions AS (
    SELECT DISTINCT * FROM seen WHERE player_id IS NOT NULL
    UNION ALL SELECT * FROM seen WHERE player_id IS NULL
)
SELECT *, md5(to_json([player_id, _loaded_at::VARCHAR])::VARCHAR) AS scd_id,
    _loaded_at AS updated_at, _loaded_at AS valid_from,
    if(player_id IS NULL, NULL, lead(_loaded_at) OVER (PARTITION BY player_id ORDER BY _loaded_at)) AS valid_to
FROM versions
