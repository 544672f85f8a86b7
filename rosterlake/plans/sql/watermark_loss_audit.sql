WITH mark AS (
    SELECT max(_loaded_at) AS watermark FROM player_stored
), lost AS (
    SELECT id, count(*) AS lost_rows, max(_loaded_at) AS newest_lost_at
    FROM player_raw AS r
    WHERE id IS NOT NULL AND _loaded_at <= (FROM mark)
        AND NOT EXISTS (FROM player_stored AS s WHERE s.player_id = r.id AND s._loaded_at >= r._loaded_at)
    GROUP BY id
)
SELECT id AS player_id,
    if(EXISTS (FROM player_stored AS s WHERE s.player_id = lost.id), 'stale', 'missing') AS loss_kind,
    lost_rows, newest_lost_at,
    (SELECT max(_loaded_at) FROM player_stored AS s WHERE s.player_id = lost.id) AS stored_loaded_at,
    EXISTS (FROM player_raw AS r WHERE r.id = lost.id AND _loaded_at > (FROM mark)) AS healed_later
FROM lost
