WITH load_times AS (
    SELECT id, _loaded_at, count(*) AS n,
        _loaded_at > lag(_loaded_at) OVER (PARTITION BY id ORDER BY _loaded_at) + INTERVAL 6 HOUR AS after_pause
    FROM player_raw
    WHERE id IS NOT NULL AND _loaded_at IS NOT NULL
    GROUP BY id, _loaded_at
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY _loaded_at) AS burst FROM load_times
)
SELECT id AS player_id, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
    sum(n)::BIGINT AS loaded_rows
FROM numbered
GROUP BY id, burst
HAVING count(*) > 1
