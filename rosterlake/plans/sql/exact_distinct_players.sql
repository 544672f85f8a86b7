-- The true figures that the daily sketches estimate.
WITH loads AS (
    SELECT id, _loaded_at::DATE AS loaded_on FROM player_raw WHERE id IS NOT NULL AND _loaded_at IS NOT NULL
)
SELECT load_date, count(*) FILTER (loaded_on = load_date) AS loaded_rows,
    count(DISTINCT id) FILTER (loaded_on = load_date) AS day_players,
    count(DISTINCT id) FILTER (loaded_on >= load_date - 6) AS week_players,
    count(DISTINCT id) AS total_players
FROM (SELECT DISTINCT loaded_on AS load_date FROM loads) JOIN loads ON loaded_on <= load_date
GROUP BY load_date
