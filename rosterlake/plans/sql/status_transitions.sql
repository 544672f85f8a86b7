WITH statuses AS (
    SELECT player_id, valid_from, max(regulatory_status) AS status FROM $placed_versions GROUP BY ALL
), stays AS (
    SELECT * FROM statuses
    WINDOW timeline AS (PARTITION BY player_id ORDER BY valid_from)
    QUALIFY row_number() OVER timeline = 1 OR lag(status) OVER timeline IS DISTINCT FROM status
), moves AS (
    SELECT player_id, status AS from_status, lead(status) OVER timeline AS to_status,
        (epoch_us(lead(valid_from) OVER timeline) - epoch_us(valid_from)) / 86400e6 AS stay_days
    FROM stays
    WINDOW timeline AS (PARTITION BY player_id ORDER BY valid_from)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT player_id) AS players,
    avg(stay_days) AS mean_days, median(stay_days) AS median_days
FROM moves
WHERE stay_days IS NOT NULL
GROUP BY ALL
