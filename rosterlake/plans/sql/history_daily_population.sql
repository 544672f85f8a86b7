SELECT midnight::DATE - 1 AS report_date, regulatory_status, count(DISTINCT player_id) AS players,
    count(DISTINCT player_id) FILTER (verified) AS verified_players
FROM generate_series(TIMESTAMP '2024-10-02', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) AS ends_of_days (midnight)
JOIN $placed_versions ON valid_from <= midnight AND midnight < ifnull(valid_to, 'infinity')
GROUP BY ALL
