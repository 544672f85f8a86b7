WITH sightings AS (
    SELECT id, _loaded_at AS seen_at FROM $build_bronze_players WHERE verified
    UNION ALL SELECT player_id, valid_from FROM status_history WHERE verified
), members AS (
    SELECT created_date, (SELECT min(seen_at) FROM sightings WHERE id = player_id) AS verified_at FROM $current_players
    WHERE player_id IS NOT NULL AND created_date < TIMESTAMP '2025-07-01'
)
SELECT date_trunc('week', created_date)::DATE AS cohort_week, count(*) AS players,
    count(*) FILTER (verified_at <= created_date + INTERVAL 2 DAY) AS within_2_days,
    count(*) FILTER (verified_at <= created_date + INTERVAL 7 DAY) AS within_7_days,
    count(*) FILTER (verified_at <= created_date + INTERVAL 30 DAY) AS within_30_days,
    count(verified_at) AS ever_verified
FROM members
GROUP BY cohort_week
