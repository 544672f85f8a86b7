SELECT id AS player_id, alias, regulatory_status, verified, city, run_clock AS valid_from,
    lead(run_clock) OVER (PARTITION BY id ORDER BY run_clock) AS valid_to
FROM (SELECT unnest(['2025-06-29', '2025-06-30', '2025-06-30 15:00:00', '2025-07-01']::TIMESTAMP[]) AS run_clock)
JOIN $landed_accounts ON created_date >= run_clock - INTERVAL 24 HOUR AND created_date < run_clock
