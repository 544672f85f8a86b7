-- The true counts that the frequent-value sketches estimate.
SELECT column_name, text AS raw_value, count(*) AS true_rows, (SELECT count(*) FROM player_raw) AS all_rows
FROM $landing_cells
WHERE column_name IN ('id', 'national_id', 'phone', 'email') AND text IS NOT NULL
GROUP BY column_name, text
