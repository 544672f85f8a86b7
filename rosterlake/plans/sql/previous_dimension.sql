-- The players of the dimension that was built on 2025-06-01.
SELECT * FROM $flagged_loads
WHERE _loaded_at < TIMESTAMP '2025-06-01' OR _loaded_at IS NULL
QUALIFY recency = min(recency) OVER (PARTITION BY player_id) AND in_dimension
