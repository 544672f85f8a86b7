-- Each player's last row at each load time, flagged.
SELECT * FROM $flagged_loads
WHERE player_id IS NOT NULL AND _loaded_at IS NOT NULL
QUALIFY recency = min(recency) OVER (PARTITION BY player_id, _loaded_at)
