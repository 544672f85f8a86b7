-- Each player's latest timed load before each run, flagged.
SELECT * FROM $periodic_runs JOIN $flagged_loads ON _loaded_at < run_clock
QUALIFY recency = min(recency) OVER (PARTITION BY run_clock, player_id)
