-- The history rows that have a player and a start.
SELECT * FROM status_history WHERE player_id IS NOT NULL AND valid_from IS NOT NULL
