-- Typed loads under player_id. Among a player's rows, the one with the least recency is the latest.
SELECT id AS player_id, * EXCLUDE (id),
    row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS FIRST, _file_name DESC, _file_row DESC) AS recency
FROM $build_bronze_players
