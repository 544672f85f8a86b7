WITH placed AS (FROM $placed_versions), versions AS (
    SELECT *, (SELECT min(valid_from) FROM placed WHERE player_id = v.player_id AND valid_from > v.valid_from)
        AS next_start,
        row_number() OVER (PARTITION BY player_id, valid_from) AS copy_no,
        bool_or(valid_to IS NULL) OVER (PARTITION BY player_id) AS has_open
    FROM placed AS v
), issues (player_id, issue) AS (
    SELECT player_id, 'null_key' FROM status_history WHERE player_id IS NULL OR valid_from IS NULL
    UNION ALL SELECT player_id, 'overlap' FROM versions WHERE ifnull(valid_to, 'infinity') > next_start
    UNION ALL SELECT player_id, 'gap' FROM versions WHERE valid_to < next_start
    UNION ALL SELECT player_id, 'backwards' FROM versions WHERE valid_to <= valid_from
    UNION ALL SELECT player_id, 'repeated_start' FROM versions WHERE copy_no > 1
    UNION ALL SELECT player_id, 'no_open_version' FROM versions WHERE NOT has_open
)
SELECT *, count(*) AS n_records FROM issues GROUP BY ALL
