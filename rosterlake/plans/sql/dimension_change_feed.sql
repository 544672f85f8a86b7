WITH sides AS (
    SELECT 'old' AS side, * FROM $previous_dimension
    UNION ALL SELECT 'new', * FROM $current_players WHERE in_dimension
), cells AS (
    FROM (
        SELECT side, player_id, COLUMNS([
            'db', 'alias', 'first_name', 'last_name', 'email', 'city', 'state', 'province', 'currency_code',
            'national_id_type_code', 'status_code', 'gender_code', 'regulatory_status', 'verified', 'created_date'
        ])::VARCHAR
        FROM sides
    )
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (side, player_id))))
), updates AS (
    SELECT a.player_id, list(a.column_name ORDER BY a.column_name) AS changed_columns
    FROM cells AS a JOIN cells AS b ON a.player_id IS NOT DISTINCT FROM b.player_id AND a.column_name = b.column_name
    WHERE a.side = 'old' AND b.side = 'new' AND a.text IS DISTINCT FROM b.text
    GROUP BY a.player_id
), players AS (
    SELECT player_id, max(status_code) FILTER (side = 'old') AS old_status_code,
        max(status_code) FILTER (side = 'new') AS new_status_code
    FROM sides
    GROUP BY player_id
)
SELECT players.player_id,
    CASE WHEN old_status_code IS NULL THEN 'insert'
        WHEN new_status_code IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    ifnull(updates.changed_columns, []) AS changed_columns, old_status_code, new_status_code
FROM players LEFT JOIN updates ON updates.player_id IS NOT DISTINCT FROM players.player_id
WHERE change_type != 'update' OR updates.changed_columns IS NOT NULL
