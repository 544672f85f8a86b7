WITH accounts AS (
    SELECT * EXCLUDE (company)
        RENAME (user_id AS id, birthday AS birth_date, mobile AS phone, affiliate_tag AS source_tag)
    FROM source_users
    WHERE company = 'OLI' AND currency IN ('PEN', 'USD') AND user_id != ''
), sides AS (
    SELECT 'source' AS side, * FROM accounts
    UNION ALL BY NAME
    SELECT 'warehouse' AS side, player_id AS id, * EXCLUDE (player_id, recency, _file_name, _loaded_at, _file_row)
    FROM $ranked_loads WHERE recency = 1
), cells AS (
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM sides)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (side, id))))
), changed AS (
    SELECT id, list(column_name ORDER BY column_name) AS changed_columns
    FROM cells AS theirs JOIN cells AS ours USING (id, column_name)
    WHERE theirs.side = 'source' AND ours.side = 'warehouse' AND theirs.text IS DISTINCT FROM ours.text
    GROUP BY id
), reloaded AS (
    SELECT id, changed_columns,
        CASE regulatory_status
            WHEN 'ABIERTO' THEN CASE verified WHEN true THEN 2 WHEN false THEN 5 ELSE 1 END
            WHEN 'CERRADO' THEN 3 WHEN 'BLOQUEADO' THEN 4 WHEN 'SUSPENDIDO' THEN 7 ELSE 1
        END AS status_code,
        (year(created_date) - year(birth_date) < 18) IS TRUE AS is_minor,
        contains(email, '@') IS TRUE AND birth_date IS NOT NULL AND NOT is_minor AS in_dimension,
        is_minor OR coalesce(trim(national_id, ' '), '') = '' AS in_exceptions
    FROM changed JOIN accounts USING (id)
)
SELECT player_id, changed_columns, staged.status_code AS old_status_code,
    if(is_replaced, reloaded.status_code, staged.status_code) AS new_status_code,
    if(is_replaced, reloaded.in_dimension, staged.in_dimension) AS in_dimension,
    if(is_replaced, reloaded.in_exceptions, staged.in_exceptions) AS in_exceptions
FROM reloaded
JOIN (
    SELECT *, _loaded_at IS NOT NULL AND (_loaded_at, _file_name)
        < (TIMESTAMP '2025-07-01 00:05:00', 'landing/players/dwh_player_20250701_000000_resync/') AS is_replaced
    FROM $current_players
) AS staged ON player_id = id
