WITH cells AS (
    SELECT player_id, recency, t._file_name, t._loaded_at,
        unnest(['birth_date', 'created_date', 'email', 'national_id']) AS column_name,
        unnest([r.birth_date, r.created_date, r.email, r.national_id]) AS text,
        unnest([
            t.birth_date IS NULL, t.created_date IS NULL, flag_email_invalido, flag_sin_documento_identidad
        ]) AS is_broken
    FROM $flagged_loads AS t
    JOIN player_raw AS r
        ON r._file_name = t._file_name AND r._file_row = t._file_row AND r._loaded_at IS NOT DISTINCT FROM t._loaded_at
)
SELECT DISTINCT ON (player_id, column_name) player_id, column_name, latest.text AS current_value,
    good.text AS good_value, good._file_name AS good_file, good._loaded_at AS good_loaded_at
FROM cells AS latest JOIN cells AS good USING (player_id, column_name)
WHERE latest.recency = 1 AND latest.is_broken AND NOT good.is_broken
ORDER BY good.recency
