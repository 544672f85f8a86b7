SELECT * EXCLUDE (applies) FROM (
    SELECT player_id,
        unnest(['birth_date_missing', 'birth_date_unreadable', 'created_date_unknown', 'created_date_future'])
            AS reason,
        unnest([r.birth_date, r.birth_date, r.created_date, r.created_date]) AS raw_value,
        unnest([
            ifnull(trim(r.birth_date, ' '), '') = '', trim(r.birth_date, ' ') != '' AND p.birth_date IS NULL,
            p.created_date IS NULL, flag_fecha_futura
        ]) AS applies,
        in_dimension, in_exceptions
    FROM $current_players AS p JOIN $latest_raw_loads AS r ON r.id IS NOT DISTINCT FROM player_id
)
WHERE applies
