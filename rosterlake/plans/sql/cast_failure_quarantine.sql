SELECT DISTINCT _file_name, _loaded_at, _file_row, column_name, id, raw_value
FROM (
    SELECT r._file_name, r._loaded_at, r._file_row, r.id,
        unnest(['birth_date', 'created_date', 'verified']) AS column_name,
        unnest([r.birth_date, r.created_date, r.verified]) AS raw_value,
        unnest([t.birth_date IS NULL, t.created_date IS NULL, t.verified IS NULL]) AS became_null
    FROM player_raw AS r
    JOIN $build_bronze_players AS t
        ON r._file_name = t._file_name AND r._file_row = t._file_row AND r._loaded_at IS NOT DISTINCT FROM t._loaded_at
)
WHERE became_null AND trim(raw_value, ' ') != ''
