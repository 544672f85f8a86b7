WITH contents AS (
    SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (_file_name, _loaded_at, _file_row, drop_path))))::VARCHAR AS own
    FROM $loads_with_drop
), compared AS (
    SELECT *, lag(own) OVER (PARTITION BY id ORDER BY _loaded_at NULLS LAST, _file_name, _file_row) AS earlier
        FROM contents
)
SELECT drop_path, count(*) AS total_rows,
    count(id) FILTER (earlier IS NULL) AS new_rows,
    count(id) FILTER (earlier != own) AS changed_rows,
    count(id) FILTER (earlier = own) AS unchanged_rows,
    count(*) FILTER (id IS NULL) AS keyless_rows
FROM compared
GROUP BY drop_path
