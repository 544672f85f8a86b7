SELECT * EXCLUDE (own)
FROM (
    SELECT DISTINCT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (_file_name, _loaded_at, _file_row))))::VARCHAR AS own
    FROM player_raw
)
WINDOW timeline AS (PARTITION BY id ORDER BY _loaded_at NULLS LAST, _file_name, _file_row)
QUALIFY id IS NULL OR lag(own) OVER timeline IS DISTINCT FROM own OR lead(own) OVER timeline IS NULL
