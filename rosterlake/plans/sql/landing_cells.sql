-- One row per landing row and text column.
SELECT row_no, column_name, text
FROM (SELECT row_number() OVER () AS row_no, * EXCLUDE (_loaded_at, _file_row) FROM player_raw)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
