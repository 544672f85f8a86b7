-- Each id's latest landing row, still as text.
SELECT * FROM player_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS FIRST, _file_name DESC, _file_row DESC) = 1
