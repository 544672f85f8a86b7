-- Typed loads with the folder of their file.
SELECT *, ifnull(array_to_string(string_split(_file_name, '/')[:-2], '/'), '') AS drop_path FROM $build_bronze_players
