-- DuckDB counts edits in bytes, so each pair is first respelled with one ASCII character per distinct code point.
WITH named AS (
    SELECT player_id, birth_date,
        string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS letters
    FROM $current_players
    WHERE trim(first_name, ' ') != '' AND trim(last_name, ' ') != ''
), pairs AS (
    SELECT a.player_id AS player_a, b.player_id AS player_b, a.birth_date, a.letters AS name_a, b.letters AS name_b,
        list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM named AS a JOIN named AS b ON a.birth_date = b.birth_date AND a.player_id < b.player_id
)
SELECT player_a, player_b, birth_date, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_a], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_b], '')
)::INT AS edit_distance
FROM pairs
WHERE edit_distance <= 2
