WITH files AS (
    SELECT DISTINCT ON (file_name) file_name, record_count AS records_written
    FROM file_manifest
    WHERE record_count IS NOT NULL
    ORDER BY written_at DESC, entry_id DESC
), records AS (
    SELECT *, unnest(generate_series(1, records_written)) AS record_no FROM files
), loaded AS (
    SELECT _file_name, _file_row, max(_loaded_at) AS _loaded_at FROM player_raw GROUP BY ALL
)
SELECT file_name, records_written, count(_file_row) AS records_loaded, count(*) - count(_file_row) AS records_missing,
    min(record_no) FILTER (_file_row IS NULL) AS first_missing_row, max(_loaded_at) AS last_loaded_at,
    if(count(_file_row) = 0, 'never_loaded', 'partial') AS outcome
FROM records LEFT JOIN loaded ON _file_name = file_name AND _file_row = record_no
GROUP BY file_name, records_written
HAVING count(_file_row) < count(*)
