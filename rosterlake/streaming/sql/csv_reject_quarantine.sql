WITH records AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)') AS fields FROM landing_lines
    WHERE file_name LIKE 'landing/players/%.csv'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), counted AS (
    SELECT *, if(array_to_string(fields, '') = ',' || line_text, len(fields), NULL)::INT AS field_count FROM records
)
SELECT file_name, line_no,
    CASE WHEN field_count < 24 THEN 'too_few_fields' WHEN field_count > 24 THEN 'too_many_fields' ELSE 'bad_quoting' END
        AS reason,
    field_count, line_text
FROM counted
WHERE field_count IS DISTINCT FROM 24
