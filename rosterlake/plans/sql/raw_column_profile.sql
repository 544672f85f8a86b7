WITH counted AS (
    SELECT column_name, text, count(*) AS n FROM $landing_cells GROUP BY ALL
)
SELECT column_name, ifnull(sum(n), 0)::BIGINT AS total_rows,
    ifnull(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
    ifnull(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_rows,
    count(text) AS distinct_values, max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    ifnull(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM (DESCRIBE player_raw) LEFT JOIN counted USING (column_name)
WHERE NOT starts_with(column_name, '_')
GROUP BY column_name
