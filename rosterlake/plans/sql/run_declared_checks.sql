-- Assumes that every pattern compiles.
WITH cells AS MATERIALIZED (FROM $landing_cells), text_columns AS (
    SELECT column_name FROM (DESCRIBE player_raw) WHERE column_type = 'VARCHAR'
), runnable AS (
    FROM check_rules
    WHERE column_name IN (FROM text_columns) AND (where_column IS NULL OR where_column IN (FROM text_columns))
        AND (rule_kind IN ('not_null', 'unique', 'accepted_range')
            OR rule_kind = 'accepted_values' AND accepted IS NOT NULL
            OR rule_kind = 'match_regex' AND pattern IS NOT NULL)
), covered AS (
    SELECT rule_id, checked.text, count(*) AS n
    FROM runnable
    JOIN cells AS checked USING (column_name)
    JOIN cells AS tested ON tested.row_no = checked.row_no AND tested.column_name = ifnull(where_column, 'id')
    WHERE where_column IS NULL OR tested.text = where_value
    GROUP BY ALL
), counted AS (
    SELECT rule_id, ifnull(sum(n), 0)::BIGINT AS rows_checked, ifnull(sum(CASE rule_kind
        WHEN 'not_null' THEN if(text IS NULL, n, 0)
        WHEN 'unique' THEN if(text IS NOT NULL AND n > 1, 1, 0)
        WHEN 'accepted_values' THEN if(text IS NOT NULL AND list_contains(accepted, text) IS NOT TRUE, 1, 0)
        WHEN 'accepted_range' THEN if(
            regexp_full_match(text, '\d{1,18}')
                AND (try_cast(text AS BIGINT) < min_value OR try_cast(text AS BIGINT) > max_value), n, 0)
        WHEN 'match_regex' THEN if(NOT regexp_full_match(text, pattern), n, 0)
    END), 0)::BIGINT AS failures
    FROM runnable LEFT JOIN covered USING (rule_id)
    GROUP BY rule_id
), rules AS (
    SELECT rule_id, if(severity = 'warn', 'warn', 'error') AS severity FROM check_rules
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN severity ELSE 'invalid' END AS status
FROM rules LEFT JOIN counted USING (rule_id)
