-- Assumes that every pattern compiles, and that no rule depends on how a timestamp is written.
WITH staging AS MATERIALIZED (FROM $build_staging_players), cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM staging)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), staged_columns AS (
    SELECT column_name, column_type = 'INTEGER' AS is_numeric FROM (DESCRIBE FROM $build_staging_players)
), rules AS (
    SELECT * REPLACE (
        if(column_name = 'id', 'player_id', column_name) AS column_name,
        if(where_column = 'id', 'player_id', where_column) AS where_column,
        if(severity = 'warn', 'warn', 'error') AS severity)
    FROM check_rules
), runnable AS (
    FROM rules JOIN staged_columns USING (column_name)
    WHERE (where_column IS NULL OR where_column IN (SELECT column_name FROM staged_columns))
        AND (rule_kind IN ('not_null', 'unique', 'accepted_range')
            OR rule_kind = 'accepted_values' AND accepted IS NOT NULL
            OR rule_kind = 'match_regex' AND pattern IS NOT NULL)
), covered AS (
    SELECT rule_id, checked.text, count(*) AS n
    FROM runnable
    JOIN cells AS checked USING (column_name)
    JOIN cells AS tested ON tested.row_no = checked.row_no AND tested.column_name = ifnull(where_column, 'player_id')
    WHERE where_column IS NULL OR tested.text = where_value
    GROUP BY ALL
), counted AS (
    SELECT rule_id, ifnull(sum(n), 0)::BIGINT AS rows_checked, ifnull(sum(CASE rule_kind
        WHEN 'not_null' THEN if(text IS NULL, n, 0)
        WHEN 'unique' THEN if(text IS NOT NULL AND n > 1, 1, 0)
        WHEN 'accepted_values' THEN if(text IS NOT NULL AND list_contains(accepted, text) IS NOT TRUE, 1, 0)
        WHEN 'accepted_range' THEN if(
            (is_numeric OR regexp_full_match(text, '\d{1,18}'))
                AND (try_cast(text AS BIGINT) < min_value OR try_cast(text AS BIGINT) > max_value), n, 0)
        WHEN 'match_regex' THEN if(NOT regexp_full_match(text, pattern), n, 0)
    END), 0)::BIGINT AS failures
    FROM runnable LEFT JOIN covered USING (rule_id)
    GROUP BY rule_id
)
SELECT 'staging' AS model, rule_id, column_name, rule_kind, severity, rows_checked, failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN severity ELSE 'invalid' END AS status
FROM rules LEFT JOIN counted USING (rule_id)
UNION ALL
SELECT model, NULL, column_name, test_kind, severity,
    CASE
        WHEN column_name = 'email' THEN (SELECT count(*) FROM staging WHERE NOT flag_email_invalido)
        WHEN model = 'staging' THEN (SELECT count(*) FROM staging)
        WHEN model = 'dimension' THEN (SELECT count(*) FROM $build_player_dimension)
        WHEN model = 'exceptions' THEN (SELECT count(*) FROM $build_compliance_exceptions)
        ELSE (SELECT count(*) FROM $build_city_mart)
    END,
    failures, status
FROM $run_data_tests
WHERE test_kind != 'no_minors'
