WITH due AS (
    SELECT run_id, output_path, user_id,
        EXISTS (FROM $loads_with_drop WHERE drop_path = output_path AND id = user_id) AS arrived
    FROM $successful_runs
    LEFT JOIN source_users
        ON company = 'OLI' AND currency IN ('PEN', 'USD') AND window_start <= created_date AND created_date < window_end
)
SELECT run_id, output_path, count(user_id) AS due_accounts, count(*) FILTER (arrived) AS loaded_accounts,
    count(user_id) FILTER (NOT arrived) AS missing_accounts
FROM due
GROUP BY run_id, output_path
