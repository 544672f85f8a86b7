WITH windows AS (
    FROM $successful_runs WHERE window_start < window_end
), cuts AS (
    SELECT segment_start,
        (SELECT count(*) FROM windows WHERE window_start <= segment_start AND segment_start < window_end)::INT
            AS runs_covering
    FROM (SELECT window_start AS segment_start FROM windows UNION SELECT window_end FROM windows)
    WHERE segment_start < TIMESTAMP '2025-07-01'
), segments AS (
    SELECT segment_start, lead(segment_start, 1, TIMESTAMP '2025-07-01') OVER (ORDER BY segment_start) AS segment_end,
        runs_covering
    FROM (FROM cuts QUALIFY lag(runs_covering) OVER (ORDER BY segment_start) IS DISTINCT FROM runs_covering)
)
SELECT *, (SELECT count(*) FROM $wanted_accounts WHERE created_date >= segment_start AND created_date < segment_end)
    AS accounts
FROM segments
