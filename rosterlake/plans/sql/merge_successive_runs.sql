-- The recursion carries the whole target from one run to the next.
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT run_no, loads.* EXCLUDE (_file_row)
    FROM (SELECT *, row_number() OVER (ORDER BY run_clock) AS run_no FROM $periodic_runs)
    JOIN $ranked_loads AS loads ON _loaded_at < run_clock OR _loaded_at IS NULL
), target AS (
    (
        SELECT * FROM seen WHERE run_no = (SELECT min(run_no) FROM seen)
        QUALIFY recency = min(recency) OVER (PARTITION BY player_id)
    )
    UNION ALL
    (
        WITH batch AS (
            SELECT * FROM seen
            WHERE run_no = (SELECT max(run_no) + 1 FROM target)
                AND _loaded_at > ifnull((SELECT max(_loaded_at) FROM target), TIMESTAMP '1900-01-01')
            QUALIFY recency = min(recency) OVER (PARTITION BY player_id)
        )
        SELECT * FROM batch
        UNION ALL
        SELECT * REPLACE (run_no + 1 AS run_no) FROM target ANTI JOIN batch USING (player_id) WHERE run_no < 5
    )
)
SELECT * EXCLUDE (run_no, recency) FROM target WHERE run_no = 5
