WITH compared AS (
    SELECT *, to_json([alias, regulatory_status, verified::VARCHAR, city]) AS tracked,
        lag(tracked) OVER (PARTITION BY player_id ORDER BY _loaded_at) IS DISTINCT FROM tracked AS changed
    FROM $observations
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY player_id ORDER BY _loaded_at))::INT AS version_no FROM compared
)
SELECT player_id, version_no, alias, regulatory_status, verified, city, min(_loaded_at) AS valid_from,
    lead(min(_loaded_at)) OVER (PARTITION BY player_id ORDER BY version_no) AS valid_to, count(*) AS observations
FROM numbered
GROUP BY player_id, version_no, alias, regulatory_status, verified, city
