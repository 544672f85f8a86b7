WITH versions AS (
    SELECT DISTINCT player_id, alias, regulatory_status, verified, city, valid_from, valid_to FROM $placed_versions
), compared AS (
    SELECT *, to_json([alias, regulatory_status, verified::VARCHAR, city]) AS tracked,
        row_number() OVER timeline AS place,
        lag(tracked) OVER timeline = tracked AND lag(valid_to) OVER timeline = valid_from
            AND ifnull(valid_to, 'infinity') >= valid_from AS continues
    FROM versions
    WINDOW timeline AS (
        PARTITION BY player_id
        ORDER BY valid_from, valid_to NULLS FIRST, alias NULLS FIRST, regulatory_status NULLS FIRST,
            verified NULLS FIRST, city NULLS FIRST
    )
), chained AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY player_id ORDER BY place) AS chain_no
    FROM compared
)
SELECT player_id, alias, regulatory_status, verified, city, min(valid_from) AS valid_from,
    last(valid_to ORDER BY place) AS valid_to, count(*) AS versions
FROM chained
GROUP BY player_id, chain_no, alias, regulatory_status, verified, city
UNION ALL
SELECT player_id, alias, regulatory_status, verified, city, valid_from, valid_to, 1
FROM status_history
WHERE player_id IS NULL OR valid_from IS NULL
