WITH accounts AS (
    SELECT player_id, min(created_date) AS signed_up FROM player_stored
    WHERE player_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY player_id
), moments AS (
    SELECT player_id, age_days, signed_up + to_days(age_days) AS as_of
    FROM (SELECT *, unnest([1, 7, 30]) AS age_days FROM accounts)
)
SELECT DISTINCT ON (m.player_id, age_days) m.*, regulatory_status, verified, valid_from
FROM moments AS m
LEFT JOIN status_history AS h
    ON h.player_id = m.player_id AND valid_from <= as_of AND as_of < ifnull(valid_to, 'infinity')
ORDER BY valid_from DESC, regulatory_status DESC NULLS LAST, verified DESC NULLS LAST
