WITH accounts AS (
    SELECT *, (SELECT min(_loaded_at) FROM player_raw WHERE id = player_id AND regulatory_status = 'BLOQUEADO')
        AS blocked_at
    FROM $player_identities
)
SELECT own.player_id, own.document, own.created_date, own.regulatory_status, count(*) AS blocked_accounts,
    first(other.player_id ORDER BY other.blocked_at, other.player_id) AS blocked_player_id,
    min(other.blocked_at) AS blocked_at
FROM accounts AS own
JOIN accounts AS other
    ON other.document = own.document AND other.player_id != own.player_id AND other.blocked_at < own.created_date
GROUP BY own.player_id, own.document, own.created_date, own.regulatory_status
