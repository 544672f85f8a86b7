WITH RECURSIVE links AS MATERIALIZED (FROM $account_links), reach (origin, player_id) AS (
    SELECT player_id, player_id FROM $player_identities
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (player_id)
)
SELECT player_id, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY player_id
