-- No shortest path is as long as its group is large, which ends the recursion.
WITH RECURSIVE links AS MATERIALIZED (FROM $account_links), walks (origin, player_id, hops, group_size) AS (
    SELECT player_id, player_id, 0, group_size FROM $player_identities JOIN $linked_account_groups USING (player_id)
    WHERE status_code = 4
    UNION
    SELECT origin, neighbour, hops + 1, group_size FROM walks JOIN links USING (player_id) WHERE hops + 1 < group_size
)
SELECT DISTINCT ON (player_id) player_id, hops, origin AS nearest_blocked_id FROM walks ORDER BY hops, origin
