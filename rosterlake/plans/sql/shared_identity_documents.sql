SELECT document, count(*) AS players, count(*) FILTER (regulatory_status = 'ABIERTO') AS open_players,
    list(player_id ORDER BY player_id) AS player_ids
FROM $player_identities
WHERE document IS NOT NULL
GROUP BY document
HAVING players > 1
