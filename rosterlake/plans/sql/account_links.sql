-- Every ordered pair of different players who share a document, a phone or an email.
WITH tokens AS (
    SELECT player_id, unnest(['document', 'phone', 'email']) AS kind, unnest([document, phone_digits, mailbox]) AS token
    FROM $player_identities
)
SELECT DISTINCT a.player_id, b.player_id AS neighbour
FROM tokens AS a JOIN tokens AS b USING (kind, token)
WHERE a.player_id != b.player_id
