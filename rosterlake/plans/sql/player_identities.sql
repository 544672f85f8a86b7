-- The players with the cleaned values by which accounts are linked.
SELECT *,
    if(regexp_matches(national_id, '[1-9]'), upper(regexp_replace(national_id, '[^A-Za-z0-9]', '', 'g')), NULL)
        AS document,
    if(regexp_matches(phone, '[1-9]'), regexp_replace(phone, '[^0-9]', '', 'g'), NULL) AS phone_digits,
    if(contains(email, '@'), email, NULL) AS mailbox
FROM $current_players
WHERE player_id IS NOT NULL
