SELECT player_id, email
FROM $current_players
WHERE contains(email, '@') AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
