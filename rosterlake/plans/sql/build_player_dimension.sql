SELECT player_id, db, alias, first_name, last_name, email, city, state, province, currency_code,
    national_id_type_code, status_code, gender_code, regulatory_status, verified, created_date, dias_como_jugador
FROM $current_players
WHERE in_dimension
