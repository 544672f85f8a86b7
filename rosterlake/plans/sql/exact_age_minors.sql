SELECT player_id, birth_date, created_date, edad_al_registro,
    edad_al_registro - (strftime(created_date, '%m-%d') < strftime(birth_date, '%m-%d'))::INT AS completed_years,
    flag_menor_de_edad IS FALSE AS missed_by_flag, in_dimension
FROM $current_players
WHERE completed_years < 18
