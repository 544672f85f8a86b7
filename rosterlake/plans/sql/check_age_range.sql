SELECT player_id, birth_date, created_date, edad_al_registro, if(edad_al_registro < 0, 'min', 'max') AS broken_bound
FROM $current_players
WHERE edad_al_registro NOT BETWEEN 0 AND 120
