SELECT player_id, birth_date, edad_al_registro, _loaded_at
FROM $current_players SEMI JOIN $previous_dimension USING (player_id)
WHERE flag_menor_de_edad
