SELECT player_id, alias, first_name, last_name, birth_date, edad_al_registro, national_id, national_id_type_code,
    regulatory_status, created_date, flag_menor_de_edad, flag_sin_documento_identidad
FROM $current_players
WHERE in_exceptions
