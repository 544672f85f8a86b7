SELECT player_id, db, alias, type, regulatory_status, national_id_type_code, currency_code, status_code, gender_code,
    first_name, last_name, middle_name, birth_date, email, phone, address, city, state, province, created_date,
    source_tag, verified, national_id, nationality, external_id, _file_name, _loaded_at, edad_al_registro,
    flag_email_invalido, flag_fecha_futura, flag_menor_de_edad, flag_sin_documento_identidad
FROM $current_players
