SELECT flag_email_invalido, flag_menor_de_edad, flag_sin_documento_identidad, in_dimension, in_exceptions,
    count(*) AS players
FROM $current_players
GROUP BY ALL
