SELECT nullif(lower(trim(source_tag, ' ')), '') AS affiliate, count(*) AS players,
    count(*) FILTER (verified) AS verified_players, count(*) FILTER (status_code = 4) AS blocked_players,
    count(*) FILTER (flag_menor_de_edad) AS minors, count(*) FILTER (flag_sin_documento_identidad) AS without_document,
    count(*) FILTER (flag_email_invalido) AS invalid_emails,
        count(*) FILTER (in_exceptions) / count(*) AS exception_rate
FROM $current_players
GROUP BY affiliate
