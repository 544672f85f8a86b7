-- Every load with the codes and flags of staging, and whether it would reach each gold table.
SELECT * REPLACE (trim(lower(email), ' ') AS email),
    CASE national_id_type WHEN 'EXTRANJERIA' THEN 2 WHEN 'DNI' THEN 3 ELSE 1 END AS national_id_type_code,
    if(currency = 'USD', 4, 14) AS currency_code,
    CASE gender WHEN 'MALE' THEN 1 WHEN 'FEMALE' THEN 2 ELSE 3 END AS gender_code,
    CASE regulatory_status
        WHEN 'ABIERTO' THEN CASE verified WHEN true THEN 2 WHEN false THEN 5 ELSE 1 END
        WHEN 'CERRADO' THEN 3 WHEN 'BLOQUEADO' THEN 4 WHEN 'SUSPENDIDO' THEN 7 ELSE 1
    END AS status_code,
    (year(created_date) - year(birth_date))::INT AS edad_al_registro,
    contains(email, '@') IS NOT TRUE AS flag_email_invalido,
    (created_date > TIMESTAMP '2025-07-01') IS TRUE AS flag_fecha_futura,
    if(birth_date IS NULL, NULL, (edad_al_registro < 18) IS TRUE) AS flag_menor_de_edad,
    coalesce(trim(national_id, ' '), '') = '' AS flag_sin_documento_identidad,
    NOT flag_email_invalido AND flag_menor_de_edad IS FALSE AS in_dimension,
    flag_menor_de_edad IS TRUE OR flag_sin_documento_identidad AS in_exceptions,
    (DATE '2025-07-01' - created_date::DATE)::INT AS dias_como_jugador
FROM $ranked_loads
