WITH latest AS (FROM $latest_raw_loads), unknown_values (column_name, raw_value, default_code) AS (
    SELECT 'national_id_type', national_id_type, 1 FROM latest
        WHERE national_id_type NOT IN ('PASAPORTE', 'EXTRANJERIA', 'DNI')
    UNION ALL SELECT 'currency', currency, 14 FROM latest WHERE currency NOT IN ('USD', 'PEN')
    UNION ALL SELECT 'gender', gender, 3 FROM latest WHERE gender NOT IN ('MALE', 'FEMALE', 'UNDEFINED')
    UNION ALL SELECT 'regulatory_status', regulatory_status, 1 FROM latest
        WHERE regulatory_status NOT IN ('ABIERTO', 'NO_ACTIVADO', 'CERRADO', 'BLOQUEADO', 'SUSPENDIDO')
)
SELECT *, count(*) AS players FROM unknown_values GROUP BY ALL
