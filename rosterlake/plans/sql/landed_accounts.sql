-- The wanted accounts as they come back from a CSV drop.
SELECT nullif(db, '') AS db, nullif(user_id, '') AS id,
    nullif(COLUMNS('^(alias|type|regulatory_status|first_name|last_name|middle_name)'), ''), birthday AS birth_date,
    nullif(COLUMNS('^(gender|email)'), ''), nullif(mobile, '') AS phone,
    nullif(COLUMNS('^(address|city|state|province)'), ''), created_date, nullif(affiliate_tag, '') AS source_tag,
    currency, verified, nullif(COLUMNS('^(national|external)'), '')
FROM $wanted_accounts
