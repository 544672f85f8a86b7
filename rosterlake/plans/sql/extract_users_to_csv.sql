SELECT * FROM $landed_accounts WHERE created_date >= TIMESTAMP '2025-06-30'
