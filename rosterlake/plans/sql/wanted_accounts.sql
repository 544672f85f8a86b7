-- The source's accounts that belong in the warehouse by 2025-07-01.
SELECT * FROM source_users
WHERE company = 'OLI' AND currency IN ('PEN', 'USD') AND created_date < TIMESTAMP '2025-07-01'
