SELECT date_trunc('month', created_date)::DATE AS month_start, count(*) AS accounts,
    count(*) FILTER (currency = 'USD') AS usd_accounts, min(created_date) AS first_created,
        max(created_date) AS last_created
FROM $wanted_accounts
GROUP BY ALL
