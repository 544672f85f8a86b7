-- The landing table with its dates, times and booleans typed.
WITH spellings AS (
    SELECT DISTINCT raw, trim(raw, ' ') AS text
    FROM (SELECT unnest([birth_date, created_date]) AS raw FROM player_raw)
), readings AS (
    SELECT raw, CASE
        WHEN regexp_full_match(text,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_extract(text, '.{10}(.{9}(\.\d+)?)?') AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
        WHEN regexp_full_match(text, '\d\d-[A-Za-z]{3}-\d{4}') THEN try_strptime(text, '%d-%b-%Y')
    END AS moment
    FROM spellings
), readable AS (
    SELECT * FROM readings WHERE moment >= TIMESTAMP '0001-01-01'
)
SELECT loads.* REPLACE (
    birth.moment::DATE AS birth_date,
    created.moment AS created_date,
    CASE
        WHEN lower(trim(verified, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
        WHEN lower(trim(verified, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
    END AS verified
)
FROM player_raw AS loads
LEFT JOIN readable AS birth ON birth.raw = loads.birth_date
LEFT JOIN readable AS created ON created.raw = loads.created_date
