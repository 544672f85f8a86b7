-- The observations of one episode share the time at which their reason next fails to hold.
WITH states AS (
    SELECT player_id, _loaded_at, unnest(['minor', 'no_document']) AS reason,
        unnest([flag_menor_de_edad IS TRUE, flag_sin_documento_identidad]) AS holds
    FROM $observations
), ended AS (
    SELECT *, min(if(holds, NULL, _loaded_at)) OVER (PARTITION BY player_id, reason ORDER BY _loaded_at DESC)
        AS closed_at
    FROM states
)
SELECT player_id, reason, min(_loaded_at) AS opened_at, closed_at, count(*) AS observations
FROM ended
WHERE holds
GROUP BY ALL
