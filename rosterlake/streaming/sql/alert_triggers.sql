-- Every landing row that may be cited as the cause of an alert.
SELECT player_id, reason, _file_name, _file_row FROM (
    SELECT *, unnest(['minor', 'no_document']) AS reason,
        unnest([flag_menor_de_edad, flag_sin_documento_identidad]) AS holds
    FROM $flagged_loads
)
WHERE holds AND player_id IS NOT NULL
