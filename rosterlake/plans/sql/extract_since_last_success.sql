SELECT * FROM $landed_accounts WHERE created_date >= ALL (SELECT window_end FROM $successful_runs)
