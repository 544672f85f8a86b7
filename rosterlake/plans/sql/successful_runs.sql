SELECT * FROM extract_runs WHERE run_status = 'SUCCEEDED'
