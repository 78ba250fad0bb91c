-- uses: default_run as runs, run_matches
SELECT * EXCLUDE (run_date) FROM run_matches ORDER BY code
